"""Build graph edge lists from events and transform them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.activity import (
    BOT_SUFFIX,
    FORK,
    REVIEW,
    by_person,
    is_code_contribution,
    has_event_type,
)
from forgepulse.functions.strict_json import with_json_object


def build_user_repo_edges(events: DataFrame) -> DataFrame:
    """Return the distinct user-repository pairs from events by human users."""
    user_events = events.filter(by_person() & F.col("repo_name").isNotNull())
    return user_events.select("username", "repo_name").distinct()


def build_contribution_edges(events: DataFrame) -> DataFrame:
    """Build user-repository edges from code contribution events."""
    return build_user_repo_edges(events.filter(is_code_contribution()))


def build_review_edges(events: DataFrame) -> DataFrame:
    """Build edges from pull request authors (``source``) to their reviewers (``target``)."""
    payload_schema = "pull_request struct<user: struct<login: string>>"
    return (
        with_json_object(
            events.filter(has_event_type(REVIEW) & by_person()),
            "payload",
            "body",
            payload_schema,
        )
        .selectExpr("body.pull_request.user.login AS source", "username AS target")
        .filter(F.expr("source <> target") & ~F.col("source").endswith(BOT_SUFFIX))
        .distinct()
    )


def get_fork_parents(events: DataFrame) -> DataFrame:
    """Map each fork (``node``) to its ``parent`` repository, using the lowest id on conflict."""
    payload_schema = "forkee struct<id: bigint>"
    return (
        with_json_object(
            events.filter(has_event_type(FORK)), "payload", "body", payload_schema
        )
        .filter("body.forkee.id <> repo_id")
        .groupBy(F.col("body.forkee.id").alias("node"))
        .agg(F.min("repo_id").alias("parent"))
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_columns
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Put each edge's lower endpoint in ``source`` so both directions produce the same row."""
    endpoints = ("source", "target")
    return edges.withColumns(
        {"source": F.least(*endpoints), "target": F.greatest(*endpoints)}
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their ``label``, leaving unmatched nodes unchanged."""
    for column in columns:
        lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
        df = df.join(lookup, column, "left")
        df = df.withColumn(column, F.coalesce("_label", column)).drop("_label")
    return df
