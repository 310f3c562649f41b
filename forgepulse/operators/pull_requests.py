"""Pull request author and reviewer metrics, parsed from event payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import (
    PULL_REQUEST,
    REVIEW,
    by_person,
    has_event_type,
)
from forgepulse.functions.aggregates import sum_if
from forgepulse.functions.calendar import seconds_between
from forgepulse.functions.strict_json import with_json_object
from forgepulse.plans.lineage import materialize
from forgepulse.plans.ranking import median_of_standings, standings

_UPDATE_SCHEMA = (
    "action string, pull_request struct<id: string, user: struct<login: string>, merged: boolean, "
    "additions: bigint, base: struct<repo: struct<language: string>>>"
)
_REVIEW_SCHEMA = "review struct<state: string>, pull_request struct<id: string, user: struct<login: string>>"
_SECONDS_PER_HOUR = 3600


def parse_pull_request_updates(events: DataFrame) -> DataFrame:
    """Parse valid pull request events, setting ``username`` to the author instead of the actor."""
    return (
        with_json_object(
            events.filter(has_event_type(PULL_REQUEST)),
            "payload",
            "body",
            _UPDATE_SCHEMA,
        )
        .selectExpr(
            "body.pull_request.user.login AS username",
            "body.pull_request.id AS pull_id",
            "body.action AS action",
            "body.pull_request.merged AS merged",
            "body.pull_request.additions AS additions",
            "body.pull_request.base.repo.language AS language",
            "created_at",
        )
        .filter("username IS NOT NULL AND pull_id IS NOT NULL")
    )


def summarise_authors(updates: DataFrame) -> DataFrame:
    """Aggregate pull requests, merges, merged lines, median merge hours and languages per author.

    Payloads are parsed once, and grouping sets reduce them to one row per pull request and one per
    language for each author. The median is exact and avoids collecting an author's durations in a
    single task.
    """
    author, pull_id, language = map(F.col, ("username", "pull_id", "language"))
    aggregates = materialize(
        updates.groupingSets(
            [[author, pull_id], [author, language]], author, pull_id, language
        )
        .agg(
            F.bool_or("merged").alias("merged"),
            F.max("additions").alias("additions"),
            F.expr("min(created_at) FILTER (WHERE action = 'opened')").alias(
                "opened_at"
            ),
            F.expr("min(created_at) FILTER (WHERE merged)").alias("merged_at"),
        )
        .withColumn(
            "hours", seconds_between("opened_at", "merged_at") / _SECONDS_PER_HOUR
        )
    )
    is_merged = pull_id.isNotNull() & F.col("merged")
    totals = aggregates.groupBy(author).agg(
        F.count(pull_id).alias("pull_count"),
        F.count_if(is_merged).alias("merged_count"),
        sum_if(is_merged, "additions").alias("merged_additions"),
        F.sort_array(F.collect_set(language)).alias("languages"),
    )
    medians = _median_hours(aggregates.filter(is_merged), "median_merge_hours")
    return totals.join(medians, "username", "left").select(
        author,
        "pull_count",
        "merged_count",
        "merged_additions",
        "median_merge_hours",
        "languages",
    )


def pull_request_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's pull requests, merges, merge time and languages in AI repositories."""
    return summarise_authors(
        parse_pull_request_updates(Dataset(spark, data_dir).kept())
    )


def summarise_reviewers(events: DataFrame) -> DataFrame:
    """Aggregate reviewed and approved pull requests and median response hours per reviewer.

    Self-reviews are excluded. Response time runs from the opening of a pull request to the
    reviewer's first review, and is undefined if the opened event is missing or follows the review.
    """
    reviews = materialize(
        with_json_object(
            events.filter(has_event_type(REVIEW) & by_person()),
            "payload",
            "body",
            _REVIEW_SCHEMA,
        )
        .groupBy(
            "username",
            F.col("body.pull_request.user.login").alias("author"),
            F.col("body.pull_request.id").alias("pull_id"),
        )
        .agg(
            F.min("created_at").alias("reviewed_at"),
            F.bool_or(F.col("body.review.state") == "approved").alias("approved"),
        )
        .filter("author <> username AND pull_id IS NOT NULL")
    )
    opened_pulls = materialize(
        parse_pull_request_updates(events)
        .filter("action = 'opened'")
        .groupBy(F.col("username").alias("author"), "pull_id")
        .agg(F.min("created_at").alias("opened_at"))
    )
    response_times = reviews.join(opened_pulls, ["author", "pull_id"]).select(
        "username",
        (seconds_between("opened_at", "reviewed_at") / _SECONDS_PER_HOUR).alias(
            "hours"
        ),
    )
    totals = reviews.groupBy("username").agg(
        F.count("*").alias("reviewed_pulls"),
        F.count_if("approved").alias("approved_pulls"),
    )
    medians = _median_hours(materialize(response_times), "median_response_hours")
    return totals.join(medians, "username", "left")


def code_review_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's code review metrics in AI repositories, as a signal of seniority."""
    return summarise_reviewers(Dataset(spark, data_dir).kept())


def _median_hours(durations: DataFrame, output_col: str) -> DataFrame:
    """Compute the median of non-negative ``hours`` per user."""
    ranked = standings(durations.filter("hours >= 0"), ["username"], "hours")
    return ranked.groupBy("username").agg(
        median_of_standings("hours").alias(output_col)
    )
