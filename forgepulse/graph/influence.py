"""PageRank on the code review graph, where rank flows from authors to their reviewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.aggregates import sum_if, sum_columns
from forgepulse.graph.edges import build_review_edges
from forgepulse.plans.joins import repeated_join
from forgepulse.plans.lineage import materialize, materialize_with_metrics, release

_DEGREE_COLUMNS = ("out_degree", "in_degree")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` and degrees of each ``node`` from distinct ``edges``. Ranks sum to 1.

    The rank of dangling nodes (no outgoing edges) is redistributed evenly across all nodes.
    """
    edges = materialize(edges)
    is_dangling = F.col("out_degree") == 0
    nodes, counts = materialize_with_metrics(
        edges.selectExpr(
            "stack(2, source, 1, 0, target, 0, 1) AS (node, out_degree, in_degree)"
        )
        .groupBy("node")
        .agg(*sum_columns(*_DEGREE_COLUMNS)),
        nodes=F.count("*"),
        dead_ends=F.count_if(is_dangling),
    )
    if not counts["nodes"]:
        return nodes.withColumn("rank", F.lit(0.0))
    ranks = nodes.withColumn("rank", F.lit(1 / counts["nodes"]))
    dangling_mass = counts["dead_ends"] / counts["nodes"]
    with repeated_join(edges, "source") as join_edges:
        for _ in range(iterations):
            source_ranks = ranks.filter(~is_dangling)
            contributions = source_ranks.selectExpr(
                "node AS source", "rank / out_degree AS sent"
            )
            incoming = join_edges(contributions).selectExpr("target AS node", "sent")
            base_rank = (1 - damping + damping * dangling_mass) / counts["nodes"]
            rank = F.coalesce(F.sum("sent"), F.lit(0.0)) * damping + base_rank
            new_ranks, metrics = materialize_with_metrics(
                incoming.unionByName(nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(*sum_columns(*_DEGREE_COLUMNS), rank.alias("rank")),
                stranded=sum_if(is_dangling, "rank"),
            )
            release(ranks)
            ranks, dangling_mass = new_ranks, metrics["stranded"]
    return ranks


def review_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence as their PageRank in the code review graph of AI projects."""
    return page_rank(build_review_edges(Dataset(spark, data_dir).kept())).selectExpr(
        "node AS username", "in_degree AS authors_reviewed", "rank AS influence"
    )
