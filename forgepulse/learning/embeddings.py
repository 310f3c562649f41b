"""Repository embeddings derived from user visit sequences.

Two repositories are neighbours when a user visits them consecutively. The embeddings are a fast
random projection (FastRP) of that graph (Chen et al., CIKM 2019): each repository starts with a
random sign vector, each iteration takes the weighted sum of its neighbours' vectors, and the
results are summed. Each iteration is one join, so no single machine has to hold the whole model.
"""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.activity import by_person
from forgepulse.functions.literals import constant
from forgepulse.functions.vectors import array_dot_product, dot_product
from forgepulse.graph.edges import add_reverse_edges
from forgepulse.plans.lineage import materialize
from forgepulse.plans.timelines import consecutive_pairs


def embed_repos(
    events: DataFrame, dimensions: int = 48, iterations: int = 3
) -> DataFrame:
    """Return a unit ``vector`` and the number of ``neighbours`` for every repository.

    An isolated repository keeps its random initial vector, which is far from all other vectors.
    """
    repos, edges = _build_covisitation_graph(events)
    dim_cols = [f"axis_{index}" for index in range(dimensions)]
    # Derive the signs from a hash of the name so they are deterministic across runs.
    signs = [
        f"if(hash({seed}, source) < 0, -1D, 1D) AS {dim}"
        for seed, dim in enumerate(dim_cols)
    ]
    vectors = all_vectors = materialize(
        repos.selectExpr("*", *signs, f"sqrt({dimensions}) AS norm")
    )
    for _ in range(iterations):
        # Downweight high-degree repositories, which carry little signal about any one neighbour.
        messages = edges.join(vectors, "source").selectExpr(
            "target AS source", "weight / sqrt(neighbours) / norm AS scale", *dim_cols
        )
        vectors = materialize(_sum_weighted_vectors(messages, dim_cols, F.count("*")))
        all_vectors = all_vectors.unionByName(vectors)
    weighted_vectors = all_vectors.withColumn("scale", 1 / F.col("norm"))
    totals = materialize(
        _sum_weighted_vectors(weighted_vectors, dim_cols, F.max("neighbours"))
    )
    unit_vector = F.transform(F.array(*dim_cols), lambda x: x / F.col("norm"))
    return totals.select(
        F.col("source").alias("repo_name"), "neighbours", unit_vector.alias("vector")
    )


def with_map_coordinates(embeddings: DataFrame) -> DataFrame:
    """Add ``map_x`` and ``map_y`` by projecting onto the first two principal components."""
    if len(embeddings.take(2)) < 2:
        return embeddings.withColumns({"map_x": F.lit(0.0), "map_y": F.lit(0.0)})
    vectors = embeddings.withColumn("features", array_to_vector(F.col("vector")))
    projected = (
        PCA(k=2, inputCol="features", outputCol="point").fit(vectors).transform(vectors)
    )
    point = vector_to_array(F.col("point"))
    return projected.select(
        *embeddings.columns, point[0].alias("map_x"), point[1].alias("map_y")
    )


def most_similar(embeddings: DataFrame, repo_name: str, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` repositories with the highest cosine similarity to ``repo_name``."""
    is_query = F.col("repo_name") == repo_name
    query_row = embeddings.filter(is_query).first()
    if query_row is None:
        raise KeyError(f"{repo_name!r} has no vector")
    similarity = array_dot_product(
        F.col("vector"), constant(query_row.vector, "array<double>")
    )
    return (
        embeddings.filter(~is_query)
        .select("repo_name", similarity.alias("similarity"))
        .orderBy(F.desc("similarity"), "repo_name")
        .limit(top_k)
    )


def repo_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AI repository's embedding for similarity search and its 2D map coordinates."""
    return with_map_coordinates(embed_repos(Dataset(spark, data_dir).kept()))


def _build_covisitation_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all vertices (``source``) with their degree (``neighbours``), and weighted edges."""
    visits = materialize(
        events.groupBy(
            F.when(by_person(), F.col("username")).alias("username"),
            "repo_name",
            F.to_date("created_at").alias("day"),
        ).agg(F.min("created_at").alias("at"))
    )
    transitions = consecutive_pairs(
        visits.dropna(), "username", "repo_name"
    ).selectExpr("repo_name AS source", "next_item AS target")
    edges = materialize(
        add_reverse_edges(transitions.filter("source <> target"))
        .groupBy("source", "target")
        .agg(F.log1p(F.count("*")).alias("weight"))
    )
    degrees = edges.groupBy("source").agg(F.count("*").alias("neighbours"))
    repos = (
        visits.selectExpr("repo_name AS source")
        .distinct()
        .join(degrees, "source", "left")
    )
    return repos.fillna(0), edges


def _sum_weighted_vectors(
    vectors: DataFrame, dim_cols: list[str], degree_agg: Column
) -> DataFrame:
    """Sum the vectors per ``source``, weighted by ``scale``, and add the ``norm`` of each sum."""
    weighted_sums = [F.expr(f"sum({dim} * scale) AS {dim}") for dim in dim_cols]
    summed = vectors.groupBy("source").agg(
        degree_agg.alias("neighbours"), *weighted_sums
    )
    # Clamp the norm to avoid division by zero when vectors cancel out exactly.
    return summed.withColumn(
        "norm", F.greatest(F.sqrt(dot_product(dim_cols, dim_cols)), F.lit(1e-12))
    )
