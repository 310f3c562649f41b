"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's sampling rate, target / size, is the expected number of copies of each of its documents.
The integer part is guaranteed. Fractional parts are rounded in pairs: probability mass, weighted by
word count, moves randomly and without bias between two documents until one reaches 0 or 1. This
preserves each pair's expected word count, so the source stays on target, which independent
Bernoulli sampling would not achieve.

To handle sources of any size, documents are hash-partitioned across the leaves of a reduction tree.
Each node rounds all but one of its documents and passes the remaining one to its parent.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.arrays import splitmix64
from forgepulse.llm.corpus import (
    read_table,
    row_key,
    replicate_rows,
    unique_column_name,
)
from forgepulse.llm.texts import word_count
from forgepulse.plans.lineage import materialize, release

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
# A tiny weight lets zero-word documents be rounded normally, with negligible effect on the other
# document in the pair.
_MIN_WORDS = 1e-3
_QUOTA_SCHEMA = pa.schema(
    {
        "quota_of": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "certain": pa.int64(),
        "chance": pa.float64(),
        "leaves": pa.int64(),
    }
)


@dataclass(frozen=True)
class Mixture:
    """Source mixing configuration.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources
    present, sorted by code point with null last. Sources without a weight are excluded. The output
    word count is ``budget`` times that of the corpus, and no source is repeated more than
    ``max_epochs`` times. Each node of the reduction tree processes about ``fan_in`` documents.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 4096

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError(
                "a mixture needs budget >= 0, max_epochs >= 1 and fan_in >= 2"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count for each source.

        Budget that a capped source cannot use is redistributed to the other sources by weight.
        """
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        if any(weight < 0 for weight in raw_weights.values()):
            raise ValueError("weights must not be negative")
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        remaining_words = Fraction(self.budget) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            allocation = remaining_words * weights[source] / remaining_weight
            targets[source] = min(allocation, Fraction(self.max_epochs * sizes[source]))
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


STANDARD_MIXTURE = Mixture(lambda sources: dict(zip(sources, cycle((5, 2, 1)))))


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many ``copies`` of each distinct document to include in the mix.

    Each output row has the document's ``key`` (including ``doc_id``), ``source``, ``size`` in words
    and count of input ``rows``, plus its source's ``source_size`` and ``target``. The copy count is
    the source's sampling rate rounded down or up. Each source ends up within half a document of
    its target, and the plan does not depend on input order or partitioning.

    Null is treated as a regular source. Null and empty texts have size 0; a source with only such
    texts has target 0 and no copies. Duplicate rows (same id, source and text) all count: each is
    included ``copies`` times, and ``extra`` of them once more. Ids may be null, empty input gives
    empty output, and other columns are ignored. Raises ``ValueError`` for more than
    ``MAX_SOURCES`` sources, because the quota table is broadcast.
    """
    doc_sizes = materialize(
        documents.select(
            row_key("source", "text").alias("key"),
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
        )
        .groupBy("key", "source", "size")
        .agg(F.count("*").alias("rows"))
    )
    quotas, num_nodes = _compute_quotas(doc_sizes, mixture)
    # Sum the fractional parts of duplicate rows so that each group has only one copy left to round.
    fractional_copies = F.expr("rows * chance")
    pending = (
        doc_sizes.join(
            F.broadcast(quotas), F.col("source").eqNullSafe(F.col("quota_of"))
        )
        .withColumns(
            {
                "certain": F.expr("rows * certain") + F.floor(fractional_copies),
                "chance": fractional_copies % 1,
            }
        )
        .withColumn("draw", F.xxhash64(F.lit(mixture.seed), "key"))
        .withColumns({"node": F.pmod("draw", "leaves"), "settled": F.lit(False)})
        .drop("quota_of", "leaves")
    )
    rounded_by_level = []
    while num_nodes:
        rounded = pending.groupBy("source", "node").applyInArrow(
            _round_pairwise, pending.schema
        )
        level_df = materialize(rounded)
        rounded_by_level.append(level_df.filter("settled"))
        parent_node = F.expr(f"node DIV {mixture.fan_in}")
        # Rehash so that a document passed to the parent node gets a fresh random draw.
        next_level_cols = {"node": parent_node, "draw": F.xxhash64("draw")}
        pending = level_df.filter("NOT settled").withColumns(next_level_cols)
        num_nodes = math.ceil(num_nodes / mixture.fan_in) if num_nodes > 1 else 0
    release(doc_sizes)
    # Only the document remaining at each source's root node still has a fraction to round.
    return (
        reduce(DataFrame.unionByName, rounded_by_level, pending)
        .withColumn("total", F.col("certain") + F.round("chance").cast("long"))
        .withColumns(
            {"copies": F.expr("total DIV rows"), "extra": F.expr("total % rows")}
        )
        .select(
            "key", "source", "size", "rows", "source_size", "target", "copies", "extra"
        )
    )


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample rows according to :func:`plan_mix`, preserving all columns.

    Among duplicate rows (same id, source and text), an arbitrary one supplies the ``extra`` copies.
    """
    key_col = unique_column_name(documents, "key")
    copies_col = unique_column_name(documents, "copies")
    keyed_docs = documents.withColumn(key_col, row_key("source", "text"))
    plan = plan_mix(documents, mixture)
    base_counts, extra_counts = (
        plan.filter(F.col(count_col) > 0)
        .select("key", count_col)
        .toDF(key_col, copies_col)
        for count_col in ("copies", "extra")
    )
    mixed_docs = keyed_docs.join(base_counts, key_col).withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    if not extra_counts.isEmpty():
        extra_docs = keyed_docs.join(extra_counts, key_col).dropDuplicates([key_col])
        mixed_docs = mixed_docs.union(
            replicate_rows(extra_docs, copies_col, F.col(key_col))
        )
    return mixed_docs.drop(key_col, copies_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard mixture."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), STANDARD_MIXTURE)
    copies = F.col("copies") + F.expr("CAST(row <= extra AS long)")
    return replicate_rows(
        plan.withColumnRenamed("rows", "row"), "row", F.col("key")
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def pivot(
    probabilities: np.ndarray, sizes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, int]:
    """Round all but one of ``probabilities`` to 0 or 1; return them and the unrounded index.

    Preserves each value's expectation and the sum weighted by ``sizes``, which must be positive.
    The largest items are paired first, so the unrounded one tends to be small. ``hashes`` must be
    distinct and are used to derive the random draws.
    """
    uniform_draws = (splitmix64(hashes) / 2.0**64).tolist()
    mass = (probabilities * sizes).tolist()
    capacity = sizes.tolist()
    pivot_idx, *other_indices = np.lexsort((hashes, -sizes)).tolist()
    for idx in other_indices:
        pair_mass = mass[pivot_idx] + mass[idx]
        min_mass = max(pair_mass - capacity[idx], 0)
        max_mass = min(pair_mass, capacity[pivot_idx])
        pivot_receives = (
            uniform_draws[idx] * (max_mass - min_mass) < mass[pivot_idx] - min_mass
        )
        receiver, donor = (pivot_idx, idx) if pivot_receives else (idx, pivot_idx)
        mass[receiver] = min(pair_mass, capacity[receiver])
        mass[donor] = pair_mass - mass[receiver]
        pivot_idx = donor if pair_mass >= capacity[receiver] else receiver
    return mass / sizes, pivot_idx


def _compute_quotas(doc_sizes: DataFrame, mixture: Mixture) -> tuple[DataFrame, int]:
    """Return the per-source quota table and the maximum leaf count across sources.

    Each source's sampling rate is split into its integer and fractional parts.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum(F.expr("size * rows")), F.count("*"))
    totals = totals.limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mixture has at most {MAX_SOURCES} sources; group them first"
        )
    targets = mixture.targets({source: num_words for source, num_words, _ in totals})
    rows = []
    for source, num_words, num_docs in totals:
        base_copies, fraction = divmod(targets[source] / max(num_words, 1), 1)
        num_leaves = math.ceil(num_docs / mixture.fan_in)
        rows.append(
            (
                source,
                num_words,
                float(targets[source]),
                base_copies,
                float(fraction),
                num_leaves,
            )
        )
    table = pa.Table.from_pylist(
        [dict(zip(_QUOTA_SCHEMA.names, row)) for row in rows], _QUOTA_SCHEMA
    )
    return doc_sizes.sparkSession.createDataFrame(table), max(
        (row[-1] for row in rows), default=1
    )


def _round_pairwise(node: pa.Table) -> pa.Table:
    word_counts = np.maximum(
        node["size"].to_numpy() * node["rows"].to_numpy(), _MIN_WORDS
    )
    probabilities, unrounded_idx = pivot(
        node["chance"].to_numpy(), word_counts, node["draw"].to_numpy()
    )
    updated_cols = {
        "chance": probabilities,
        "settled": np.arange(len(node)) != unrounded_idx,
    }
    return pa.table(
        {name: updated_cols.get(name, node[name]) for name in node.column_names}
    )
