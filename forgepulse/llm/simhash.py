"""SimHash near-deduplication: group documents whose fingerprints differ in a few bits."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgepulse.graph.components import component_labels
from forgepulse.graph.edges import relabel
from forgepulse.llm.arrays import counts_to_offsets, concat_ranges, segment_sum
from forgepulse.llm.corpus import (
    read_table,
    row_key,
    limit_disk_usage,
    unique_column_name,
)
from forgepulse.llm.covering import find_spanning_edges
from forgepulse.llm.texts import Texts, map_texts
from forgepulse.plans.joins import hot_keys, salted_join
from forgepulse.plans.lineage import materialize, materialize_with_metrics

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """SimHash with ``shingle_words`` words per shingle and a Hamming threshold of ``max_distance``.

    ``block_tolerance`` affects cost but never the matches. At a distance of four bits, 1 replicates
    each fingerprint 39 times and compares it with about one in 20,000 others. 2 replicates it 270
    times and compares it with one in 600,000, which suits billions of documents.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_tolerance: int = 1

    def fingerprint(self, text: Column) -> Column:
        """Return a signed integer with the bits set in over half of the shingles' XXH64 hashes.

        Words are split on ASCII whitespace, with A to Z lowercased. The words of a shingle are
        joined by spaces, and every occurrence of a shingle counts. A text with too few words forms
        a single shingle, and a null or blank text has fingerprint 0.
        """
        shingle_words = self.shingle_words
        return map_texts(
            lambda texts: _compute_fingerprints(texts, shingle_words), text, "long"
        )


def group_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Matches are transitive, and ``component_id`` is the minimum id in the connected component, or
    null if all of its ids are null. Texts are not truncated, and blank texts are matched like any
    other. Duplicate rows and rows with null ids are preserved. Empty input gives empty output, and
    other columns are ignored.
    """
    fingerprints, num_rows = _materialize_fingerprints(documents, simhash)
    skewed_keys = hot_keys(fingerprints, "fingerprint", num_rows)
    members = salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, simhash),
        "fingerprint",
        skewed_keys,
        "inner",
    )
    return members.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving all columns.

    Keeps the row with the minimum id, nulls last. If several rows share that id and the same text,
    only one is kept.
    """
    key_col = unique_column_name(documents, "key")
    representatives = _find_group_representatives(
        _materialize_fingerprints(documents, simhash)[0], simhash
    ).filter("first = leader")
    return (
        documents.withColumn(key_col, row_key("text"))
        .dropDuplicates([key_col])
        # An inner join is not pushed below the deduplication, so both share one shuffle of the texts.
        .join(representatives.select(F.col("leader").alias(key_col)), key_col)
        .drop(key_col)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _materialize_fingerprints(
    documents: DataFrame, simhash: SimHash
) -> tuple[DataFrame, int]:
    """Materialize each row's key and fingerprint to avoid rereading the texts.

    Returns the materialized DataFrame and its row count.
    """
    fingerprint = simhash.fingerprint(F.col("text")).alias("fingerprint")
    fingerprints = documents.select(row_key("text").alias("key"), fingerprint)
    materialized, metrics = materialize_with_metrics(fingerprints, rows=F.count("*"))
    return materialized, metrics["rows"]


def _find_group_representatives(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct fingerprint's minimum key (``first``) and its group's (``leader``)."""

    def min_key_nulls_last(key_col: str) -> Column:
        return F.min(F.struct(F.col(key_col).doc_id.isNull(), key_col))[key_col]

    with limit_disk_usage(fingerprints.sparkSession):
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(
                min_key_nulls_last("key").alias("first")
            )
        )
        edges = find_spanning_edges(
            distinct_fingerprints, simhash.max_distance, simhash.block_tolerance
        )
        labels = component_labels(edges)
        labelled = relabel(
            distinct_fingerprints.withColumn("group", F.col("fingerprint")),
            labels,
            "group",
        )
        members = materialize(labelled)
        representatives = materialize(
            members.groupBy("group").agg(min_key_nulls_last("first").alias("leader"))
        )
        return materialize(members.join(representatives, "group").drop("group"))


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    words = texts.lowered().words()
    joined_words, byte_offsets = words.joined()
    shingle_counts = np.maximum(words.counts() - shingle_words + 1, words.counts() > 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.offsets[1:], shingle_counts)
    )
    byte_ranges = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(joined_words[start:end], _HASH_SEED)
            for start, end in byte_ranges
        ),
        "<u8",
        len(shingle_starts),
    )
    fingerprints = np.zeros(len(texts), np.int64)
    shingle_offsets = counts_to_offsets(shingle_counts)
    byte_planes = hashes.view(np.uint8).reshape(-1, 8).T.copy()
    for bit in range(64):
        set_bit_counts = segment_sum(
            byte_planes[bit // 8] >> bit % 8 & 1, shingle_offsets
        )
        fingerprints |= (2 * set_bit_counts > shingle_counts).astype(np.int64) << bit
    return fingerprints
