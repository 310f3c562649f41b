"""Benchmark decontamination: find test questions and answers inside documents.

Items and documents are normalized the same way: A to Z are lowercased, and each run of
non-alphanumeric ASCII characters is collapsed to one space. An Aho-Corasick automaton holds the
word n-grams of all items. Each document is scanned once, without a shuffle, and matches are mapped
back to the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    to_list_array,
    merge_overlaps,
    owners,
    iter_batch_slices,
    to_struct_array,
    segment_sum,
    unpack_ranges,
)
from forgepulse.llm.corpus import read_table, row_key, unique_column_name
from forgepulse.llm.texts import LETTERS, Spans, Texts, map_texts
from forgepulse.plans.lineage import materialize

_RANGES_SCHEMA = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = f"item_ids array<string>, word_ranges {_RANGES_SCHEMA}"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, spans {_RANGES_SCHEMA}"
_NUM_BUCKETS = 1 << 16
_WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"
_WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items in ``parts`` that each fit one automaton, with n-gram size ``window``."""

    parts: tuple[DataFrame, ...]
    window: int

    def with_findings(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add the findings described in :func:`find_contamination` as the struct ``output_col``."""
        *prior_parts, last_part = self.parts
        if not prior_parts:
            return documents.withColumn(output_col, self._findings(last_part))
        key_col = unique_column_name(documents, f"{output_col}_key")
        keyed = documents.withColumn(key_col, row_key("text"))
        hits = (materialize(self._hits(keyed, key_col, part)) for part in prior_parts)
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("item_ids", "word_ranges")
        )
        prior_hits = (
            reduce(DataFrame.union, hits)
            .groupBy(key_col)
            .agg(F.struct(*agg_exprs).alias(output_col))
        )
        scanned = keyed.join(prior_hits, key_col, "left").withColumn(
            output_col, self._findings(last_part, output_col)
        )
        return scanned.drop(key_col)

    def _hits(self, keyed: DataFrame, key_col: str, part: DataFrame) -> DataFrame:
        hits = F.filter(
            F.array(self._findings(part)), lambda findings: findings.n_hit > 0
        )
        return keyed.select(key_col, F.inline(hits))

    def _findings(self, part: DataFrame, prior_hits_col: str | None = None) -> Column:
        broadcast_automaton = part.sparkSession.sparkContext.broadcast(
            _build_automaton(part.toArrow(), self.window)
        )
        return map_texts(
            lambda texts, prior_hits: _scan(
                texts, prior_hits, *broadcast_automaton.value
            ),
            F.col("text"),
            _FINDINGS_SCHEMA,
            beside=[
                (
                    F.col(prior_hits_col)
                    if prior_hits_col
                    else F.lit(None).cast(f"struct<{_HITS_SCHEMA}>")
                )
            ],
        )


def index_benchmark(
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_bytes: int = 1 << 19,
) -> BenchmarkIndex:
    """Index every n-gram of ``window`` words in the ``fields`` of each ``item_id``.

    Pass several fields to cover both questions and answers. A field with fewer words is indexed as
    a single n-gram, and one that is null or has no words is ignored. Rows that share an id form one
    item. An item with a null id still produces hits but is omitted from ``item_ids``. Long fields
    are indexed in full, as overlapping chunks of a few hundred words. A chunk is rejected only if
    it exceeds ``max_bytes`` on its own.

    Every Python worker holds the automaton, which takes about 400 bytes per byte of benchmark text,
    so its input is capped at ``max_bytes``. A larger benchmark gives the same results but needs one
    scan per part plus a join, so set the limit as high as worker memory allows.
    """
    texts = F.explode(F.array(*(F.col(name).cast("string") for name in fields)))
    items = (
        benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
        .filter(F.size("words") > 0)
        .select(
            "item_id",
            F.explode(_split_overlapping_chunks(F.col("words"), window)).alias("text"),
        )
        .distinct()
        .withColumn(
            "bucket", F.pmod(F.xxhash64("item_id", "text"), F.lit(_NUM_BUCKETS))
        )
    )
    bucket_sizes = sorted(
        items.groupBy("bucket").agg(F.sum(F.octet_length("text"))).collect()
    )
    buckets, sizes = zip(*bucket_sizes or [(0, 0)])
    if max(sizes) > max_bytes:
        raise ValueError(
            f"single runs need {max(sizes)} bytes, more than max_bytes={max_bytes}"
        )
    bucket_groups = (
        buckets[batch] for batch in iter_batch_slices(np.array(sizes), max_bytes)
    )
    parts = (
        items.filter(F.col("bucket").between(group[0], group[-1]))
        for group in bucket_groups
    )
    return BenchmarkIndex(tuple(parts), window)


def find_contamination(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return each document's overlap with the benchmark.

    The output has ``doc_id``; ``n_words``; ``n_hit``, the number of words in any matched n-gram;
    and ``item_ids``, sorted as strings. Overlapping matches are merged and reported as
    ``word_ranges`` and as ``spans`` of code points in the original text, with exclusive ends.

    Null and empty texts have no words and no hits. Long texts are scanned in full. Duplicate rows
    and rows with null ids are preserved. Empty input gives empty output, and other columns are
    ignored.
    """
    scanned = index.with_findings(documents.select("doc_id", "text"), "found")
    return scanned.select("doc_id", "found.*")


def drop_contaminated(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the rows with no hits, including those with null text, with all columns unchanged."""
    findings_col = unique_column_name(documents, "found")
    return (
        index.with_findings(documents, findings_col)
        .filter(F.col(findings_col).n_hit == 0)
        .drop(findings_col)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount, source items and location of benchmark overlap in each document."""
    index = index_benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def _split_overlapping_chunks(words: Column, window: int) -> Column:
    """Split ``words`` into overlapping text chunks so that each n-gram falls in exactly one."""
    last_start = F.greatest(F.size(words) - window + 1, F.lit(1))
    return F.transform(
        F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_CHUNK)),
        lambda start: F.array_join(
            F.slice(words, start, _WINDOWS_PER_CHUNK + window - 1), " "
        ),
    )


def _normalize_texts(texts: Texts) -> tuple[Spans, str, np.ndarray]:
    """Return word spans, the space-delimited text (one character per byte) and space positions."""
    words = texts.lowered().words(LETTERS)
    joined, spaces = words.joined()
    return words, " " + joined.decode("latin-1"), spaces


def _build_automaton(
    items: pa.Table, window: int
) -> tuple[ahocorasick.Automaton, np.ndarray, list[tuple]]:
    """Return an automaton mapping distinct n-grams to ids, plus their word counts and item ids."""
    words, normalized, spaces = _normalize_texts(
        Texts.of(items["text"].combine_chunks())
    )
    items_by_pattern = defaultdict(set)
    for item_id, first, end in zip(
        items["item_id"].to_pylist(), words.offsets, words.offsets[1:]
    ):
        width = min(window, end - first)
        for start in range(first, end - width + 1) if width else ():
            items_by_pattern[normalized[spaces[start] : spaces[start + width] + 1]].add(
                item_id
            )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(items_by_pattern):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    widths = np.array(
        [pattern.count(" ") - 1 for pattern in items_by_pattern], np.int64
    )
    return automaton, widths, [tuple(ids - {None}) for ids in items_by_pattern.values()]


def _scan(
    texts: Texts,
    prior_hits: pa.StructArray,
    automaton: ahocorasick.Automaton,
    widths: np.ndarray,
    item_ids: list[tuple],
) -> pa.Array:
    words, normalized, spaces = _normalize_texts(texts)
    matches = chain.from_iterable(automaton.iter(normalized) if len(widths) else ())
    match_ends, pattern_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
    ends = np.searchsorted(spaces, match_ends)
    starts = ends - widths[pattern_ids]
    text_ids = np.searchsorted(words.offsets, starts, "right") - 1
    within_text = ends <= words.offsets[text_ids + 1]

    prior_items, prior_ranges = prior_hits.flatten()
    matched_items = [set(ids or ()) for ids in prior_items.to_pylist()]
    for text_id, pattern_id in set(
        zip(text_ids[within_text].tolist(), pattern_ids[within_text].tolist())
    ):
        matched_items[text_id].update(item_ids[pattern_id])
    prior_bounds = unpack_ranges(prior_ranges, words.offsets[:-1])
    starts, ends = merge_overlaps(
        *np.hstack([prior_bounds, (starts[within_text], ends[within_text])])
    )

    hit_offsets = np.searchsorted(starts, words.offsets)
    base_offsets = words.offsets[owners(hit_offsets)]
    spans = to_struct_array(
        start=texts.code_points_before(words.starts[starts]),
        end=texts.code_points_before(words.ends[ends - 1]),
    )
    return to_struct_array(
        n_words=words.counts(),
        n_hit=segment_sum(ends - starts, hit_offsets),
        item_ids=pa.array(map(sorted, matched_items), pa.list_(pa.string())),
        word_ranges=to_list_array(
            to_struct_array(start=starts - base_offsets, end=ends - base_offsets),
            hit_offsets,
        ),
        spans=to_list_array(spans, hit_offsets),
    )
