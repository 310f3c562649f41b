"""Substring deduplication: remove exact and near duplicates of passages in earlier documents.

1. Tokenize texts into sequences of hashed word shingles, stored in pages.
2. Use compact windows to find intervals of passages with the same MinHash signature in each band.
   Most occur in only one document, so they are shuffled as packed binaries and unpacked if shared.
3. Pair each interval whose signature occurs in an earlier document with the first occurrence, so a
   passage in a million documents produces a million candidates rather than all pairs.
   Merge candidates that overlap along the same alignment, across all bands.
4. Verify every passage of a candidate against its counterpart using exact Jaccard similarity.
5. Compare each unmatched passage with all earlier passages that share its signature, even removed
   ones, so no duplicate is missed because the first occurrence was a false positive.
   This step tries every alignment, so it also handles periodic text, which has no unique alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    pack_binaries,
    to_list_array,
    merge_overlaps,
    counts_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    splitmix64,
    to_struct_array,
    segment_sum,
    unpack_binaries,
    unpack_ranges,
)
from forgepulse.llm.compact_windows import (
    are_passages_similar,
    find_first_similar,
    find_next_occurrences,
    passage_starts,
    compute_signature_intervals,
)
from forgepulse.llm.corpus import read_table, limit_disk_usage, unique_column_name
from forgepulse.llm.texts import CHUNK_BYTES, Texts, map_texts, chunk_slices
from forgepulse.plans.lineage import materialize, materialize_with_metrics, release
from forgepulse.session import shuffle_partitions

# A page stores the passages that start in it, plus enough overlap for any candidate starting there.
_PASSAGES_PER_PAGE = 4096
_PASSAGES_PER_CANDIDATE = 512
_TOKEN_BYTES = 4
# Shuffle a few bands at a time so that adding bands needs little extra disk space.
_BANDS_PER_PASS = 3
# A hot signature's intervals are split into blocks; each pair of blocks is compared in one tile.
_BLOCK_HOLDERS = 8192
# Token bytes whose intervals are bucketed per batch. A bucket receives about as many intervals.
_SHUFFLE_BATCH_BYTES = 4 << 20
_MIN_BUCKETS = 256
# A signature with more intervals than this in one batch is spread over all buckets to avoid skew.
_HOT_SIGNATURE_THRESHOLD = 32

_PAGE_SCHEMA = "doc_id long, variant int, page long, tokens binary"
_MATCH_SCHEMA = (
    "doc_id long, variant int, signature long, pivot int, first int, last int, weight int,"
    " source_id long, contenders long, lead_id long, lead_variant int, lead_pivot int"
)
_SUMMARY_COLUMNS = ("source_id", "contenders", "lead_id", "lead_variant", "lead_pivot")
_ALIGNMENT_KEYS = ("doc_id", "variant", "lead_id", "lead_variant", "shift")
_PASSAGE_SCHEMA = "doc_id long, variant int, start long, end long, source_id long"
_BUCKET_SCHEMA = "bucket long, intervals binary"
_FOUND_RUN_SCHEMA = "stretch long, start long, last long, source_id long"
_CLEANED_TEXT_SCHEMA = (
    "text string, words long, spans array<struct<start: long, end: long>>"
)
_INTERVAL_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("signature", "<i8"),
        ("pivot", "<i4"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("weight", "<i4"),
    ]
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PassageSearch:
    """Settings for matching passages of ``min_words`` with shingle Jaccard index >= ``similarity``.

    Two passages become candidates if all ``hashes_per_band`` MinHash values match in any of the
    ``bands``. With the defaults, the probability is 100% for identical passages and 99.8% for a
    single passage at the threshold; a longer duplicate has many chances to match.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 6
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a search needs 1 <= shingle_words <= min_words, 0 < similarity <= 1"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage of ``min_words``."""
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return the word ranges (``start``, ``end``) per ``doc_id`` that duplicate a ``source_id``.

    The source is a document with a lower id. Ranges may overlap. Words are split on ASCII
    whitespace, with A to Z lowercased. ``variant`` distinguishes texts that share an id.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        _text_variant_hash().alias("variant"),
        F.col("text").cast("string"),
    )
    with limit_disk_usage(documents.sparkSession):
        pages, metrics = materialize_with_metrics(
            texts.mapInArrow(partial(_tokenize_pages, search), _PAGE_SCHEMA),
            size=F.sum(F.length("tokens")),
        )
        buckets = max((metrics["size"] or 0) // _SHUFFLE_BATCH_BYTES, _MIN_BUCKETS)
        bands = np.arange(search.bands * search.hashes_per_band).reshape(
            search.bands, -1
        )
        pass_results = [
            _find_signature_matches(
                pages, search, bands[start : start + _BANDS_PER_PASS], buckets
            )
            for start in range(0, search.bands, _BANDS_PER_PASS)
        ]
        matches_by_pass = [_with_signature_summary(*tables) for tables in pass_results]
        duplicates = _find_duplicates_of_leads(
            reduce(DataFrame.union, matches_by_pass), pages, search
        )
        for matches, tables in zip(matches_by_pass, pass_results):
            duplicates = duplicates.union(
                _find_remaining_duplicates(matches, duplicates, pages, search)
            )
            release(*tables)
        release(pages)
    return duplicates


def remove_duplicate_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from each row's ``text``.

    Adds ``removed_words``, ``removed_spans`` (code point offsets into the original text),
    ``source_ids`` (the documents where they first appeared) and ``is_source`` (whether this
    document is the source for a later one). Whitespace around a removed span is preserved.

    Null, empty and short texts are unchanged, as are passages that repeat only within one document.
    Long texts are searched in full. Rows that share an id count as one document, and get the same
    removals if their texts are equal. Rows with a null id are neither modified nor used as sources.
    Empty input gives empty output. Columns with an output name are replaced; others pass through.
    """
    variant_col, join_key, matches_col, cleaned_col = (
        unique_column_name(documents, name)
        for name in ("variant", "owner", "found", "cut")
    )
    # Collect only a document's own duplicates, not its copies', so its length bounds the set size.
    duplicates_by_doc = (
        find_duplicate_passages(documents, search)
        .selectExpr(
            "stack(2, doc_id, struct(variant, struct(start, end) AS words, source_id),"
            f" source_id, NULL) AS ({join_key}, repeat)"
        )
        .groupBy(join_key)
        .agg(
            F.struct(
                F.collect_set("repeat").alias("repeats"),
                F.bool_or(F.isnull("repeat")).alias("is_source"),
            ).alias(matches_col)
        )
    )
    doc_duplicates = F.coalesce(F.col(matches_col).repeats, F.array())
    variant_duplicates = F.filter(
        doc_duplicates, lambda x: x.variant == F.col(variant_col)
    )
    text = F.col("text").cast("string")
    duplicates = F.col(matches_col)
    cleaned = F.col(cleaned_col)
    has_duplicates = F.size(duplicates) > 0
    return (
        documents.withColumn(variant_col, _text_variant_hash())
        .join(duplicates_by_doc, F.col("doc_id") == F.col(join_key), "left")
        .withColumns(
            {
                "is_source": F.col(matches_col).is_source.eqNullSafe(True),
                matches_col: variant_duplicates,
            }
        )
        .withColumn(
            cleaned_col,
            map_texts(
                _remove_repeated_spans,
                F.when(has_duplicates, text),
                _CLEANED_TEXT_SCHEMA,
                beside=[duplicates.words],
            ),
        )
        .withColumns(
            {
                "text": F.when(has_duplicates, cleaned.text).otherwise(text),
                "removed_words": cleaned.words,
                "removed_spans": cleaned.spans,
                "source_ids": F.sort_array(F.array_distinct(duplicates.source_id)),
            }
        )
        .drop(variant_col, join_key, matches_col, cleaned_col)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate passages removed, plus details of the removals."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shares_passage = F.col("is_source") | (F.col("removed_words") > 0)
    return remove_duplicate_passages(documents).withColumn(
        "shares_passage", shares_passage
    )


def _text_variant_hash() -> Column:
    return F.hash(F.col("text").cast("string"))


def _find_signature_matches(
    pages: DataFrame, search: PassageSearch, bands: np.ndarray, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return intervals with a shared or hot signature, and a summary per shared hot signature."""
    page_tokens = F.substring(
        "tokens", 1, _TOKEN_BYTES * (_PASSAGES_PER_PAGE + search.width - 1)
    )
    intervals = materialize(
        pages.withColumn("tokens", page_tokens)
        .mapInArrow(partial(_bucket_intervals, search, bands, buckets), _BUCKET_SCHEMA)
        .repartition(shuffle_partitions(pages.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_shared_intervals, _MATCH_SCHEMA)
    )
    hot_summaries = intervals.filter("weight > 1").select(
        "signature", F.struct(*_SUMMARY_COLUMNS).alias("crowd")
    )
    return intervals, materialize(hot_summaries.distinct())


def _with_signature_summary(
    intervals: DataFrame, hot_summaries: DataFrame
) -> DataFrame:
    """Return intervals whose signature occurs in multiple documents, with the signature's summary.

    The summary holds the earliest document (``source_id``), the lead (the first interval with a
    pivot) and the number of ``contenders``, which is 0 when comparing with the lead is sufficient.
    """
    return (
        intervals.join(hot_summaries, "signature", "left")
        .withColumns(
            {name: F.coalesce(name, f"crowd.{name}") for name in _SUMMARY_COLUMNS}
        )
        .filter("source_id IS NOT NULL")
        .drop("crowd", "weight")
    )


def _find_duplicates_of_leads(
    matches: DataFrame, pages: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return runs of passages that match their counterparts in the signature's lead document."""
    candidates = _build_candidates(matches, search)
    excerpts = _extract_excerpts(candidates, pages)
    verified = _with_tokens(candidates, excerpts).mapInArrow(
        partial(_verify_candidates, search), _PASSAGE_SCHEMA
    )
    duplicates = materialize(verified)
    release(candidates, excerpts)
    return duplicates


def _find_remaining_duplicates(
    matches: DataFrame,
    known_duplicates: DataFrame,
    pages: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Return passages not in ``known_duplicates`` that match an earlier one with their signature."""
    intervals = _get_unresolved_intervals(matches, known_duplicates, pages, search)
    group_cols = ("signature", "blocks", "tokens", "open")
    block = F.pmod("stretch", "blocks")
    other_block = F.col("other")
    tile = F.xxhash64(
        "signature", F.least(block, other_block), F.greatest(block, other_block)
    )
    matched_runs = materialize(
        intervals.groupBy("stretch", *group_cols)
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(tile.alias("tile"), "doc_id", "stretch", "tokens", "open")
        .repartition(shuffle_partitions(pages.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(partial(_find_repeats_in_tiles, search), _FOUND_RUN_SCHEMA)
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("start", "last", "source_id")).alias("runs"))
        .mapInArrow(_resolve_earliest_sources, _FOUND_RUN_SCHEMA)
    )
    unresolved = intervals.filter("size(open) > 0")
    # Only the first of each set of identical spans was searched; the later ones duplicate it.
    earliest_docs = unresolved.groupBy("stretch").agg(
        F.min("doc_id").alias("source_id")
    )
    with_source = unresolved.join(earliest_docs, "stretch")
    near_duplicates = (
        with_source.filter("doc_id = source_id")
        .drop("source_id")
        .join(matched_runs, "stretch")
    )
    pair_keys = ("doc_id", "variant", "source_id")
    runs = near_duplicates.selectExpr(
        *pair_keys, "array(first + start) AS starts", "array(first + last) AS lasts"
    ).union(
        with_source.filter("doc_id > source_id").selectExpr(
            *pair_keys,
            *(
                f"transform(open, run -> first + run.{bound})"
                for bound in ("start", "last")
            ),
        )
    )
    duplicates = materialize(
        _merge_runs(runs, *pair_keys)
        .selectExpr(*pair_keys, "inline(arrays_zip(starts, lasts)) AS (start, last)")
        .withColumn("end", F.col("last") + search.min_words)
        .select(known_duplicates.columns)
    )
    release(intervals, matched_runs)
    return duplicates


def _merge_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping runs per key into sorted ``starts`` and ``lasts`` arrays."""
    bounds = (
        F.sort_array(F.flatten(F.collect_list(x))).alias(x) for x in ("starts", "lasts")
    )
    return (
        runs.groupBy(*keys)
        .agg(*bounds)
        .selectExpr(
            *keys,
            "filter(starts, (start, at) -> ifnull(start > get(lasts, at - 1) + 1, true)) AS starts",
            "filter(lasts, (last, at) -> ifnull(get(starts, at + 1) > last + 1, true)) AS lasts",
        )
    )


def _get_unresolved_intervals(
    matches: DataFrame,
    known_duplicates: DataFrame,
    pages: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Return unresolved intervals and their potential sources, with their ``tokens``.

    ``open`` holds the runs of passages with no source yet, relative to ``first``. Intervals with
    the same signature, tokens and unresolved passages share a ``stretch`` hash.
    """
    page_keys = ["doc_id", "variant", "page"]
    resolved_runs = known_duplicates.selectExpr(
        "*", f"end - {search.min_words} AS last"
    ).selectExpr(
        "doc_id",
        "variant",
        f"explode(sequence(start DIV {_PASSAGES_PER_PAGE}, last DIV {_PASSAGES_PER_PAGE})) AS page",
        "array(int(start)) AS starts",
        "array(int(last)) AS lasts",
    )
    gaps_expr = f"""zip_with(
        array_prepend(lasts, -1),
        array_append(starts, int((page + 1) * {_PASSAGES_PER_PAGE})),
        (before, next) -> struct(before + 1 AS start, next - 1 AS last))"""
    page_gaps = _merge_runs(resolved_runs, *page_keys).selectExpr(
        *page_keys, f"{gaps_expr} AS gaps"
    )
    num_blocks = F.ceil(F.col("contenders") / _BLOCK_HOLDERS).alias("blocks")
    unresolved_expr = """transform(
        filter(
            coalesce(gaps, array(struct(first AS start, last))),
            gap -> gap.start <= last AND gap.last >= first),
        gap -> struct(
            greatest(gap.start - first, 0) AS start, least(gap.last, last) - first AS last))"""
    annotated = materialize(
        matches.filter("contenders > 0")
        .withColumn("page", F.expr(f"first DIV {_PASSAGES_PER_PAGE}"))
        .join(page_gaps, page_keys, "left")
        .withColumn(
            "open", F.expr(f"if(doc_id > source_id, {unresolved_expr}, array())")
        )
        .select(*page_keys, "signature", "first", "last", "open", num_blocks)
    )
    last_unresolved = (
        annotated.filter("size(open) > 0")
        .groupBy("signature")
        .agg(F.max("doc_id").alias("by"))
    )
    offset = F.col("first") % _PASSAGES_PER_PAGE
    length = F.expr("last - first") + search.width
    tokens = F.substring("tokens", offset * _TOKEN_BYTES + 1, length * _TOKEN_BYTES)
    intervals = materialize(
        annotated.join(last_unresolved, "signature")
        .filter("doc_id < by OR size(open) > 0")
        .join(pages.dropDuplicates(page_keys).hint("merge"), page_keys)
        .select(
            "doc_id",
            "variant",
            "first",
            "signature",
            "blocks",
            "open",
            tokens.alias("tokens"),
        )
        .withColumn("stretch", F.xxhash64("signature", "tokens", "open"))
    )
    release(annotated)
    return intervals


def _build_candidates(matches: DataFrame, search: PassageSearch) -> DataFrame:
    """Build pairs of aligned token spans: ``ours`` in a document and ``theirs`` in an earlier one.

    Only intervals with a pivot are considered, and the first for each signature is its lead.
    """
    paired = (
        matches.filter("doc_id > lead_id AND pivot >= 0")
        .withColumn("shift", F.expr("pivot - lead_pivot"))
        .select(*_ALIGNMENT_KEYS, "first", "last")
    )
    return materialize(
        paired.repartition(shuffle_partitions(matches.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_merge_aligned_intervals, paired.schema)
        .withColumn(
            "first",
            F.explode(F.sequence("first", "last", F.lit(_PASSAGES_PER_CANDIDATE))),
        )
        .withColumn(
            "size",
            F.expr(f"least(last - first, {_PASSAGES_PER_CANDIDATE - 1})")
            + search.width,
        )
        .selectExpr(
            "struct(doc_id, variant, first, size) AS ours",
            "struct(lead_id AS doc_id, lead_variant AS variant, first - shift AS first, size)"
            " AS theirs",
        )
    )


def _extract_excerpts(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``tokens`` of each distinct span, clipped to the bounds of its text."""
    spans = (
        candidates.selectExpr(
            "stack(2, true, ours, false, theirs) AS (is_ours, stretch)"
        )
        .filter("stretch IS NOT NULL")
        .distinct()
        .selectExpr("*", "stretch.*", "greatest(stretch.first, 0) AS start")
        .withColumn("page", F.expr(f"start DIV {_PASSAGES_PER_PAGE}"))
    )
    offset = F.col("start") % _PASSAGES_PER_PAGE
    length = F.expr("first + size - start")
    tokens = F.substring("tokens", offset * _TOKEN_BYTES + 1, length * _TOKEN_BYTES)
    page_keys = ["doc_id", "variant", "page"]
    joined = spans.join(pages.dropDuplicates(page_keys), page_keys)
    return materialize(joined.select("is_ours", "stretch", tokens.alias("tokens")))


def _with_tokens(candidates: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Add both sides' tokens to each candidate. ``lead`` counts tokens before the source starts."""
    target_excerpts = excerpts.filter("is_ours").selectExpr(
        "stretch AS ours", "tokens AS our_tokens"
    )
    source_excerpts = excerpts.filter("NOT is_ours").selectExpr(
        "stretch AS theirs", "tokens"
    )
    return (
        candidates.join(source_excerpts, "theirs")
        .join(target_excerpts, "ours")
        .selectExpr(
            "ours.*",
            "theirs.doc_id AS source_id",
            "greatest(-theirs.first, 0) AS lead",
            "our_tokens AS ours",
            "coalesce(tokens, X'') AS theirs",
        )
    )


def _build_document_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build a batch from the document keys of the selected ``rows`` and the given ``columns``."""
    doc_keys = {name: batch[name].take(rows) for name in ("doc_id", "variant")}
    return pa.record_batch(doc_keys | columns)


def _split_batches(batches: Batches, column: str, size: int = CHUNK_BYTES) -> Batches:
    return (
        batch[rows] for batch in batches for rows in chunk_slices(batch[column], size)
    )


def _tokenize_pages(search: PassageSearch, batches: Batches) -> Batches:
    for batch in _split_batches(batches, "text"):
        words = Texts.of(batch["text"]).lowered().words()
        hashes = words.hashes()
        shingles = np.zeros(len(words), np.uint64)
        for step in range(search.shingle_words):
            shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -step)
        tokens = splitmix64(shingles).astype(np.uint32)

        counts = np.maximum(
            (words.counts() - search.min_words) // _PASSAGES_PER_PAGE + 1, 0
        )
        rows = np.repeat(np.arange(len(batch)), counts)
        page = concat_ranges(np.zeros_like(counts), counts)
        starts = words.offsets[rows] + page * _PASSAGES_PER_PAGE
        remaining = words.offsets[rows + 1] - search.shingle_words + 1 - starts
        sizes = np.minimum(
            remaining, _PASSAGES_PER_PAGE + _PASSAGES_PER_CANDIDATE + search.width
        )
        packed_tokens = pack_binaries(
            tokens[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
        )
        yield _build_document_batch(batch, rows, page=page, tokens=packed_tokens)


def _iter_signature_intervals(
    search: PassageSearch, bands: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    width = search.width
    for batch in _split_batches(batches, "tokens"):
        tokens, offsets = unpack_binaries(batch["tokens"], np.uint32)
        doc_shifts = batch["page"].to_numpy() * _PASSAGES_PER_PAGE - offsets[:-1]
        next_occurrences = find_next_occurrences(tokens)
        token_rows = owners(offsets)
        for band in bands:
            signatures, firsts, lasts, pivots = compute_signature_intervals(
                tokens, offsets, width, band
            )
            rows = token_rows[firsts]
            packed = np.empty(len(firsts), _INTERVAL_DTYPE)
            is_periodic = (pivots < 0) | (next_occurrences[pivots] < lasts + width)
            for name in ("doc_id", "variant"):
                packed[name] = batch[name].to_numpy()[rows]
            packed["signature"], packed["weight"], shifts = (
                signatures,
                1,
                doc_shifts[rows],
            )
            packed["pivot"] = np.where(is_periodic, -1, pivots + shifts)
            packed["first"], packed["last"] = firsts + shifts, lasts + shifts
            yield packed


def _find_frequent_signatures(
    intervals: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows (lead first) and group offsets of signatures with a count above ``threshold``."""
    codes = (
        pa.array(intervals["signature"].copy()).dictionary_encode().indices.to_numpy()
    )
    rows = np.flatnonzero(np.bincount(codes)[codes] > threshold)
    variants, pivots, doc_ids = (
        intervals[name][rows] for name in ("variant", "pivot", "doc_id")
    )
    rows = rows[np.lexsort((variants, pivots, doc_ids, pivots < 0, codes[rows]))]
    return rows, run_offsets(codes[rows])


def _bucket_intervals(
    search: PassageSearch, bands: np.ndarray, buckets: int, batches: Batches
) -> Batches:
    """Hash-partition the pages' intervals into buckets by signature.

    A hot signature's summary needs only its lead and its first and last occurrence, whose weights
    sum to the total count. The rest get ``weight`` 0 and are spread over all buckets to avoid skew.
    """
    for batch in _split_batches(batches, "tokens", _SHUFFLE_BATCH_BYTES):
        intervals = np.concatenate(
            list(_iter_signature_intervals(search, bands, iter([batch])))
        )
        hot_rows, runs = _find_frequent_signatures(intervals, _HOT_SIGNATURE_THRESHOLD)
        doc_order = np.lexsort((intervals["doc_id"][hot_rows], owners(runs)))
        weights = np.zeros(len(hot_rows), np.int64)
        weights[doc_order[runs[:-1]]] = weights[doc_order[runs[1:] - 1]] = 1
        weights[runs[:-1]] += np.diff(runs) - 2
        intervals["weight"][hot_rows] = weights

        keys = np.where(
            intervals["weight"] > 0, intervals["signature"], np.arange(len(intervals))
        )
        bucket_ids = (splitmix64(keys) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        runs = run_offsets(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[runs[:-1]]].astype(np.int64),
                "intervals": pack_binaries(intervals.take(order), runs),
            }
        )


def _find_shared_intervals(batches: Batches) -> Batches:
    """Yield intervals that may be duplicates or sources. Those with weight 0 get a null summary."""
    for batch in _rebatch_by_key(_split_batches(batches, "intervals"), "bucket"):
        unpacked = unpack_binaries(batch["intervals"], np.uint8)[0].view(
            _INTERVAL_DTYPE
        )
        weighted, zero_weight = unpacked.compress(
            unpacked["weight"] > 0
        ), unpacked.compress(unpacked["weight"] == 0)
        rows, runs = _find_frequent_signatures(weighted, 1)
        intervals, run_starts, group_ids = weighted.take(rows), runs[:-1], owners(runs)
        doc_ids, counts = intervals["doc_id"].copy(), segment_sum(
            intervals["weight"], runs
        )
        source_ids = np.minimum.reduceat(doc_ids, run_starts)
        is_shared = source_ids < np.maximum.reduceat(doc_ids, run_starts)
        # A signature with exactly two intervals, both with pivots, needs only one comparison.
        is_ambiguous = (counts > 2) | (intervals["pivot"][runs[1:] - 1] < 0)
        match_rows = np.flatnonzero(
            (is_shared & is_ambiguous)[group_ids] | (doc_ids > source_ids[group_ids])
        )

        leads = (intervals[name][run_starts] for name in ("doc_id", "variant", "pivot"))
        summary = [
            pa.array(x[group_ids[match_rows]])
            for x in (source_ids, counts * is_ambiguous, *leads)
        ]
        yield _build_match_batch(intervals.take(match_rows), summary)
        yield _build_match_batch(
            zero_weight, [pa.nulls(len(zero_weight), column.type) for column in summary]
        )


def _build_match_batch(
    intervals: np.ndarray, summary: list[pa.Array]
) -> pa.RecordBatch:
    interval_cols = {name: intervals[name].copy() for name in _INTERVAL_DTYPE.names}
    return pa.record_batch(interval_cols | dict(zip(_SUMMARY_COLUMNS, summary)))


def _merge_aligned_intervals(batches: Batches) -> Batches:
    """Merge adjacent or overlapping intervals per alignment. Input must be sorted by document."""
    for batch in _rebatch_by_key(batches, "doc_id"):
        columns = [batch[name].to_numpy() for name in _ALIGNMENT_KEYS]
        order = np.lexsort(columns[::-1])
        runs = run_offsets(*(column[order] for column in columns))
        # Offset each alignment into its own range so that different alignments never merge.
        base_offsets = owners(runs) << 32
        firsts, lasts = (
            base_offsets + batch[name].to_numpy()[order] for name in ("first", "last")
        )
        firsts, ends = merge_overlaps(firsts, lasts + 2)
        rows = order[runs[firsts >> 32]]
        yield pa.record_batch(
            {name: column[rows] for name, column in zip(_ALIGNMENT_KEYS, columns)}
            | {"first": firsts.astype(np.int32), "last": (ends - 2).astype(np.int32)}
        )


def _verify_candidates(search: PassageSearch, batches: Batches) -> Batches:
    """Yield the word range and source of each run of consecutive verified passages."""
    for batch in _split_batches(batches, "ours"):
        target_tokens, offsets = unpack_binaries(batch["ours"], np.uint32)
        source_tokens, source_offsets = unpack_binaries(batch["theirs"], np.uint32)
        # Pad outside the source text with values that differ from the target to keep both aligned.
        padded_source = ~target_tokens
        padded_source[
            concat_ranges(
                offsets[:-1] + batch["lead"].to_numpy(), np.diff(source_offsets)
            )
        ] = source_tokens
        starts = passage_starts(offsets, search.width)
        is_similar = are_passages_similar(
            target_tokens, padded_source, starts, search.width, search.similarity
        )
        starts = starts[is_similar]
        rows = np.searchsorted(offsets, starts, "right") - 1
        runs = run_offsets(starts - np.arange(len(starts)), rows)
        starts += (batch["first"].to_numpy() - offsets[:-1])[rows]
        run_starts, run_lasts = runs[:-1], runs[1:] - 1
        yield _build_document_batch(
            batch,
            rows[run_starts],
            start=starts[run_starts],
            end=starts[run_lasts] + search.min_words,
            source_id=batch["source_id"].take(rows[run_starts]),
        )


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by ``key`` so that no key is split across batches."""
    buffered = []
    for batch in batches:
        last_key_start = run_offsets(batch[key].to_numpy())[-2]
        if last_key_start or buffered and buffered[-1][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_repeats_in_tiles(search: PassageSearch, batches: Batches) -> Batches:
    """Yield runs of unresolved passages with the first earlier document they match in each tile."""
    for batch in _rebatch_by_key(_split_batches(batches, "tokens"), "tile"):
        tokens, offsets = unpack_binaries(batch["tokens"], np.uint32)
        tiles, doc_ids = batch["tile"].to_numpy(), batch["doc_id"].to_numpy()
        search_bounds = tuple(
            np.repeat(offsets[runs[:-1]], np.diff(runs))
            for runs in (run_offsets(tiles), run_offsets(tiles, doc_ids))
        )
        firsts, lasts = unpack_ranges(batch["open"], offsets[:-1])
        starts = concat_ranges(firsts, lasts - firsts + 1)
        sources = find_first_similar(
            tokens, offsets, search_bounds, starts, search.width, search.similarity
        )
        starts = starts[sources >= 0]
        sources = sources[sources >= 0]
        token_rows = owners(offsets)
        rows = token_rows[starts]
        yield _build_runs_batch(
            batch, rows, starts - offsets[rows], doc_ids[token_rows[sources]]
        )


def _resolve_earliest_sources(batches: Batches) -> Batches:
    """Merge each span's ``runs`` across tiles, keeping the earliest source where they overlap."""
    for batch in batches:
        starts, lasts, sources = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        rows = owners(batch["runs"].offsets.to_numpy())
        counts = lasts - starts + 1
        rows = rows.repeat(counts)
        starts = concat_ranges(starts, counts)
        sources = sources.repeat(counts)
        order = np.lexsort((sources, starts, rows))
        earliest = order[run_offsets(rows[order], starts[order])[:-1]]
        yield _build_runs_batch(
            batch, rows[earliest], starts[earliest], sources[earliest]
        )


def _build_runs_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, source_ids: np.ndarray
) -> pa.RecordBatch:
    """Group the sorted passages of the given ``rows`` into consecutive runs with one source."""
    runs = run_offsets(starts - np.arange(len(starts)), rows, source_ids)
    run_starts, run_lasts = runs[:-1], runs[1:] - 1
    return pa.record_batch(
        {
            "stretch": batch["stretch"].take(rows[run_starts]),
            "start": starts[run_starts],
            "last": starts[run_lasts],
            "source_id": source_ids[run_starts],
        }
    )


def _remove_repeated_spans(texts: Texts, repeats: pa.ListArray) -> pa.Array:
    words = texts.words()
    firsts, ends = merge_overlaps(*unpack_ranges(repeats, words.offsets[:-1]))
    span_offsets = np.searchsorted(firsts, words.offsets)
    byte_starts = words.starts[firsts]
    byte_ends = words.ends[ends - 1]

    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        texts.offsets[1:] - 1
    ] = False
    cleaned = pack_binaries(
        texts.data[keep_mask], counts_to_offsets(segment_sum(keep_mask, texts.offsets))
    )
    spans = to_struct_array(
        start=texts.code_points_before(byte_starts),
        end=texts.code_points_before(byte_ends),
    )
    return to_struct_array(
        text=cleaned.view(pa.string()),
        words=segment_sum(ends - firsts, span_offsets),
        spans=to_list_array(spans, span_offsets),
    )
