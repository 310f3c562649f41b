"""Secret scanning: detect known credential patterns and statistically random tokens.

Each long token is tested for randomness against its encoding's alphabet. The Benjamini-Hochberg
procedure rejects non-random tokens as ordinary text, bounding the expected fraction of random
tokens among those rejected. It runs over the whole corpus, stratified by encoding and length
bucket, because both the power of the tests and the proportion of ordinary tokens depend on these.

Everything runs in the JVM. Texts are read once and never shuffled.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant_map
from forgepulse.llm.corpus import read_table
from forgepulse.llm.randomness import combined_p_value, infer_encoding, let
from forgepulse.plans.lineage import materialize


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports the full match if its secret is at least ``min_length`` long.

    The secret is capture group ``group`` of ``pattern``, and must be at the end of the match.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", "[0-9a-f]{16,}", min_length=16),
)

_RANDOM_TOKEN_RULE = Rule("random", "[A-Za-z0-9+/_-]{16,}", min_length=16)
# P-values are rounded up to log-scale bins to keep the histogram small for any corpus size.
_BINS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points. Spans are sorted by start, then in ``RULES`` order. Each rule's
    leftmost non-overlapping matches are always reported in full, so an assignment starts at its
    keyword. The randomness tests add spans of kind ``random_hex``, ``random_base64`` and so on,
    unless a rule already matched exactly the same secret.

    Null and empty texts have no spans. Long texts are not truncated. Duplicate rows and rows with
    null ids are preserved and count towards the statistics. Empty input gives empty output, and
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rule_spans = F.concat(
        *(_rule_spans(text, rule, rank) for rank, rule in enumerate(RULES))
    )
    scan_results = materialize(
        documents.select(
            "doc_id",
            rule_spans.alias("known"),
            _score_token_randomness(text).alias("tokens"),
        )
    )
    thresholds = constant_map(
        _compute_rejection_thresholds(scan_results, false_discovery_rate),
        "string",
        "long",
    )
    random_tokens = F.filter(
        "tokens", lambda token: token.grade < thresholds[token.stratum]
    )
    spans = F.sort_array(F.concat("known", random_tokens["span"]))
    return scan_results.select(
        "doc_id", _expand_to_full_matches(let(spans, _deduplicate_spans)).alias("spans")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return the secret ``value``, full ``length`` and ``end`` offset of each match.

    End offsets are cumulative sums of the lengths of the matches and the gaps before them.
    """
    pattern = F.lit(rule.pattern)

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(full_matches))
        offset_deltas = F.zip_with(
            gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group)
            if rule.group
            else full_matches
        )
        with_lengths = F.zip_with(
            values,
            full_matches,
            lambda value, match: F.struct(
                value.alias("value"), F.length(match).alias("length")
            ),
        )
        with_offsets = F.zip_with(
            with_lengths,
            let(offset_deltas, _prefix_sums),
            lambda match, end: match.withField("end", end.cast("long")),
        )
        return F.when(F.size(full_matches) > 0, with_offsets).otherwise(F.array())

    matches = let(F.regexp_extract_all(text, pattern, 0), locate_matches)
    return F.filter(matches, lambda match: F.length(match.value) >= rule.min_length)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling; appending one at a time would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))), numbers, scan_step
    )


def _span(match: Column, rank: int, kind: Column) -> Column:
    """Build a span struct with the secret's range and the ``match_start`` used for reporting."""
    fields = {
        "start": match.end - F.length(match.value),
        "rank": F.lit(rank),
        "end": match.end,
        "kind": kind,
        "match_start": match.end - match.length,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    return F.transform(
        _find_matches(text, rule), lambda match: _span(match, rank, F.lit(rule.kind))
    )


def _score_token_randomness(text: Column) -> Column:
    """Return the span, ``stratum`` and p-value bin (``grade``) per token with a known encoding."""

    def score_token(match: Column, encoding: Column) -> Column:
        encoding_name = encoding["name"]
        length_bucket = F.floor(2 * F.log2(F.length(match.value)))
        p_value = F.greatest(
            combined_p_value(match.value, encoding.alphabet), F.lit(_MIN_P_VALUE)
        )
        scored_token = F.struct(
            _span(
                match,
                len(RULES),
                F.concat_ws("_", F.lit(_RANDOM_TOKEN_RULE.kind), encoding_name),
            ).alias("span"),
            F.concat_ws("/", encoding_name, length_bucket).alias("stratum"),
            F.floor(-_BINS_PER_DECADE * F.log10(p_value)).alias("grade"),
        )
        return F.when(encoding.isNotNull(), scored_token)

    scored_tokens = F.transform(
        _find_matches(text, _RANDOM_TOKEN_RULE),
        lambda match: let(
            infer_encoding(match.value), lambda encoding: score_token(match, encoding)
        ),
    )
    return F.array_compact(scored_tokens)


def _compute_rejection_thresholds(
    scan_results: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest ``grade`` that Benjamini-Hochberg rejects as non-random in each stratum."""
    histogram = (
        scan_results.select(F.inline("tokens"))
        .groupBy("stratum", "grade")
        .count()
        .collect()
    )
    counts_by_stratum = defaultdict(dict)
    for stratum, grade, count in sorted(histogram, reverse=True):
        counts_by_stratum[stratum][grade] = count
    thresholds = {}
    for stratum, counts in counts_by_stratum.items():
        num_tokens = sum(counts.values())
        rejected_grades = (
            grade
            for grade, rank in zip(counts, accumulate(counts.values()))
            if 10 ** (-grade / _BINS_PER_DECADE)
            <= false_discovery_rate * rank / num_tokens
        )
        thresholds[stratum] = min(rejected_grades, default=max(counts) + 1)
    return thresholds


def _deduplicate_spans(spans: Column) -> Column:
    def should_keep(span: Column, i: Column) -> Column:
        prev_span = F.get(spans, i - 1)
        is_duplicate = span.start.eqNullSafe(prev_span.start) & span.end.eqNullSafe(
            prev_span.end
        )
        return (span.rank < len(RULES)) | ~is_duplicate

    return F.filter(spans, should_keep)


def _expand_to_full_matches(spans: Column) -> Column:
    """Expand each span from its secret to the full match, then re-sort the spans."""
    expanded_spans = F.transform(
        spans, lambda span: span.withField("start", span.match_start)
    )
    return F.transform(
        F.sort_array(expanded_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
