"""Match text against many literal keywords in a single pass.

Every archive row is tested against the whole vocabulary, making this the library's hottest code
path. The JVM regex engine tries alternatives sequentially at every position, so the keywords are
merged into a trie, with a prefilter that rejects most positions by their first three characters.
"""

import re
from collections.abc import Collection, Iterable
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant, map_lookup

_PREFILTER_LENGTH = 3


def contains_any(text: Column, keywords: Collection[str]) -> Column:
    """Return whether ``text`` contains at least one of the literal ``keywords``."""
    if not keywords:
        return F.lit(False)
    # Matching the prefilter and then using a lookbehind is faster than a lookahead at every position.
    prefix_wildcard = f"(?s:.{{{len(_leading_characters(keywords))}}})"
    return text.rlike(
        f"{_build_prefilter_pattern(keywords)}(?<=(?={_build_trie_pattern(keywords)}){prefix_wildcard})"
    )


def scan_for_any(text: Column, keywords: Collection[str], matcher: str) -> Column:
    """Match like :func:`contains_any` using the given ``matcher``, for full-archive scans.

    ``jvm`` stays in generated code, but its prefilter is ineffective on a large vocabulary whose
    keywords start with nearly every letter. ``arrow`` uses an automaton whose runtime is independent
    of the keywords, and is several times faster on such a vocabulary, including data transfer.
    """
    if matcher == "jvm" or not keywords:
        return contains_any(text, keywords)
    pattern = _build_trie_pattern(keywords)

    @F.arrow_udf("boolean")
    def contains_keyword(batch: pa.Array) -> pa.Array:
        return pc.match_substring_regex(batch, pattern)

    return contains_keyword(text)


def contains_any_word(text: Column, keywords: Collection[str]) -> Column:
    """Return whether ``text`` contains a keyword with no letter a-z directly before or after it."""
    if not keywords:
        return F.lit(False)
    return text.rlike(
        f"(?={_build_prefilter_pattern(keywords)})(?<![a-z]){_build_trie_pattern(keywords)}(?![a-z])"
    )


def find_labels(
    text: Column, keyword_labels: Iterable[tuple[str, object]], label_type: str
) -> Column:
    """Return the sorted, distinct labels of ``(keyword, label)`` pairs whose keyword is in ``text``.

    Keywords may overlap or contain each other. A single pass finds the longest keyword at each
    position, and each match also yields the labels of any keywords that are prefixes of it.
    """
    labels: dict[str, list] = {}
    for keyword, label in keyword_labels:
        labels.setdefault(keyword, []).append(label)
    if not labels:
        return constant([], f"array<{label_type}>")
    prefix_labels = {
        word: [
            label
            for end in range(len(word) + 1)
            for label in labels.get(word[:end], ())
        ]
        for word in labels
    }
    longest_matches = F.regexp_extract_all(
        text,
        F.lit(
            f"(?={_build_prefilter_pattern(labels)})(?=({_build_trie_pattern(labels)}))"
        ),
    )
    matched_labels = F.transform(
        longest_matches,
        lambda match: map_lookup(match, prefix_labels, f"array<{label_type}>"),
    )
    return F.sort_array(F.array_distinct(F.flatten(matched_labels)))


def find_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return the distinct ``keywords`` found in ``text``, in code point order."""
    return find_labels(text, ((keyword, keyword) for keyword in keywords), "string")


def _build_trie_pattern(keywords: Collection[str]) -> str:
    """Build a trie-based regex that matches exactly these keywords, preferring the longest."""
    prefix = commonprefix(list(keywords))
    suffixes = sorted({keyword[len(prefix) :] for keyword in keywords} - {""})
    if not suffixes:
        return re.escape(prefix)
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    ]
    quantifier = "?" if prefix in keywords else ""
    return f"{re.escape(prefix)}(?:{'|'.join(branches)}){quantifier}"


def _leading_characters(keywords: Collection[str]) -> list[list[str]]:
    length = min(_PREFILTER_LENGTH, *map(len, keywords))
    return [
        sorted({keyword[position] for keyword in keywords})
        for position in range(length)
    ]


def _build_prefilter_pattern(keywords: Collection[str]) -> str:
    return "".join(
        f"[{re.escape(''.join(chars))}]" for chars in _leading_characters(keywords)
    )
