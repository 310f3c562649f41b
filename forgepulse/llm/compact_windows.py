"""MinHash signatures for all passages of a token sequence, without hashing each one separately.

In the Cartesian tree of a hash sequence, each node is the minimum of the range its subtree covers.
That node is the MinHash of every passage in the range that contains it, so three positions (left
end, minimum and right end), called a *compact window*, represent all those passages (Peng, Wang and
Deng, 2023). Only about ``2 / width`` of the nodes cover a passage of ``width`` tokens.

All functions process batches of sequences, passed as flat 32-bit tokens with offsets. Every
sequence has at least ``width`` tokens, and a passage is identified by its start position.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forgepulse.llm.arrays import (
    counts_to_offsets,
    iter_batch_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_PAIRS_PER_BATCH = 1 << 13


def passage_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left, minimum and right positions of each node covering at least ``width`` tokens.

    These nodes are the passage minima, taking the leftmost on ties. Their ancestors are also in
    this set, so each range ends at the nearest smaller node in the set on either side.
    """
    keys = _pack_token_positions(hashes)
    minima, covered = keys, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    minima = minima[passage_starts(offsets, width)]
    nodes = minima[run_offsets(minima)[:-1]]
    min_positions = (nodes & _POSITION_MASK).view(np.int64)

    sequence_ids = np.searchsorted(offsets, min_positions, "right") - 1
    prev_smaller = np.append(min_positions, -1)[_nearest_smaller(nodes)]
    next_smaller = np.append(min_positions[::-1], len(keys))[
        _nearest_smaller(nodes[::-1])
    ][::-1]
    left = np.maximum(prev_smaller + 1, offsets[sequence_ids])
    return left, min_positions, np.minimum(next_smaller, offsets[sequence_ids + 1]) - 1


def compute_signature_intervals(
    tokens: np.ndarray, offsets: np.ndarray, width: int, hash_seeds: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Intersect the compact windows of several hash functions.

    Returns intervals of passages that share all MinHash values: the signature, the first and last
    start, and the *pivot*. The pivot is the position of the first minimum and is used to align two
    intervals. It is -1 in periodic text, where a minimum recurs within the interval.
    """
    tilings = []
    for multiplier in splitmix64(np.array(hash_seeds)).astype(np.uint32) | 1:
        left, min_positions, right = compact_windows(
            tokens * multiplier, offsets, width
        )
        first_starts = np.maximum(left, min_positions - width + 1)
        tilings.append(
            (first_starts, np.minimum(min_positions, right - width + 1), min_positions)
        )

    first_starts = np.sort(np.concatenate([tiling[0] for tiling in tilings]))
    first_starts = first_starts[run_offsets(first_starts)[:-1]]
    signatures = np.full(len(first_starts), hash_seeds[0])
    last_starts = len(tokens)
    for window_firsts, window_lasts, min_positions in reversed(tilings):
        window_ids = np.searchsorted(window_firsts, first_starts, "right") - 1
        pivots = min_positions[window_ids]
        last_starts = np.minimum(last_starts, window_lasts[window_ids])
        signatures = splitmix64(signatures) + tokens[pivots]

    runs = run_offsets(signatures, np.searchsorted(offsets, first_starts, "right"))
    run_starts, run_ends = runs[:-1], runs[1:] - 1
    pivots = np.where(run_starts == run_ends, pivots[run_starts], -1)
    return (
        signatures[run_starts].view(np.int64),
        first_starts[run_starts],
        last_starts[run_ends],
        pivots,
    )


def are_passages_similar(
    query: np.ndarray,
    candidate: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Return whether the passages at ``starts`` of two aligned sequences are near duplicates.

    Their token sets must have a Jaccard similarity of at least ``threshold``. The query passage
    must also start and end with a shared token, so that a match does not extend into the unrelated
    text around a duplicate.
    """
    query_keys = np.sort(_pack_token_positions(query))
    candidate_keys = np.sort(_pack_token_positions(candidate))
    union_sizes = _count_distinct_tokens(
        np.sort(np.concatenate([query_keys, candidate_keys])), len(query), width
    )[starts]
    size_sums = sum(
        _count_distinct_tokens(keys, len(query), width)[starts]
        for keys in (query_keys, candidate_keys)
    )
    is_similar = (size_sums - union_sizes) / union_sizes >= threshold
    for end in (0, width - 1):
        to_check = np.flatnonzero(
            is_similar & (query[starts + end] != candidate[starts + end])
        )
        positions = starts[to_check]
        search_keys = query[positions + end].astype(np.uint64) << np.uint64(
            32
        ) | positions.astype(np.uint64)
        is_similar[to_check] = np.searchsorted(
            candidate_keys, search_keys
        ) < np.searchsorted(candidate_keys, search_keys + width)
    return is_similar


def find_first_similar(
    tokens: np.ndarray,
    offsets: np.ndarray,
    search_bounds: tuple[np.ndarray, np.ndarray],
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """For each passage at ``starts``, return the first similar passage in any alignment, or -1.

    Sequences are grouped. ``search_bounds`` holds two positions per sequence: the start of its
    group and the end of the sequences it is compared with. Only pairs that
    :func:`are_passages_similar` is guaranteed to reject are pruned.
    """
    keys = np.sort(_pack_token_positions(tokens))
    positions = (keys & _POSITION_MASK).view(np.int64)
    search_starts, search_ends = (
        np.repeat(bounds, np.diff(offsets)) for bounds in search_bounds
    )
    runs = run_offsets(tokens[positions], search_starts[positions])
    seen = np.empty(len(tokens), bool)
    seen[positions] = (
        np.repeat(positions[runs[:-1]], np.diff(runs)) < search_ends[positions]
    )
    # Jaccard similarity is at most the fraction of a passage's tokens that occur anywhere earlier.
    seen_counts, set_sizes = (
        _count_distinct_tokens(x, len(tokens), width)
        for x in (keys[seen[positions]], keys)
    )
    can_match = (seen_counts[starts] / set_sizes[starts] >= threshold) & seen[starts]
    output_indices = np.flatnonzero(can_match & seen[starts + width - 1])
    queries = starts[output_indices]

    # Implicit inverted index from tokens to distinct passages: postings are never materialized.
    candidates = passage_starts(offsets, width)
    dedup_keys = passage_hashes(tokens, candidates, width) ^ splitmix64(
        search_starts[candidates]
    ).view(np.int64)
    candidates = np.sort(candidates[np.unique(dedup_keys, return_index=True)[1]])
    rank = counts_to_offsets(np.bincount(candidates, minlength=len(tokens)))
    first_rank = rank[
        np.maximum(positions - _previous_occurrence_distances(keys, width) + 1, 0)
    ]
    posting_offsets = counts_to_offsets(rank[positions + 1] - first_rank)

    def find_key_indices(token_positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        search_keys = tokens[token_positions].astype(np.uint64) << np.uint64(
            32
        ) | bounds.astype(np.uint64)
        return np.searchsorted(keys, search_keys)

    # A match contains the query's first and last tokens, so scan only the shorter posting list.
    head_range, tail_range = (
        posting_offsets[
            np.stack(
                [
                    find_key_indices(queries + end, search_starts[queries]),
                    find_key_indices(queries + end, search_ends[queries]),
                ]
            )
        ]
        for end in (0, width - 1)
    )
    cursor, stop = np.where(
        head_range[1] - head_range[0] <= tail_range[1] - tail_range[0],
        head_range,
        tail_range,
    )
    # Each bit that differs between two sketches implies a token found in only one of the passages.
    sketches = _build_bitset_sketches(tokens, width)
    passages = sliding_window_view(tokens, width)
    max_distance = int(2 * width * (1 - threshold) / (1 + threshold) + 1e-6)
    matches = np.full(len(starts), -1)
    pending = np.arange(len(queries))
    step = 1
    while len(
        pending := pending[
            (cursor[pending] < stop[pending]) & (matches[output_indices[pending]] < 0)
        ]
    ):
        counts = np.minimum(stop[pending] - cursor[pending], step)
        for batch in iter_batch_slices(counts, _PAIRS_PER_BATCH):
            query_ids = np.repeat(pending[batch], counts[batch])
            postings = concat_ranges(cursor[pending[batch]], counts[batch])
            key_indices = np.searchsorted(posting_offsets, postings, "right") - 1
            candidate_pos = candidates[
                first_rank[key_indices] + postings - posting_offsets[key_indices]
            ]
            query_pos = queries[query_ids]
            distances = np.sum(
                [
                    np.bitwise_count(bits[query_pos] ^ bits[candidate_pos])
                    for bits in sketches
                ],
                axis=0,
            )
            to_check = np.flatnonzero(distances <= max_distance)
            query_ids, query_pos, candidate_pos = (
                query_ids[to_check],
                query_pos[to_check],
                candidate_pos[to_check],
            )
            is_similar = _are_rows_similar(
                passages[query_pos],
                passages[candidate_pos],
                set_sizes[query_pos] + set_sizes[candidate_pos],
                threshold,
            )
            matched_ids, first_indices = np.unique(
                query_ids[is_similar], return_index=True
            )
            matches[output_indices[matched_ids]] = candidate_pos[is_similar][
                first_indices
            ]
        cursor[pending] += counts
        step = min(4 * step, _PAIRS_PER_BATCH)
    return matches


def find_next_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the position of each token's next occurrence, or ``len(tokens)`` if there is none."""
    positions = (np.sort(_pack_token_positions(tokens)) & _POSITION_MASK).view(np.int64)
    repeat_indices = np.flatnonzero(np.diff(tokens[positions]) == 0)
    next_positions = np.full(len(tokens), len(tokens))
    next_positions[positions[repeat_indices]] = positions[repeat_indices + 1]
    return next_positions


def passage_hashes(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each passage. Like the similarity check, it ignores token order."""
    prefix_sums = counts_to_offsets(splitmix64(tokens).view(np.int64))
    return prefix_sums[starts + width] - prefix_sums[starts]


def _are_rows_similar(
    queries: np.ndarray, candidates: np.ndarray, size_sums: np.ndarray, threshold: float
) -> np.ndarray:
    """Row-wise :func:`are_passages_similar`. ``size_sums`` is the sum of each pair's set sizes."""
    is_similar = (queries == candidates).all(axis=1)
    rows = np.flatnonzero(~is_similar)
    for end in (0, -1):
        rows = rows[(candidates[rows] == queries[rows, end, None]).any(axis=1)]
    merged = np.sort(np.concatenate([queries[rows], candidates[rows]], axis=1))
    union_sizes = 1 + np.count_nonzero(merged[:, 1:] != merged[:, :-1], axis=1)
    is_similar[rows] = (size_sums[rows] - union_sizes) / union_sizes >= threshold
    return is_similar


def _pack_token_positions(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64) << np.uint64(32) | np.arange(
        len(tokens), dtype=np.uint64
    )


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest smaller predecessor, or -1, using pointer jumping.

    A run of values that differ only in position, as in periodic text, is skipped in one jump.
    """
    runs = run_offsets(values >> np.uint64(32))
    run_starts = np.repeat(runs[:-1], np.diff(runs))
    nearest = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values))
    while len(pending := pending[values[nearest[pending]] > values[pending]]):
        nearest[pending] = nearest[run_starts[nearest[pending]]]
        pending = pending[nearest[pending] >= 0]
    return nearest


def _build_bitset_sketches(tokens: np.ndarray, width: int) -> np.ndarray:
    """Build a 256-bit sketch per passage, stored as a column, in which each token sets one bit."""
    bits = np.zeros((4, len(tokens)), np.uint64)
    covered = 1
    bits[tokens >> 6 & 3, np.arange(len(tokens))] = np.uint64(1) << (
        tokens & 63
    ).astype(np.uint64)
    while covered < width:
        step = min(covered, width - covered)
        bits = bits[:, :-step] | bits[:, step:]
        covered = covered + step
    return bits


def _previous_occurrence_distances(sorted_keys: np.ndarray, width: int) -> np.ndarray:
    """Return the distance from each token to its previous occurrence, capped at ``width``."""
    return np.append(width, np.minimum(np.diff(sorted_keys), width).view(np.int64))


def _count_distinct_tokens(
    sorted_keys: np.ndarray, n_tokens: int, width: int
) -> np.ndarray:
    """Count the distinct tokens in the passage at each start by counting first occurrences."""
    positions = (sorted_keys & _POSITION_MASK).view(np.int64)
    distances = _previous_occurrence_distances(sorted_keys, width)
    increments = np.bincount(
        np.maximum(positions - distances + 1, 0), minlength=n_tokens + 1
    )
    return np.cumsum(increments - np.bincount(positions + 1, minlength=n_tokens + 1))
