"""Link 64-bit fingerprints by Hamming distance using anchor-point covering (Afrati et al., 2012).

Anchors are the codewords of a covering code: every word is within the code's radius of one, its
home anchor. Anything within ``tolerance`` of a word is then within radius plus tolerance of that
anchor. Each fingerprint is replicated to all anchors within that distance, and each anchor compares
its home fingerprints with every fingerprint it receives, so there are no false negatives.

A single code over all 64 bits would need tens of thousands of replicas. The bits are instead split
into blocks, each with its own code, so that linked fingerprints are within tolerance in at least
one block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant
from forgepulse.llm.arrays import owners, iter_batch_slices, concat_ranges, run_offsets
from forgepulse.plans.lineage import materialize

_SAMPLES_PER_LANE = 16
_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BlockCode:
    """A covering code over a range of fingerprint ``bits``.

    This is a Hamming code with radius 1, lengthened to fit by repeating its parity columns. With
    zero tolerance, it is the trivial code of all words, with radius 0.
    """

    bits: range
    tolerance: int

    @property
    def radius(self) -> int:
        return min(self.tolerance, 1)

    @property
    def parity_checks(self) -> int:
        return self.radius * ((len(self.bits) + 1).bit_length() - 1)

    def parity_column(self, bit: int) -> int:
        return bit % ((1 << self.parity_checks) - 1) + 1 if self.radius else 0

    def flips(self) -> list[list[int]]:
        """For each syndrome, return the XOR masks that give the anchors in range, nearest first."""
        masks = [[] for _ in range(1 << self.parity_checks)]
        for distance in range(self.radius + self.tolerance + 1):
            for bits in combinations(self.bits, distance):
                masks[reduce(xor, map(self.parity_column, bits), 0)].append(
                    _to_bitmask(bits)
                )
        return masks

    def reach(self, fingerprint: Column) -> Column:
        """Return a fingerprint's ``word`` in this block and the ``flips`` mapping it to anchors."""
        syndrome = F.lit(0)
        for check in range(self.parity_checks):
            parity_mask = _to_bitmask(
                [bit for bit in self.bits if self.parity_column(bit) >> check & 1]
            )
            syndrome += (
                F.bit_count(fingerprint.bitwiseAND(parity_mask)) % 2 * (1 << check)
            )
        word = fingerprint.bitwiseAND(_to_bitmask(self.bits))
        flips = constant(self.flips(), "array<array<long>>")[syndrome]
        return F.struct(word.alias("word"), flips.alias("flips"))


def build_block_codes(max_distance: int, tolerance: int = 1) -> list[BlockCode]:
    """Build block codes so that at least one is within tolerance if ``max_distance`` bits differ."""
    if not 0 <= max_distance < 32 or tolerance < 0:
        raise ValueError(
            "the distance must be from 0 to 31, and the tolerance not negative"
        )
    n_full_blocks, remainder = divmod(max_distance + 1, tolerance + 1)
    tolerances = [tolerance] * n_full_blocks + [remainder - 1] * bool(remainder)
    # A block with a higher tolerance needs more bits to be equally selective.
    cum_weights = list(accumulate((tol + 2 for tol in tolerances), initial=0))
    bounds = [64 * weight // cum_weights[-1] for weight in cum_weights]
    return [
        BlockCode(range(a, b), tol) for a, b, tol in zip(bounds, bounds[1:], tolerances)
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tolerance: int = 1,
    rows_per_lane: int = 4096,
) -> DataFrame:
    """Return (``source``, ``target``) edges spanning the similarity graph's connected components.

    ``fingerprints`` should be materialized and must be unique on ``fingerprint``. Each task returns
    a spanning forest of the links it finds, so a dense cluster never emits all its pairs. To handle
    skew, an anchor with more than about ``rows_per_lane`` rows is salted into buckets (lanes), and
    each pair of lanes is compared in its own tile. A higher ``tolerance`` per block trades more
    replication for fewer comparisons.
    """
    fingerprint = F.col("fingerprint")
    blocks = F.array(
        *(
            code.reach(fingerprint)
            for code in build_block_codes(max_distance, tolerance)
        )
    )
    replicas = (
        fingerprints.select(fingerprint, F.inline(blocks))
        .select(fingerprint, "word", F.posexplode("flips"))
        .selectExpr("fingerprint", "word ^ col AS anchor", "pos = 0 AS home")
    )
    # Estimate skew from a sample of the fingerprints, since errors affect only performance.
    stride = max(rows_per_lane // _SAMPLES_PER_LANE, 1)
    skewed_anchors = materialize(
        replicas.filter(F.pmod(F.hash(fingerprint), F.lit(stride)) == 0)
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") * stride / rows_per_lane).alias("lanes"))
        .filter("lanes > 1")
    )
    n_lanes = F.coalesce("lanes", F.lit(1))
    lane = F.pmod(F.xxhash64(fingerprint), n_lanes)
    tile = F.xxhash64("anchor", F.least(lane, "other"), F.greatest(lane, "other"))
    tiles = (
        replicas.join(skewed_anchors, "anchor", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_lanes - 1)))
        .select(tile.alias("tile"), fingerprint, "home")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        )

    return tiles.mapInArrow(find_partition_edges, "source long, target long")


def _to_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        tiles = batch["tile"].to_numpy()
        last_start = np.searchsorted(tiles, tiles[-1])
        yield batch[:last_start]
        carryover = [batch[last_start:]]
    yield from carryover


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tiles, values, is_home = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    distinct, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    values = values.view(np.uint64)
    offsets = run_offsets(tiles)
    home_rows = np.flatnonzero(is_home)
    tile_indices = owners(offsets)[home_rows]
    starts = offsets[tile_indices]
    sizes = np.diff(offsets)[tile_indices]
    for chunk in iter_batch_slices(sizes, _COMPARISONS_PER_BATCH):
        left = np.repeat(home_rows[chunk], sizes[chunk])
        right = concat_ranges(starts[chunk], sizes[chunk])
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        _union_trees(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"source": distinct[has_parent], "target": distinct[roots[has_parent]]}
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]
