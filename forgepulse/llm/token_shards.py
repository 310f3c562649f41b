"""Write a corpus as shards of token ids in training order.

Documents are packed end to end into fixed-length sequences. A keyed Feistel permutation assigns
each sequence a slot in the training order, without a lookup table or a global sort. Each range of
slots is written to a fixed-stride file, so a trainer can read sequentially and resume from any
step with a single seek.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.errors import ReconciliationError
from forgepulse.functions.literals import constant
from forgepulse.llm.arrays import (
    pack_binaries,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    unpack_binaries,
)
from forgepulse.llm.corpus import read_table, row_key, limit_disk_usage, replicate_rows
from forgepulse.llm.tokenizer import Tokenizer
from forgepulse.plans.lineage import materialize, release, scratch_folder
from forgepulse.session import shuffle_partitions, temporary_settings
from forgepulse.sources.files import Location

MANIFEST = "manifest.json"

_FEISTEL_ROUNDS = 8
_DOCUMENTS_PER_BLOCK = 256
_MAX_BLOCKS = 1 << 16
_HOT_KEY_MIN_ROWS = 1024
# Token rows are wide, and both the JVM and the Python worker buffer several batches of them.
_SMALL_BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.block.size": str(16 << 20),
}
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, doc_ids array<long>, "
    "crc32 long"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShardLayout:
    """Shard dimensions and the ``key`` that seeds the training order."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    key: str = "epoch-0"


@dataclass(frozen=True)
class TokenShards:
    """A fully written folder of shards. Reading tokens does not require a Spark session."""

    folder: str
    layout: ShardLayout
    sequences: int
    dtype: str
    end_id: int
    vocabulary_sha256: str
    index_name: str

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        fs, path = FileSystem.from_uri(folder)
        with fs.open_input_stream(f"{path}/{MANIFEST}") as file:
            manifest = json.loads(file.read())
        return cls(
            **manifest | {"folder": folder, "layout": ShardLayout(**manifest["layout"])}
        )

    def read(self, start: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, beginning at slot ``start``."""
        fs, path = FileSystem.from_uri(self.folder)
        stride = self.layout.sequence_length * np.dtype(self.dtype).itemsize
        shard_size = self.layout.sequences_per_shard
        for shard, slots in groupby(
            range(start, self.sequences), lambda slot: slot // shard_size
        ):
            with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
                file.seek(max(start - shard * shard_size, 0) * stride)
                for _ in slots:
                    yield np.frombuffer(
                        file.read(stride), self.dtype, self.layout.sequence_length
                    )

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index, which has one row per sequence.

        The columns are ``slot``, its location (``shard`` and ``byte_offset``), the ``sequence``
        number before permutation, ``n_tokens`` excluding padding, the ordered ``doc_ids``, and
        the ``crc32`` of the sequence's bytes.
        """
        return spark.read.parquet(f"{self.folder}/{self.index_name}")


def shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, renaming it to ``name`` on success or deleting it on failure."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    try:
        with fs.open_output_stream(temp_path, compression=None) as file:
            yield file
        fs.move(temp_path, f"{path}/{name}")
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def feistel_permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a permutation of ``range(size)`` determined by ``key``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Cycle walking reapplies
    it to out-of-range values until they are in range, which takes fewer than four steps on average.
    """
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if np.any(permuted >= size):
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ splitmix64(right ^ round_key) & mask
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.view(np.int64)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    layout: ShardLayout = ShardLayout(),
    num_waves: int = 3,
) -> TokenShards:
    """Tokenize ``documents`` and write them to ``folder`` as shards.

    ``folder`` must be accessible to both Spark and Arrow from every executor.

    Documents are hash-partitioned into blocks and packed within each block. Only a block's last
    sequence is padded, using the end id. The output depends on the rows and the key, not on input
    partitioning. Shards are written in up to ``num_waves`` passes; each rereads the packed
    sequences and needs shuffle space only for its own shards.

    Each shard is renamed into place once complete and the manifest is written last, so a failed
    task or job can be retried. Raises ``FileExistsError`` if the folder already has a manifest.

    A null or empty text produces only the end id, and a long text spans multiple sequences.
    Duplicate rows are kept, and null ids stay null in the index. Empty input produces a manifest
    with no shards. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    target = Location(documents.sparkSession, folder)
    if target.child(MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds finished shards")
    with limit_disk_usage(spark), temporary_settings(spark, _SMALL_BUFFER_SETTINGS):
        packed_df = materialize(_packed(documents, tokenizer, layout))
        counts = dict(packed_df.groupBy("block").count().collect())
        block_sizes = (
            counts.get(block, 0) for block in range(max(counts, default=0) + 1)
        )
        *block_offsets, num_sequences = accumulate(block_sizes, initial=0)
        shards = TokenShards(
            folder=target.path,
            layout=layout,
            sequences=num_sequences,
            dtype=tokenizer.dtype.str,
            end_id=tokenizer.end_id,
            vocabulary_sha256=tokenizer.sha256,
            index_name=f"index-{uuid.uuid4().hex[:12]}",
        )
        sequence_id = constant(block_offsets, "array<long>")[F.col("block")] + F.col(
            "number"
        )
        slotted_df = _with_slots(
            packed_df.withColumn("sequence", sequence_id), num_sequences, layout
        )
        num_shards = max(math.ceil(num_sequences / layout.sequences_per_shard), 1)
        shards_per_wave = math.ceil(num_shards / num_waves)
        for start in range(0, num_shards, shards_per_wave):
            _write_wave(
                slotted_df,
                range(num_shards)[start : start + shards_per_wave],
                target,
                shards.index_name,
            )
    release(packed_df)
    if (num_written := shards.index(spark).count()) != num_sequences:
        raise ReconciliationError(
            f"{num_sequences} sequences were packed, but {num_written} written"
        )
    target.child(MANIFEST).create_text(json.dumps(asdict(shards), indent=2))
    return shards


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards in the shared scratch folder and return their index."""
    documents = read_table(spark, data_dir, "documents")
    folder = scratch_folder(spark, "shards")
    return write_token_shards(documents, folder, Tokenizer.load()).index(spark)


def _packed(
    documents: DataFrame, tokenizer: Tokenizer, layout: ShardLayout
) -> DataFrame:
    num_documents = documents.count()
    num_blocks = min(num_documents // _DOCUMENTS_PER_BLOCK + 1, _MAX_BLOCKS)
    hashed_df = _with_shuffle_hash(documents, num_documents, layout.key)
    # Salt the sort key with a copy number so duplicate documents do not cluster in one sequence.
    copy_number = F.row_number().over(
        Window.partitionBy("block", "draw").orderBy("doc_id")
    )
    return (
        hashed_df.select(
            F.pmod("draw", F.lit(num_blocks)).cast("int").alias("block"),
            "draw",
            "doc_id",
            tokenizer.token_ids(hashed_df).alias("tokens"),
        )
        .repartition("block")
        .withColumn("draw", F.xxhash64("draw", copy_number))
        .sortWithinPartitions("block", "draw")
        .mapInArrow(
            partial(
                _pack_sequences,
                layout.sequence_length,
                np.array(tokenizer.end_id, tokenizer.dtype),
            ),
            "block int, number long, n_tokens long, doc_ids array<long>, tokens binary",
        )
    )


def _with_shuffle_hash(documents: DataFrame, num_documents: int, key: str) -> DataFrame:
    """Return each row's id and text, with a keyed hash of both in the ``draw`` column.

    Heavily duplicated rows would all hash to one block and cause skew. Rows of a hot id (more than
    ``_HOT_KEY_MIN_ROWS`` rows and 0.1% of ``num_documents``) are therefore aggregated to counts
    and replicated again, with each copy's hash salted by its copy number.
    """
    df = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shuffle_hash = F.xxhash64(F.lit(key), row_key("text"))
    id_counts_df = df.groupBy(F.xxhash64("doc_id").alias("hashed_id")).count()
    hot_keys = id_counts_df.filter(
        F.col("count") > max(_HOT_KEY_MIN_ROWS, num_documents // 1000)
    ).collect()
    is_hot_key = F.xxhash64("doc_id").isin([row.hashed_id for row in hot_keys])
    hot_counts_df = (
        df.filter(is_hot_key).groupBy("doc_id", "text").agg(F.count("*").alias("copy"))
    )
    salted_df = replicate_rows(hot_counts_df, "copy", shuffle_hash).select(
        "doc_id", "text", F.xxhash64(shuffle_hash, "copy")
    )
    return df.filter(~is_hot_key).withColumn("draw", shuffle_hash).union(salted_df)


def _with_slots(
    sequences: DataFrame, num_sequences: int, layout: ShardLayout
) -> DataFrame:
    @F.arrow_udf("long")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            feistel_permute(sequence_ids.to_numpy(), num_sequences, layout.key)
        )

    shard_size = layout.sequences_per_shard
    # The explode blocks pushdown of slot filters, which would rerun the UDF in a second worker.
    return sequences.withColumn(
        "slot", F.explode(F.array(compute_slots("sequence")))
    ).selectExpr(
        "slot",
        f"slot DIV {shard_size} AS shard",
        f"slot % {shard_size} * length(tokens) AS byte_offset",
        "sequence",
        "n_tokens",
        "doc_ids",
        "tokens",
    )


def _write_wave(
    slotted_df: DataFrame, shard_ids: range, target: Location, index_name: str
) -> None:
    """Write a range of shards and append their rows to the index.

    Slots are contiguous, so balanced range partitions can be computed arithmetically.
    """
    num_partitions = min(len(shard_ids), shuffle_partitions(slotted_df.sparkSession))
    partition_id = F.expr(
        f"CAST((shard - {shard_ids.start}) * {num_partitions} DIV {len(shard_ids)} AS int)"
    )
    index_df = (
        slotted_df.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot")
        .mapInArrow(partial(_write_shards, target.uri()), _INDEX_SCHEMA)
    )
    index_df.write.parquet(f"{target.path}/{index_name}", mode="append")


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Iterable[pa.RecordBatch]]]:
    """Lazily group batches by a sorted column, yielding each value with its batch slices."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            values = batch[column].to_numpy()
            offsets = run_offsets(values)
            yield from (
                (values[start], batch[start:end])
                for start, end in zip(offsets, offsets[1:])
            )

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_slices(), itemgetter(0))
    )


def _pack_sequences(length: int, padding: np.ndarray, batches: Batches) -> Batches:
    for block, block_batches in _group_sorted_batches(batches, "block"):
        # Buffer the tokens not yet packed, along with their document ids and end offsets.
        tokens = np.zeros(0, padding.dtype)
        doc_ids = pa.array([], pa.int64())
        doc_ends = np.zeros(0, int)
        num_emitted = 0
        for batch in block_batches:
            new_tokens, offsets = unpack_binaries(batch["tokens"], padding.dtype)
            doc_ends = np.append(doc_ends, offsets[1:] + len(tokens))
            tokens = np.append(tokens, new_tokens)
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
            consumed = len(tokens) // length * length
            yield _build_sequence_batch(
                block,
                num_emitted,
                tokens[:consumed].reshape(-1, length),
                doc_ids,
                doc_ends,
            )
            num_emitted += consumed // length
            next_doc = np.searchsorted(doc_ends, consumed, "right")
            tokens = tokens[consumed:]
            doc_ids = doc_ids[next_doc:]
            doc_ends = doc_ends[next_doc:] - consumed
        if len(tokens):
            padded = np.append(tokens, np.full(length - len(tokens), padding))
            yield _build_sequence_batch(
                block, num_emitted, padded[None], doc_ids, doc_ends
            )


def _build_sequence_batch(
    block: int,
    start_number: int,
    sequences: np.ndarray,
    doc_ids: pa.Array,
    doc_ends: np.ndarray,
) -> pa.RecordBatch:
    num_sequences, length = sequences.shape
    offsets = np.arange(num_sequences + 1) * length
    unpadded_ends = np.minimum(offsets[1:], doc_ends[-1])
    first_docs = np.searchsorted(doc_ends, offsets[:-1], "right")
    doc_counts = np.searchsorted(doc_ends, unpadded_ends) - first_docs + 1
    return pa.record_batch(
        {
            "block": np.full(num_sequences, block),
            "number": start_number + np.arange(num_sequences),
            "n_tokens": unpadded_ends - offsets[:-1],
            "doc_ids": to_list_array(
                doc_ids.take(concat_ranges(first_docs, doc_counts)),
                counts_to_offsets(doc_counts),
            ),
            "tokens": pack_binaries(sequences.reshape(-1), offsets),
        }
    )


def _write_shards(folder: str, batches: Batches) -> Batches:
    for shard, shard_batches in _group_sorted_batches(batches, "shard"):
        with whole_file(folder, shard_name(shard)) as file:
            for batch in shard_batches:
                data, _ = unpack_binaries(batch["tokens"], np.uint8)
                file.write(data)
                checksums = pa.array(
                    map(zlib.crc32, data.reshape(len(batch), -1)), pa.int64()
                )
                yield batch.drop_columns("tokens").append_column("crc32", checksums)
