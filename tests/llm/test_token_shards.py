"""Tests that token ids match the reference encoding and documents round-trip through shards."""

import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pytest

from forgepulse.llm.token_shards import (
    ShardLayout,
    TokenShards,
    feistel_permute,
    shard_name,
    training_sequences,
    whole_file,
    write_token_shards,
)
from forgepulse.llm.tokenizer import Tokenizer
from forgepulse.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import results_of, rows, stopping_at

LAYOUT = ShardLayout(sequence_length=32, sequences_per_shard=50)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def given() -> list[tuple]:
    rng = Random(1)
    texts = [prose(rng, rng.randrange(3)) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "<|endoftext|>", " " * 9000, prose(rng, 200)]
    return [*enumerate(texts), (None, "no id"), *[(-1, "a copy")] * 3]


@pytest.fixture(scope="module")
def shards(spark, tokenizer, given, tmp_path_factory):
    docs_df = with_conflicting_columns(
        table(spark, "documents", given), "block", "draw", "tokens", "slot"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        return write_token_shards(
            docs_df, str(tmp_path_factory.mktemp("s")), tokenizer, LAYOUT
        )


def read_shard_bytes(shards: TokenShards) -> list[bytes]:
    return [file.read_bytes() for file in sorted(Path(shards.folder).glob("shard-*"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_feistel_permute_returns_a_permutation_for_any_size(size):
    assert sorted(feistel_permute(np.arange(size), size, "key")) == list(range(size))


def test_feistel_permute_is_uncorrelated_and_supports_random_access():
    indices = np.arange(10_000)
    first, second = (feistel_permute(indices, 10_000, key) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert feistel_permute(indices[77:78], 10_000, "a") == first[77]
    assert 0 <= feistel_permute(np.array([10**12]), 10**12 + 1, "a")[0] <= 10**12


def test_token_ids_match_full_text_encoding(spark, tokenizer):
    rng = Random(2)
    parts = [*"   \n\t'a1.é\u00a0\u2003\u3000\x85\x1c\u1680—", "'s", "word", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    docs_df = documents(spark, texts)
    for text, ids in rows(docs_df.select("text", tokenizer.token_ids(docs_df))):
        expected = [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
        assert np.frombuffer(ids, tokenizer.dtype).tolist() == expected


def test_long_runs_without_spaces_match_full_text_encoding(spark, tokenizer):
    patterns = [
        "entry\n",
        "value\t",
        '{"name":12},',
        "今天天气很好，",
        "the",
        "1234567",
    ]
    texts = [f"a {pattern * 5000} z" for pattern in patterns]
    texts += [
        prefix + " \n\u3000" * 40_000 + suffix
        for prefix in ("", "a.")
        for suffix in ("", "z")
    ]
    docs_df = documents(spark, texts)
    for text, ids in rows(docs_df.select("text", tokenizer.token_ids(docs_df))):
        expected = [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
        assert np.array_equal(np.frombuffer(ids, tokenizer.dtype), expected)


def test_millions_of_spaces_round_trip_through_tokenizer(spark, tokenizer):
    text = "a" + " " * 3_000_000 + "z"
    docs_df = documents(spark, [text])
    [(ids,)] = rows(docs_df.select(tokenizer.token_ids(docs_df)))
    assert (
        tokenizer.encoding.decode(np.frombuffer(ids, tokenizer.dtype)[:-1].tolist())
        == text
    )


def test_all_documents_round_trip_through_shard_files(spark, shards, tokenizer, given):
    sequences = list(TokenShards.open(shards.folder).read())
    decoded_docs = []
    token_buffer = []
    for entry in shards.index(spark).orderBy("sequence").collect():
        doc_ids = iter(entry.doc_ids)
        assert set(sequences[entry.slot][entry.n_tokens :]) <= {shards.end_id}
        for token in sequences[entry.slot][: entry.n_tokens].tolist():
            token_buffer.append(token)
            if token == shards.end_id:
                decoded_docs.append(
                    (next(doc_ids), tokenizer.encoding.decode(token_buffer[:-1]))
                )
                token_buffer = []
        assert len(list(doc_ids)) == bool(token_buffer)
    assert Counter(decoded_docs) == Counter(
        (doc_id, text or "") for doc_id, text in given
    )


def test_sequences_are_stored_at_fixed_stride_in_permuted_slots(spark, shards):
    index = shards.index(spark).orderBy("sequence").collect()
    expected = feistel_permute(
        np.arange(shards.sequences), shards.sequences, LAYOUT.key
    )
    assert [entry.slot for entry in index] == expected.tolist()
    shard_bytes = read_shard_bytes(shards)
    assert {len(data) for data in shard_bytes[:-1]} == {50 * 64}
    for entry in index:
        assert (
            zlib.crc32(shard_bytes[entry.shard][entry.byte_offset :][:64])
            == entry.crc32
        )


@pytest.mark.parametrize("start", [49, 50, 123, 10**9])
def test_reading_resumes_at_any_slot(shards, start):
    assert np.array_equal(list(shards.read(start)), list(shards.read())[start:])


def test_retrying_an_interrupted_write_produces_identical_bytes(
    spark, shards, tokenizer, given, tmp_path
):
    docs_df = table(spark, "documents", given[::-1]).repartition(3)
    with stopping_at("forgepulse.sources.files.Location.create_text"):
        write_token_shards(docs_df, str(tmp_path), tokenizer, LAYOUT)
    (tmp_path / shard_name(1)).unlink()
    with pytest.raises(FileNotFoundError):
        TokenShards.open(str(tmp_path))
    assert read_shard_bytes(
        write_token_shards(docs_df, str(tmp_path), tokenizer, LAYOUT)
    ) == read_shard_bytes(shards)
    with pytest.raises(FileExistsError):
        write_token_shards(
            docs_df, str(tmp_path), tokenizer, replace(LAYOUT, key="other")
        )


def test_duplicate_rows_do_not_skew_block_sizes(spark, tokenizer, tmp_path):
    docs_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "'a' AS text"
    )
    with results_of("forgepulse.llm.token_shards._packed") as packed_dfs:
        write_token_shards(docs_df, str(tmp_path), tokenizer, LAYOUT)
    block_sizes = [
        n_tokens for _, n_tokens in rows(packed_dfs[0].groupBy("block").sum("n_tokens"))
    ]
    assert sum(block_sizes) == 2 * 6000 and max(block_sizes) < 0.1 * sum(block_sizes)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert rows(training_sequences(spark, write_corpus(tmp_path))) == []


def test_failed_write_leaves_no_temp_file_or_corrupt_shard(tmp_path):
    with pytest.raises(ConnectionError), whole_file(
        tmp_path.as_uri(), "shard"
    ) as failing_writer:
        failing_writer.write(b"half")
        with whole_file(tmp_path.as_uri(), "shard") as retry_writer:
            retry_writer.write(b"whole")
        raise ConnectionError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard": b"whole"
    }
