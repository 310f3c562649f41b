"""Tokenize text with a byte-level BPE vocabulary loaded from a tiktoken ranks file."""

import base64
import hashlib
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.arrays import pack_binaries, counts_to_offsets, unpack_binaries
from forgepulse.llm.texts import WHITESPACE, Texts, byte_class, map_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern these vocabularies use to split text before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 leading bytes of all Unicode whitespace characters.
_MAY_START_SPACE = byte_class(WHITESPACE + b"\xc2\xe1\xe2\xe3")
# tiktoken's regex engine overflows its stack on very long whitespace runs, so these are split off
# first, at the same boundaries SPLIT_PATTERN would use.
_LONG_WHITESPACE_MIN_LENGTH = 100_000
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_WHITESPACE_MIN_LENGTH},}})(?![^{_WHITESPACE_CHARS}])"
)
# Larger chunks deduplicate better, since a smaller fraction of their words are distinct.
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary with the byte length of each token and the SHA-256 of its ranks file.

    The end-of-document id is the first id after the vocabulary.
    """

    encoding: tiktoken.Encoding
    token_bytes: np.ndarray
    sha256: str

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a local ranks file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        content = file.read_bytes()
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            file.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_bytes = np.zeros(encoding.n_vocab, np.int32)
        token_bytes[list(ranks.values())] = list(map(len, ranks))
        return cls(encoding, token_bytes, hashlib.sha256(content).hexdigest())

    @property
    def end_id(self) -> int:
        return self.encoding.n_vocab

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def token_ids(self, documents: DataFrame) -> Column:
        """Return a binary column with the token ids of each ``text``, followed by ``end_id``.

        Tokens never cross the boundary before a word's leading space, so texts are split there and
        each distinct segment is encoded once. The result matches encoding the whole text,
        regardless of segment length. Null text is treated as empty, and invalid UTF-8 bytes become
        replacement characters.
        """
        broadcast_state = documents.sparkSession.sparkContext.broadcast(vars(self))

        def encode(texts: Texts) -> pa.Array:
            return Tokenizer(**broadcast_state.value).encode(texts)

        return map_texts(
            encode, F.make_valid_utf8("text"), "binary", piece_bytes=_CHUNK_BYTES
        )

    def encode(self, texts: Texts) -> pa.Array:
        """Encode one chunk of texts as described in :meth:`token_ids`."""
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = _starts_word(data[:-1], texts.among(_MAY_START_SPACE)[1:])
        is_boundary[texts.offsets] = is_boundary[texts.offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binaries(data, boundaries).dictionary_encode()
        end_token = pa.array([np.array(self.end_id, self.dtype).tobytes()])
        encoded = pa.concat_arrays([self._encode_parts(segments.dictionary), end_token])
        # The newline that terminates each text is its own segment; map it to the end id.
        text_offsets = np.searchsorted(boundaries, texts.offsets)
        codes = np.array(segments.indices)
        codes[text_offsets[1:] - 1] = len(encoded) - 1
        ids, offsets = unpack_binaries(encoded.take(codes), self.dtype)
        return pack_binaries(ids, offsets[text_offsets])

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        """Encode short segments that start a word in one call, and the rest individually."""
        data, offsets = unpack_binaries(segments, np.uint8)
        lengths = np.diff(offsets)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        is_batchable = _starts_word(data[offsets[:-1]], _MAY_START_SPACE[second_bytes])
        is_batchable &= (lengths > 1) & (lengths <= _LONG_WHITESPACE_MIN_LENGTH)

        batch_bytes, offsets = unpack_binaries(segments.filter(is_batchable), np.uint8)
        ids = self.encoding.encode_to_numpy(batch_bytes.tobytes().decode())
        token_offsets = np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), offsets
        )
        unbatched_ids = [
            self._encode_alone(segment.decode())
            for segment in segments.filter(~is_batchable).to_pylist()
        ]
        encoded = [
            pack_binaries(ids.astype(self.dtype), token_offsets),
            pa.array(unbatched_ids, pa.binary()),
        ]
        indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                is_batchable.sum() + np.cumsum(~is_batchable),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_alone(self, text: str) -> bytes:
        encoded_runs = (
            (
                self._encode_unsplit(run)
                if index % 2
                else self.encoding.encode_to_numpy(run)
            )
            for index, run in enumerate(_LONG_WHITESPACE_PATTERN.split(text))
        )
        return b"".join(ids.astype(self.dtype) for ids in encoded_runs)

    def _encode_unsplit(self, text: str) -> np.ndarray:
        """Encode a text that ``SPLIT_PATTERN`` would not split, bypassing pre-tokenization."""
        tokens = self.encoding.token_byte_values()
        ranks = {token: self.encoding.encode_single_token(token) for token in tokens}
        unsplit_encoding = tiktoken.Encoding(
            self.encoding.name,
            pat_str="(?s).+",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return unsplit_encoding.encode_to_numpy(text)


def _starts_word(first_bytes: np.ndarray, space_may_follow: np.ndarray) -> np.ndarray:
    return (first_bytes == ord(" ")) & ~space_may_follow
