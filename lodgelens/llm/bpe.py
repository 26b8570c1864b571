"""Byte-level BPE encoding and decoding with tiktoken and a local rank file. Neither requires a shuffle."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted_col
from lodgelens.llm.workers import apply_text_udf

# Pre-tokenization pattern of the 50k byte-level vocabularies. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a SPLIT_PATTERN match ends regardless of context: at the start of whitespace, and where
# punctuation follows a letter or digit. Splitting inside whitespace would change its tokenization.
SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@、。，])"
SEGMENT_CHARS = 32_768
DECODE_BATCH_ROWS = 256

_LONG_WHITESPACE_PATTERN = r"(?<!\s)\s{1000,}"


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary that maps byte sequences to ranks, which also serve as token ids."""

    ranks: Mapping[bytes, int]

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairVocabulary:
        """Load a file with one base64 token and rank per line. The vocabulary is shipped to executors with each job."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build a tiktoken encoding without special tokens."""
        return tiktoken.Encoding(
            "local",
            pat_str=pattern,
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )


class BytePairCodec:
    """Encodes and decodes long text in segments, with the same result as processing it whole."""

    def __init__(
        self, vocabulary: BytePairVocabulary, segment_chars: int = SEGMENT_CHARS
    ) -> None:
        self._splitting = vocabulary.encoding()
        self._whole = vocabulary.encoding(r"(?s).+")
        self._safe_cut = regex.compile(SAFE_BOUNDARY_PATTERN)
        self._blank_run = regex.compile(_LONG_WHITESPACE_PATTERN)
        self._segment_chars = segment_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        ids, start = array("i"), 0
        while start < len(text):
            boundary = self._safe_cut.search(text, start + self._segment_chars)
            end = boundary.start() if boundary else len(text)
            ids.fromlist(self._encode_segment(text[start:end]))
            start = end
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may end in an incomplete UTF-8 character."""
        starts = range(0, len(ids), self._segment_chars)
        return b"".join(
            self._whole.decode_bytes(ids[start : start + self._segment_chars].tolist())
            for start in starts
        )

    def _encode_segment(self, segment: str) -> list[int]:
        ids, start = [], 0
        if len(segment) > 2 * self._segment_chars:
            # The pattern's lookahead overflows tiktoken's regex stack on very long whitespace runs, so encode
            # them separately. Each run is a single match, excluding its last character if more text follows.
            for run in self._blank_run.finditer(segment):
                end = run.end() - (run.end() < len(segment))
                ids += self._splitting.encode_ordinary(segment[start : run.start()])
                ids += self._whole.encode_ordinary(segment[run.start() : end])
                start = end
        return ids + self._splitting.encode_ordinary(segment[start:])


def encode(
    docs_df: DataFrame,
    vocabulary: BytePairVocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a `token_ids` column that matches tiktoken's `encode_ordinary` on the full text, regardless of length.

    `round_trip` also adds the `decoded` bytes, avoiding the second Python worker that calling `decode` would need.

    Null or empty text yields no ids, malformed bytes are read as U+FFFD, and special token strings are treated
    as ordinary text. All rows are preserved, including duplicates, and empty input yields an empty DataFrame.
    Existing columns with the same names as the output columns are replaced.
    """
    fields = {"token_ids": "array<int>"} | ({"decoded": "binary"} if round_trip else {})

    def make_tokenizer() -> Callable[[bytes], tuple]:
        codec = BytePairCodec(vocabulary)

        def tokenize(value: bytes) -> tuple:
            ids = codec.encode(value.decode(errors="replace"))
            return (ids, codec.decode(ids)) if round_trip else (ids,)

        return tokenize

    result = apply_text_udf(
        quoted_col(text_col),
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items()),
        make_tokenizer,
    )
    return docs_df.withColumns({name: result[name] for name in fields})


def decode(
    df: DataFrame, vocabulary: BytePairVocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a `decoded` column with the raw bytes of each token id array.

    A null or empty array yields empty bytes. An array containing a null or out-of-vocabulary id yields null.
    """

    def detokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(vocabulary)

        def try_decode(ids: pa.ListScalar) -> bytes | None:
            try:
                return (
                    codec.decode(ids.values.fill_null(-1).to_numpy())
                    if ids.is_valid
                    else b""
                )
            except (KeyError, OverflowError):
                return None

        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                yield pa.array(
                    [try_decode(ids) for ids in batch.slice(start, DECODE_BATCH_ROWS)],
                    pa.binary(),
                )

    return df.withColumn(
        "decoded", F.arrow_udf(detokenize, "binary")(quoted_col(token_ids_col))
    )
