"""Byte-level BPE encoding and decoding from a rank file. Both are map-only transformations with no shuffle."""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from gapline.llm.frames import make_batch_udf, utf8
from gapline.llm.merge_tree import PairRanks, merge_pieces

# Pre-tokenization regex for byte-level vocabularies. It splits text into pieces; no token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Size limit of the per-task cache of encoded pieces, reused across batches. Uncached pieces are merged again.
_KNOWN_BYTES = 16 * 2**20


class BytePairTokenizer:
    """Byte-level BPE tokenizer in which a token's rank is both its ID and its merge priority.

    Special tokens are not supported and are encoded as ordinary text.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte; {len(missing)} have none"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        # Seed the cache so a piece in the vocabulary maps to its own token, even if no merge sequence produces it.
        offsets = np.arange(len(self._tokens) + 1, dtype=np.int32)
        self._known = self._tokens, pa.ListArray.from_arrays(offsets, offsets[:-1])
        self._pair_ranks = PairRanks(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _find_letters_unknown_to_arrow()

    @classmethod
    def from_file(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a file with one base64 token and its rank per line, by default from ``TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = filter(None, map(bytes.split, lines))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the token IDs of the full text. NULL or empty text gives an empty array.

        Returns one row per input row, so empty input gives an empty DataFrame.
        """
        # Mark as nondeterministic so Catalyst does not re-encode the text for every Python UDF that reads the IDs.
        encode_udf = make_batch_udf(
            docs.sparkSession, self.encode_batch, "array<int>"
        ).asNondeterministic()
        return docs.withColumn(output_col, encode_udf(utf8(text_col)))

    def decode(
        self, docs: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the bytes decoded from the token IDs.

        The result is NULL if the array is NULL or contains a NULL or unknown ID.
        """
        return docs.withColumn(
            output_col,
            make_batch_udf(docs.sparkSession, self.decode_batch, "binary")(ids_col),
        )

    def encode_checked(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``token_ids`` as in ``encode``, plus ``round_trips``, true if they decode to the input text."""

        def encode_and_verify(texts: pa.BinaryArray) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(self.decode_batch(ids), texts)], ["ids", "is_equal"]
            )

        result = make_batch_udf(
            docs.sparkSession, encode_and_verify, "ids array<int>, is_equal boolean"
        )(utf8(text_col))
        return docs.withColumns(
            {"token_ids": result.ids, "round_trips": result.is_equal}
        )

    def encode_batch(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of UTF-8 texts to token IDs, merging each distinct piece only once."""
        split_texts = [
            pa.array(self._split(text.decode(errors="replace")), pa.binary())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(split_texts, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids_by_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(np.cumsum([0, *map(len, split_texts)])),
            ids_by_piece.values,
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode a batch of token ID lists to bytes."""
        is_in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, ids.values, None))
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b""),
            None,
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        masked = "".join(
            "\N{REPLACEMENT CHARACTER}" if character in self._too_new else character
            for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode distinct pieces, caching newly merged ones if they fit within the cache size limit."""
        cached_pieces, cached_ids = self._known
        piece_indices = pc.index_in(cached_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_ids) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [
                cached_ids,
                merge_pieces(
                    uncached.to_numpy(zero_copy_only=False).tolist(), self._pair_ranks
                ),
            ]
        )
        if ids.nbytes + cached_pieces.nbytes + uncached.nbytes <= _KNOWN_BYTES:
            self._known = pa.concat_arrays([cached_pieces, uncached]), ids
        return ids.take(cache_indices)


def _find_letters_unknown_to_arrow() -> frozenset[str]:
    """Return the letters and digits that ``regex`` recognizes from a newer Unicode version than Arrow's.

    tiktoken does not recognize them either and splits them as symbols. Matching that keeps the token IDs identical.
    """
    letters = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return frozenset(letters.filter(pc.invert(pc.utf8_is_alnum(letters))).to_pylist())
