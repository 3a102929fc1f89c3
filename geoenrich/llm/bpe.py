"""Byte-level BPE by tree reduction: encode halves, join neighbours at their boundary.

A text is halved, wherever that cuts it, down to short leaves. Two neighbours' tokens are
joined by encoding a window around the boundary anew. The window grows until both of its
edges lie where the split pattern always cuts, before a space that a visible character
follows: no merge crosses such an edge, whatever stands on its other side, so the tokens
outside are final. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest text that is encoded without halving it.
LEAF_CHARACTERS = 256


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _starts_word(token: bytes) -> bool:
    start = token.decode("utf-8", "ignore")[:2]
    return len(start) == 2 and start[0] == " " and not start[1].isspace()


class Codec:
    """Encodes and decodes with the ranks of one ``.tiktoken`` vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.word_starts = {rank for token, rank in ranks.items() if _starts_word(token)}
        self.leaf = tiktoken.Encoding("leaf", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' texts together."""
        begin, end, starts = len(left) - 1, 0, self.word_starts
        while begin > 0 and left[begin] not in starts:
            begin -= 1
        while end < len(right) and right[end] not in starts:
            end += 1
        window = self.decode(left[begin:] + right[:end]).decode()
        return left[:begin] + self.leaf(window) + right[end:]

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARACTERS:
            return self.leaf(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(1)
def _codec(vocabulary: bytes, pattern: str) -> Codec:
    return Codec(read_ranks(vocabulary), pattern)


def encode(text: Column, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text as binary: little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a ``.tiktoken`` file. Each match of ``pattern`` is
    encoded by itself and no special tokens are added. Null and empty texts have none.
    """

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        codec = _codec(vocabulary, pattern)
        return pd.Series([id_bytes(codec.encode(t.decode("utf-8", "replace"))) if t else b"" for t in texts], dtype=object)

    return of(text.cast("binary"))


def decode(ids: Column, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids (as :func:`encode` returns them) stand for; none for null."""

    @F.pandas_udf("binary")
    def of(encoded: pd.Series) -> pd.Series:
        codec = _codec(vocabulary, pattern)
        return pd.Series([codec.decode(np.frombuffer(e, "<u4").tolist()) if e else b"" for e in encoded], dtype=object)

    return of(ids)
