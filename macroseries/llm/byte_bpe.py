"""Byte-level BPE encoding and decoding with a local rank file.

Ids travel as packed little-endian unsigned 32-bit integers in a binary
column, four bytes an id. That is compact, and JVM functions such as ``sha2``
or ``length`` work on it directly.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are cut after about this many characters, at the next safe boundary.
SEGMENT_CHARS = 200_000
# A run of white space this long is encoded without the pattern, whose
# backtracking would overflow the stack on it.
LONG_SPACE = 5_000

# Unicode white space, as the pattern's \s means it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_RUN = re.compile(f"[{_SPACE}]{{{LONG_SPACE},}}")


def segments(text: str, size: int = SEGMENT_CHARS, boundary: re.Pattern[str] = _BOUNDARY) -> Iterator[str]:
    """Cut a text where white space follows another character, or at another ``boundary``.

    No match of the split pattern crosses such a place, so the segments encode
    to the same ids as the whole text. A stretch without one stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = boundary.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a tiktoken rank file, or of a tokenizers JSON file.

    A byte-level JSON vocabulary spells each byte as one printable character:
    printable Latin-1 bytes as themselves, the others as 256, 257 and so on.
    """
    if not rank_file.startswith(b"{"):
        return {base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file.splitlines())}
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(rank_file)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in special}


class ByteBpe:
    """tiktoken's encoder, made safe for texts of any length."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self.encoding = tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=read_ranks(rank_file), special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LONG_SPACE:
            return np.array(self.encoding.encode_ordinary(text), dtype="<u4")
        parts: list[int] = []
        start = 0
        for run in _LONG_RUN.finditer(text):
            # The pattern leaves the last white space to the word that follows.
            end = run.end() - (run.end() < len(text))
            self._extend(parts, text[start:run.start()])
            parts += self.encoding._encode_single_piece(text[run.start():end])
            start = end
        self._extend(parts, text[start:])
        return np.array(parts, dtype="<u4")

    def _extend(self, parts: list[int], text: str) -> None:
        for segment in segments(text):
            parts += self.encoding.encode_ordinary(segment)

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())


class WordCache:
    """Encodes long columns of text, asking the encoder once per distinct word.

    A word with the white space before it starts and ends where no match of
    the pattern crosses, so it has the same ids wherever it stands. The cache
    starts anew when it holds ``limit`` words.
    """

    def __init__(self, codec: ByteBpe, limit: int = 400_000) -> None:
        self.codec, self.limit = codec, limit
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = _WORDS.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.limit:
                self.known.clear()
            for word in set(words).difference(self.known):
                ids = (self.codec.encode(word) if len(word) > LONG_SPACE
                       else self.codec.encoding.encode_ordinary(word))
                self.known[word] = np.array(ids, dtype="<u4").tobytes()
            return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_cache(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> WordCache:
    """The cache of this Python worker for a vocabulary."""
    return WordCache(ByteBpe(rank_file, pattern))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column; a null text counts as empty.

    ``rank_file`` is the content of a rank file (see ``read_ranks``) and ``pattern`` its
    split pattern. Strings that look like special tokens are ordinary text.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        codec = _codec(rank_file, pattern)
        return pd.Series([codec.encode(t).tobytes() for t in texts], dtype=object)

    return packed(F.coalesce(text, F.lit("")))


def decode(ids: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Raw bytes that packed token ids stand for; null ids give null.

    Bytes are not turned into characters, so ids that end inside a character
    decode without loss.
    """
    @F.pandas_udf("binary")
    def raw(packed: pd.Series) -> pd.Series:
        codec = _codec(rank_file, pattern)
        return pd.Series([None if p is None else codec.decode(p) for p in packed], dtype=object)

    return raw(ids)


def token_count(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
