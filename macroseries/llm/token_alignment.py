"""Alignment of the tokens that two tokenizers give for one text.

One is a byte-level BPE vocabulary, the other a sentencepiece model. Places where
a token of both ends cut a text into groups of tokens that spell the same bytes.
The last tokens of a group are linked. How often two ids are linked in a whole
corpus tells which tokens stand for each other, for example to carry embeddings or
teacher probabilities from one vocabulary to the other.

Common ends are looked up by bisection, for all tokens of a text at once. A worker
keeps nothing of the texts that it has aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks, segments
from macroseries.llm.shared import fresh_name
from macroseries.session import materialise

# A blank or line feed that follows a character other than white space. No token
# of either vocabulary crosses such a place.
_BOUNDARY = re.compile("(?<=[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000])(?=[ \n])")
# So many texts are handed back together. Their groups and links take several times
# the room of the texts, so a whole batch of long texts would fill a worker's memory.
TEXTS_AT_ONCE = 500
# Links that make up at least one part in so many of all are sent to the tasks, so
# there can be no more of them than this.
HOT_LINKS = 1 << 18

# Tokens of each kind, their groups, and the links.
Aligned = tuple[int, int, str, np.ndarray]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both kinds that end together, in order.

    Takes where each token ends; both arrays ascend and have the same last end.
    """
    found = np.searchsorted(ends_b, ends_a)
    together = ends_b[found] == ends_a
    return np.flatnonzero(together), found[together]


class Aligner:
    """Both tokenizers, and how their tokens are spelt."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        bytes_a = {i: token for token, i in read_ranks(byte_vocabulary).items()}
        self.codec = ByteBpe(byte_vocabulary, SPLIT_PATTERN)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(len(self.pieces))]
        if any("\n" in name or "▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece of the model crosses the start of a word or line")
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i)
                        else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.size_b = np.fromiter(map(len, self.bytes_b), dtype=np.int64)
        self.size_a = np.zeros(max(bytes_a, default=-1) + 1, dtype=np.int64)
        self.size_a[list(bytes_a)] = list(map(len, bytes_a.values()))
        # Each id as text, followed by a comma, a bar or a semicolon.
        self.width = max(len(self.size_a), len(self.size_b))
        self.named = [f"{i}{mark}" for mark in ",|;" for i in range(self.width)]

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Ids of each group, given the last tokens of the groups."""
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[last_a] += self.width
        marked_b[last_b] += 2 * self.width
        # A token has behind it those of its kind, and the others' up to the group before or to its own.
        before = np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
        upto = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + before] = marked_a
        order[np.arange(len(b)) + upto] = marked_b
        return "".join(map(self.named.__getitem__, order.tolist()))[:-1]

    def _align(self, text: str) -> Aligned | None:
        """Alignment of a text that isn't empty; None where the pieces spell something else."""
        # After a line feed, a text has the pieces that it has inside a longer one.
        pieces = self.pieces.encode("\n" + text, num_threads=1)[2:]
        if b"".join(map(self.bytes_b.__getitem__, pieces)) != text.encode():
            return None
        a, b = self.codec.encode(text).astype(np.int64), np.array(pieces, dtype=np.int64)
        last_a, last_b = common_ends(self.size_a[a].cumsum(), self.size_b[b].cumsum())
        return len(a), len(b), self._groups(a, b, last_a, last_b), a[last_a] << 32 | b[last_b]

    def align(self, text: str) -> Aligned:
        """Alignment of a text with a blank before it."""
        nothing = (0, 0, "", np.empty(0, dtype=np.int64))
        if not text:
            return nothing
        found = [self._align(part) for part in segments(" " + text, boundary=_BOUNDARY)]
        if len(found) == 1:
            return found[0] or nothing
        if None in found:
            # What one part lacks, another might make up for.
            return self._align(" " + text) or nothing
        a, b, groups, links = zip(*found)
        return sum(a), sum(b), ";".join(groups), np.concatenate(links)

    def tables(self, texts: pd.Series) -> Iterator[pd.DataFrame]:
        """Alignments of the texts in order, as tables of at most ``TEXTS_AT_ONCE`` rows."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.iloc[start:start + TEXTS_AT_ONCE]
            yield pd.DataFrame([self.align(t) for t in part], columns=["n_a", "n_b", "groups", "links"])


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def align(text: Column, byte_vocabulary: bytes, piece_model: bytes) -> Column:
    """Struct (n_a, n_b, groups, links) of a text column.

    The text is tokenized with a blank before it, and strings of special tokens in
    it are ordinary text. ``groups`` has the ids of both kinds as
    ``a1,a2|b1;a3|b2,b3``; ``links`` has an item for each group, the first kind's id
    in the upper 32 bits. A null or empty text, and one that the tokens of either
    kind don't spell, has none of anything.
    """
    @F.pandas_udf("n_a long, n_b long, groups string, links array<long>")
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_vocabulary, piece_model)
        for texts in batches:
            yield from aligner.tables(texts)

    return aligned(F.coalesce(text, F.lit("")))


def count_links(rows: DataFrame, links: str = "links") -> DataFrame:
    """Table (link, n, best) of all distinct links: their number, and whether it is their second id's highest."""
    counts = rows.select(F.explode(links).alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    second = Window.partitionBy(F.col("link").bitwiseAND(F.lit(2**32 - 1)))
    return materialise(counts.select("link", "n", (F.col("n") == F.max("n").over(second)).alias("best")), "links")


def weigh(rows: DataFrame, counts: DataFrame, links: str = "links", row: str | None = None) -> DataFrame:
    """Replace the links of each row by ``count_sum``, the sum of their counts, and ``n_best``.

    ``counts`` comes from ``count_links``. A bounded number of frequent links is
    sent to the tasks, the others meet their counts in a join. A row without links,
    or with null ones, gets zeros. Columns already named so are replaced.

    ``row`` names a stored column that differs in all rows. Without it the rows are
    numbered and written first.
    """
    rows = rows.drop("count_sum", "n_best")
    others = [c for c in rows.columns if c != links]
    if row is None:
        row = fresh_name(rows, "row")
        rows = materialise(rows.withColumn(row, F.monotonically_increasing_id()), "numbered")
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("n") * HOT_LINKS >= total))
    each = rows.select(F.col(row).alias("row"), F.explode(links).alias("link"))
    # Sums of a row are made where its links are unpacked, so that few rows are shuffled.
    found = [part.groupBy("row").agg(F.sum("n").alias("total"), F.count_if("best").alias("best"))
             for part in (each.join(hot, "link"), each.join(hot, "link", "left_anti").join(counts, "link"))]
    sums = fresh_name(rows, "sums")
    weighed = found[0].unionByName(found[1]).groupBy(F.col("row").alias(row)).agg(
        F.struct(F.sum("total").alias("total"), F.sum("best").alias("best")).alias(sums))
    added = lambda name: F.coalesce(F.col(sums)[name], F.lit(0))
    return rows.select(row, *[c for c in others if c != row]).join(weighed, row, "left").select(
        *others, added("total").alias("count_sum"), added("best").alias("n_best"))
