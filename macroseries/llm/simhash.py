"""Near-duplicate detection with SimHash fingerprints.

Each text gets a 64-bit fingerprint, and fingerprints that differ in few bits
are linked. The search is a Gray-order hierarchical index: fingerprints sorted
by Gray rank put similar bit patterns side by side; nodes above them hold the
bits that all below share, and a pair of nodes whose shared bits already differ
too often is dropped with everything below. To spread the search, fingerprints
meet by bit blocks: of ``d + 2`` blocks, two that differ in ``d`` bits have two
equal blocks at least, so both get the same key for that pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm.components import connected_components
from macroseries.llm.shared import fresh_name
from macroseries.session import materialise

SEED = 42
FANOUT = 8
# Pairs of nodes that are compared at once.
PAIRS = 1 << 20


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of one text: a bit is set if it is in over half the hashes.

    A-Z count as lower case, words are split at ASCII white space, and repeated
    shingles count each time. A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
                         dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 18):
        part = hashes[start:start + (1 << 18)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprints of a text column as signed longs; null counts as empty."""
    @F.pandas_udf("long")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return marks(F.coalesce(text, F.lit("")))


def gray_rank(marks: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in Gray order."""
    rank = marks.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(keys: np.ndarray, marks: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows with equal key whose marks differ in ``distance`` bits or fewer.

    Rows must be sorted by key and Gray rank. A level of the index is (patterns,
    masks of the bits that hold for all below, first child of each node and the
    end). Nodes never span two keys.
    """
    levels = [(marks, np.full(len(marks), ~np.uint64(0)), None)]
    group = np.unique(keys, return_inverse=True)[1]
    while len(group) > group[-1] + 1:
        patterns, masks, _ = levels[-1]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        nth = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
        first = np.flatnonzero(nth % FANOUT == 0)
        shared = np.bitwise_and.reduceat(masks, first) & ~(
            np.bitwise_or.reduceat(patterns, first) ^ np.bitwise_and.reduceat(patterns, first))
        levels.append((patterns[first] & shared, shared, np.append(first, len(group))))
        group = group[first]
    roots = np.arange(len(group))
    todo = [(len(levels) - 1, roots[i:i + PAIRS], roots[i:i + PAIRS]) for i in range(0, len(roots), PAIRS)]
    while todo:
        level, a, b = todo.pop()
        patterns, masks, children = levels[level]
        near = np.bitwise_count((patterns[a] ^ patterns[b]) & masks[a] & masks[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            yield a[a != b], b[a != b]
            continue
        for i in range(0, len(a), PAIRS // FANOUT ** 2):
            left, right = a[i:i + PAIRS // FANOUT ** 2], b[i:i + PAIRS // FANOUT ** 2]
            x = np.repeat(children[left][:, None] + np.arange(FANOUT), FANOUT, axis=1)
            y = np.tile(children[right][:, None] + np.arange(FANOUT), (1, FANOUT))
            there = (x < children[left + 1][:, None]) & (y < children[right + 1][:, None]) & (x <= y)
            todo.append((level - 1, x[there], y[there]))


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after the trees of each pair (a, b) are joined; smaller roots win."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (higher := parent[parent]).tobytes() != parent.tobytes():
            parent = higher


def linked_marks(marks: DataFrame, distance: int) -> DataFrame:
    """Edges (u, v) that connect marks differing in ``distance`` bits or fewer.

    ``marks`` has one distinct long column ``mark``. Each task returns one edge
    for a mark and the smallest mark it is connected with there, which keeps
    every connection without listing every pair.
    """
    blocks = distance + 2
    edge = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (high - low)) - 1) << low for low, high in zip(edge, edge[1:])]
    masks = [parts[i] | parts[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b["key"].to_numpy(), b["mark"].to_numpy()) for b in batches]
        if not held:
            return
        key, mark = (np.concatenate(x) for x in zip(*held))
        mark = mark.view(np.uint64)
        order = np.lexsort((gray_rank(mark), key))
        distinct, where = np.unique(mark[order], return_inverse=True)
        parent = np.arange(len(distinct))
        for a, b in near_pairs(key[order], mark[order], distance):
            parent = _joined(parent, where[a], where[b])
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        yield pd.DataFrame({"u": distinct[moved].view(np.int64), "v": distinct[parent[moved]].view(np.int64)})

    return (marks.select("mark", F.explode(keys).alias("key")).repartition("key")
            .mapInPandas(search, "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns (doc_id, mark, component_id), one row per document.

    ``component_id`` is the smallest id that the document reaches over links
    between fingerprints ``distance`` bits apart or less, itself included. Null
    texts count as empty; texts without words have fingerprint 0, and link like
    others. Repeated rows stay repeated. Null ids are passed over when the
    smallest is sought.
    """
    marked = materialise(docs.select(
        F.col(id_column).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("mark")), "marks")
    firsts = materialise(marked.groupBy("mark").agg(F.min("doc_id").alias("first")), "firsts")
    component = connected_components(linked_marks(firsts.select("mark"), distance))
    named = firsts.join(component, firsts["mark"] == component["node"], "left").select(
        "mark", "first", F.coalesce("component", "mark").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = materialise(named.join(materialise(smallest, "smallest"), "component")
                          .select("mark", "component_id"), "classes")
    return marked.join(classes, "mark").select("doc_id", "mark", "component_id")


def deduplicate(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The document whose ``doc_id`` is the group's smallest stays, and one without
    an id only if its whole group has none. Among equal ids the smallest hash of
    the text decides. Rows of different groups never replace each other, even if
    they share an id.
    """
    row, key = fresh_name(docs, "row"), fresh_name(docs, "key")
    # Written before use, as the numbers could change if they were worked out again.
    numbered = materialise(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                     F.xxhash64("text").alias("hash"), F.col(row).alias("row"))
    classes = near_duplicates(numbered.withColumn(key, order), shingle_words, distance, id_column=key)
    kept = classes.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
