"""Best-fit packing of documents into sequences of a fixed number of tokens.

``token_pieces`` turns texts into pieces no longer than a sequence, and ``pack``
gives each piece its place. The method is minimum bin slack: per sequence, a
subset-sum search over the lengths that are left finds the fullest feasible
combination, which is then removed. Only the number of pieces of each length
matters to that search. The driver therefore plans on at most one count per
possible length, however many documents there are, and takes a combination as
often as the counts allow. Spark then deals the pieces into the planned places.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.llm.byte_bpe import SPLIT_PATTERN, word_cache
from macroseries.llm.shared import fresh_name
from macroseries.session import materialise

# Pieces of one length are numbered in this many groups side by side, since
# copies of a text all have the same length.
GROUPS = 1024


def token_pieces(text: Column, rank_file: bytes, end_id: int, capacity: int,
                 pattern: str = SPLIT_PATTERN) -> Column:
    """Cut the tokens of a text, with ``end_id`` after them, into pieces.

    Returns an array of structs (piece, start, length, ids_crc32). A text of
    more than ``capacity`` tokens becomes full pieces, of which only the first
    may be shorter. A null text counts as empty: one piece holding the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        cache = word_cache(rank_file, pattern)
        out = []
        for value in texts:
            ids = memoryview(cache.encode(value) + end)
            size = len(ids) // 4
            starts = [0, *range(size % capacity or capacity, size, capacity)]
            out.append([
                {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], size]))])
        return pd.Series(out, dtype=object)

    return cut(F.coalesce(text, F.lit("")))


def fullest_combination(left: dict[int, int], capacity: int) -> Counter[int]:
    """The largest length left, with lengths that fill the rest best.

    ``left`` has the number of pieces of each length. Bit n of ``reach`` says
    whether some of the lengths seen so far add up to n.
    """
    longest = max(left)
    room = capacity - longest
    reach, full, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(left, reverse=True):
        if reach >> room & 1:
            break
        copies = min(left[length] - (length == longest), room // length)
        times = 1
        while copies > 0:
            taken = min(times, copies)
            steps.append((length, taken, reach))
            reach |= reach << (length * taken) & full
            copies -= taken
            times *= 2
    total = reach.bit_length() - 1
    chosen = Counter({longest: 1})
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of equal combinations.

    A row says that pieces number ``first`` and on of ``length`` go, ``each`` to
    a sequence, to sequences ``sequence`` and on, from ``offset`` in each. The
    same combination stays the fullest while its lengths last, so it is taken
    that many times at once. The rows grow with ``capacity``, not with the data.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in chosen.items():
            rows.append((length, used[length], each, sequence, offset))
            offset += each * length
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    The pieces of a sequence follow one another from offset 0 without a gap.
    Lengths must lie between 1 and ``capacity``; other rows raise an error.
    Equal rows each get a place of their own. No pieces give no rows. Columns
    already named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"), "pieces")
    group, number, before, place = (fresh_name(pieces, n) for n in ("group", "number", "before", "place"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(length is None or not 1 <= length <= capacity for length in totals):
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    plan = plan_sequences(totals, capacity).sort_values(["length", "first"])
    length_, first, each, sequence, offset = (plan[c].to_numpy() for c in plan.columns)
    starts = length_ << 44 | first

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank_ = length.to_numpy(), rank.to_numpy()
        row = np.searchsorted(starts, size << 44 | rank_, side="right") - 1
        nth = rank_ - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + nth // each[row],
                             "offset": offset[row] + nth % each[row] * size})

    grouped = pieces.withColumn(group, F.pmod(F.xxhash64(*pieces.columns), F.lit(GROUPS)).cast("int"))
    by_length = Window.partitionBy("length").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy("length", group).agg(F.count("*").alias(number))
             .select("length", group, F.coalesce(F.sum(number).over(by_length), F.lit(0)).alias(before)))
    in_group = Window.partitionBy("length", group).orderBy(*pieces.columns)
    return (grouped.withColumn(number, F.row_number().over(in_group) - 1)
            .join(sizes, ["length", group])
            .withColumn(place, placed(F.col("length").cast("long"), F.col(before) + F.col(number)))
            .select(*pieces.columns, F.col(place)["sequence_id"].alias("sequence_id"),
                    F.col(place)["offset"].alias("offset")))
