"""Token counts of documents in flat token files that have no index.

Such a file holds the ids of one document after another, each closed by the same
end-of-document id. Files are read in blocks by many tasks. A first pass finds
the separators of each block; a prefix scan over these few figures tells where
the document that is open at the start of a block began; and a second pass then
counts every document where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 4


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Columns (path, length) of all files below a folder, lengths in bytes."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length"))


def _separators(path: str, start: int, stop: int, end_id: int, dtype: str) -> np.ndarray:
    """Positions of the separators among tokens ``start`` to ``stop`` of a file."""
    size = np.dtype(dtype).itemsize
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        ids = np.frombuffer(file.read_at((stop - start) * size, start * size), dtype=dtype)
    return np.flatnonzero(ids == end_id) + start


def document_lengths(files: DataFrame, end_id: int, dtype: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Columns (path, number, start, n_tokens), a row for each document.

    ``files`` has columns ``path``, that pyarrow can open on every node, and
    ``length`` in bytes; each path should be there once. ``number`` counts a
    file's documents from 0, ``start`` is the position of the first token, and
    ``n_tokens`` leaves out the separator. Tokens after the last separator are a
    document too. Empty files give no rows; a length that is no multiple of the
    id size raises an error.
    """
    size = np.dtype(dtype).itemsize
    whole = F.when(F.col("length") % size == 0, F.col("length") / size).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of ids: "), "path")))
    blocks = (files.dropna().where("length > 0").select("path", whole.cast("long").alias("tokens"))
              .select("path", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens)))
                      .alias("begin"))
              .withColumn("end", F.least(F.col("begin") + block_tokens, "tokens")))
    tasks = max(1, blocks.count() // BLOCKS_PER_TASK)
    blocks = blocks.repartition(tasks, "path", "begin")

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_separators(b.path, b.begin, b.end, end_id, dtype) for b in batch.itertuples()]
            yield batch.assign(closed=[len(x) for x in found],
                               last=pd.array([int(x[-1]) if len(x) else None for x in found], dtype="Int64"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                stops = _separators(b.path, b.begin, b.end, end_id, dtype)
                starts = np.concatenate([[b.open_since], stops + 1])
                if b.end == b.tokens and starts[-1] < b.end:
                    stops = np.append(stops, b.end)
                starts = starts[:len(stops)]
                yield pd.DataFrame({"path": b.path, "number": b.before + np.arange(len(stops)),
                                    "start": starts, "n_tokens": stops - starts})

    schema = "path string, tokens long, begin long, end long, closed long, last long"
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.mapInPandas(sum_up, schema).select(
        "path", "tokens", "begin", "end", F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open_since"))
    return scanned.repartition(tasks, "path", "begin").mapInPandas(
        count, "path string, number long, start long, n_tokens long")
