"""Conforming a batch to a table's declared types, and keyed upserts.

Parquet has no MERGE, so an upsert builds the whole next table version as
a DataFrame: target rows updated from the batch plus batch rows for new
keys. The batch is first reduced to one winner per key with a partial
aggregation, which also absorbs hot keys (a series polled all day) before
any shuffle, and is then written, so the joins below read it from shared
storage instead of re-deriving it. Its size is then known when the joins
are planned: a small batch (a daily load) is broadcast and the target
scanned without a shuffle, and a large one (a backfill) is joined by
sorting both sides.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.schemas import TableSpec
from macroseries.session import materialise


def _violation(message: str) -> Column:
    return F.raise_error(F.lit(message))


def assert_rows(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """Fail the job on the first row for which any check holds.

    The checks run as a filter, which the optimizer never removes, so a
    later projection cannot skip them.
    """
    if not checks:
        return df
    verdict = F.lit(True)
    for bad, message in reversed(list(checks)):
        verdict = F.when(bad, _violation(message).cast("boolean")).otherwise(verdict)
    return df.filter(verdict)


def conform(batch: DataFrame, spec: TableSpec, loaded_at: dt.datetime | Column,
            keep: Sequence[str] = ("response_id", "fetched_at")) -> DataFrame:
    """Validate and cast a batch to the declared columns of ``spec``.

    Every key and value column must be present and non-null, strings must
    fit their declared length and numbers their declared precision; any
    violation fails the whole batch. Decimals are rounded half away from
    zero to the declared scale. ``source`` defaults to the table's source
    and ``loaded_at`` is the load time given (a value or a column). Columns named in ``keep``
    are carried through when present.
    """
    checks: list[tuple[Column, str]] = []
    for column in (*spec.key, *spec.value_cols):
        checks.append((F.col(column).isNull(), f"{spec.name}: null {column}"))
    for column, limit in spec.max_len.items():
        if column in batch.columns:
            checks.append((F.length(column) > limit,
                           f"{spec.name}: {column} longer than {limit} characters"))
    for column in spec.value_cols:
        kind = spec.type_of(column)
        if isinstance(kind, T.DecimalType):
            bound = F.lit(10 ** (kind.precision - kind.scale)).cast(T.DecimalType(38, 0))
            # Compare after rounding, as a value that rounds up to the bound overflows too.
            rounded = F.round(F.col(column).cast(T.DecimalType(38, kind.scale + 2)), kind.scale)
            checks.append((F.abs(rounded) >= bound,
                           f"{spec.name}: {column} out of range for {kind.simpleString()}"))
    checked = assert_rows(batch, checks)

    out = []
    for field in spec.schema.fields:
        name = field.name
        if name == "id":
            continue
        if name == "loaded_at":
            stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
            out.append(stamp.cast(field.dataType).alias(name))
        elif name == "source":
            given = F.col("source") if "source" in batch.columns else F.lit(None)
            out.append(F.coalesce(given.cast("string"), F.lit(spec.default_source)).alias(name))
        else:
            out.append(F.col(name).cast(field.dataType).alias(name))
    out += [F.col(c) for c in keep if c in batch.columns and c not in spec.columns]
    return checked.select(*out)


def latest_per_key(batch: DataFrame, keys: Sequence[str], priority: Column) -> DataFrame:
    """One row per key: the row with the greatest ``priority``.

    ``priority`` is usually ``struct(fetched_at, response_id)``: the latest
    delivery wins and the larger reply id breaks ties.
    """
    payload = [c for c in batch.columns if c not in keys]
    best = (batch.withColumn("_priority", priority)
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), F.col("_priority")).alias("_w")))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def sequential_ids(rows: DataFrame, key: Sequence[str], first: Column,
                   group: Sequence[Column | str] | None = None) -> DataFrame:
    """Number ``rows`` ``first, first + 1, ...`` in ascending key order.

    Rows are counted per group of the leading key columns (per currency
    pair, per index, per year for a single series); a window over the
    small table of group counts gives each group its offset, and a window
    inside each group ranks its rows. No step puts all rows in one task.
    """
    key = list(key)
    group_cols = list(group) if group is not None else [F.col(c) for c in key[:-1]]
    if not group_cols:
        group_cols = [F.lit(0)]
    names = [f"_g{i}" for i in range(len(group_cols))]
    tagged = rows.select("*", *[g.alias(n) for g, n in zip(group_cols, names)])
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *names,
        F.coalesce(F.sum("_n").over(Window.orderBy(*names).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*names).orderBy(*key))
    return (tagged.join(offsets, names)
            .withColumn("id", (first + F.col("_offset") + rank - 1).cast("bigint"))
            .drop(*names, "_offset"))


def upsert(target: DataFrame, batch: DataFrame, spec: TableSpec, loaded_at: Column,
           id_group: Sequence[Column | str] | None = None) -> DataFrame:
    """Merge a batch with one row per key into ``target`` by natural key.

    A key present in both keeps its ``id`` (and its ``source`` unless the
    table replaces sources), takes the batch's value columns and the given
    ``loaded_at``; a batch-only key gets the next ids after the target's
    largest, in key order, with the batch's source. Other target rows are
    unchanged and nothing is deleted. ``loaded_at`` may be a column of the
    batch (a streaming load stamps each key with its own delivery).
    """
    key = list(spec.key)
    values = [c for c in spec.value_cols]
    b = batch.select(*key, *[F.col(c).alias(f"_b_{c}") for c in values],
                     F.col("source").alias("_b_source"),
                     loaded_at.cast(spec.type_of("loaded_at")).alias("_b_loaded_at"),
                     F.lit(True).alias("_b_hit"))
    # The batch feeds three joins and the id numbering. Written once, it is
    # parsed once, and a small one is broadcast instead of shuffling the target.
    b = materialise(b, f"{spec.name}-batch")
    t = target.select(*spec.columns)
    hit = F.col("_b_hit").isNotNull()

    def merged(c: str) -> Column:
        if c in values:
            return F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c))
        if c == "loaded_at":
            return F.when(hit, F.col("_b_loaded_at")).otherwise(F.col(c))
        if c == "source" and spec.replace_source:
            return F.when(hit, F.col("_b_source")).otherwise(F.col(c))
        return F.col(c)

    def inserted_col(c: str) -> Column:
        if c in values or c in ("source", "loaded_at"):
            return F.col(f"_b_{c}")
        return F.col(c)

    updated = t.join(b, key, "left").select(*[merged(c).alias(c) for c in spec.columns])
    # Keys of the target that the batch touches: a semi join that scans the
    # target once against the (usually broadcast) batch.
    touched = t.select(*key).join(b.select(*key), key, "left_semi")
    fresh = b.join(touched, key, "left_anti")
    first_id = F.coalesce(target.agg(F.max("id")).scalar(), F.lit(0)) + 1
    inserted = sequential_ids(fresh, key, first_id, id_group).select(
        *[inserted_col(c).alias(c) for c in spec.columns])
    return updated.unionByName(inserted)
