"""Streaming upserts: same table as a batch upsert, across a restart and a replay."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from macroseries.plans import jobs, loads
from macroseries.sources.tables import read_table, table_path
from macroseries.store import TableStore
from support import data_dir

# table: (landed table, batch job giving the same final table)
CASES = {
    "exchange_rates": ("fx_responses", jobs.upsert_fx),
    "share_index": ("index_responses", jobs.upsert_index),
    "inflation": ("indicator_responses", jobs.upsert_inflation),
    "interest_rates": ("indicator_responses", jobs.upsert_interest_rates),
}


def _rows(df, spec):
    cols = [*spec.key, *spec.value_cols, "source"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land(source, landing, landed, part, parts):
    """Land one slice of the replies as its own file, as a fetcher would."""
    table = pq.read_table(table_path(source, landed))
    keep = pc.equal(pc.bit_wise_and(table["response_id"], parts - 1), part)
    pq.write_table(table.filter(keep), os.path.join(landing, f"{landed}_part{part}.parquet"))


def test_a_second_call_on_a_lasting_store_reads_only_new_files(spark, scratch):
    source = data_dir("sf0.001")
    store = TableStore(spark, f"{scratch}/streams")
    first = jobs.stream_gold_upsert(spark, source, store)
    rows = sorted(map(tuple, first.collect()))
    assert store.versions("gold_prices_tracked") == [1]
    again = jobs.stream_gold_upsert(spark, source, store)
    assert store.versions("gold_prices_tracked") == [1] and sorted(map(tuple, again.collect())) == rows
