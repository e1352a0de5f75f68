"""Declared schemas and keys of the warehouse and landed tables.

Every reader selects and casts to these types, so a job never depends on
whatever a file happens to carry. Timestamps are UTC wall-clock values
without a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

FX_RATE = T.DecimalType(18, 6)
GOLD_CLOSE = T.DecimalType(10, 2)
INDEX_LEVEL = T.DecimalType(14, 2)
ANNUAL_PCT = T.DecimalType(18, 14)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, natural key and merge behaviour.

    ``value_cols`` are the columns an upsert replaces on a key match;
    ``default_source`` fills ``source`` for new keys; ``replace_source``
    makes a match take the batch's source too (gold prices only).
    ``max_len`` bounds the string columns, as the column declarations do.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    value_cols: tuple[str, ...]
    default_source: str | None
    replace_source: bool = False
    max_len: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    _struct(("id", T.LongType()), ("base_currency", T.StringType()),
            ("target_currency", T.StringType()), ("rate", FX_RATE),
            ("rate_date", T.DateType()), ("source", T.StringType()),
            ("loaded_at", NTZ)),
    key=("base_currency", "target_currency", "rate_date"),
    value_cols=("rate",),
    default_source="frankfurter",
    max_len={"base_currency": 3, "target_currency": 3, "source": 50},
)

GOLD_PRICES = TableSpec(
    "gold_prices",
    _struct(("id", T.LongType()), ("price_date", T.DateType()),
            ("close_usd", GOLD_CLOSE), ("source", T.StringType()),
            ("loaded_at", NTZ)),
    key=("price_date",),
    value_cols=("close_usd",),
    default_source=None,
    replace_source=True,
    max_len={"source": 50},
)

SHARE_INDEX = TableSpec(
    "share_index",
    _struct(("id", T.LongType()), ("index_code", T.StringType()),
            ("index_date", T.DateType()), ("asi_value", INDEX_LEVEL),
            ("source", T.StringType()), ("loaded_at", NTZ)),
    key=("index_code", "index_date"),
    value_cols=("asi_value",),
    default_source="ngxpulse",
    max_len={"index_code": 20, "source": 50},
)

INFLATION = TableSpec(
    "inflation",
    _struct(("id", T.LongType()), ("country", T.StringType()),
            ("year", T.IntegerType()), ("inflation", ANNUAL_PCT),
            ("source", T.StringType()), ("loaded_at", NTZ)),
    key=("country", "year"),
    value_cols=("inflation",),
    default_source="worldbank",
    max_len={"country": 10, "source": 50},
)

INTEREST_RATES = TableSpec(
    "interest_rates",
    _struct(("id", T.LongType()), ("country", T.StringType()),
            ("year", T.IntegerType()), ("rate_type", T.StringType()),
            ("rate_pct", ANNUAL_PCT), ("source", T.StringType()),
            ("loaded_at", NTZ)),
    key=("country", "year", "rate_type"),
    value_cols=("rate_pct",),
    default_source="worldbank",
    max_len={"country": 10, "rate_type": 50, "source": 50},
)

RAW_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (EXCHANGE_RATES, GOLD_PRICES, SHARE_INDEX, INFLATION, INTEREST_RATES)
}

MARKETS = _struct(("country", T.StringType()), ("currency", T.StringType()),
                  ("index_code", T.StringType()), ("market_name", T.StringType()))

FX_RESPONSES = _struct(("response_id", T.LongType()), ("base", T.StringType()),
                       ("quote", T.StringType()), ("req_date", T.DateType()),
                       ("req_from", T.DateType()), ("req_to", T.DateType()),
                       ("body", T.StringType()), ("fetched_at", NTZ))

GOLD_RESPONSES = _struct(("response_id", T.LongType()), ("req_date", T.DateType()),
                         ("body", T.StringType()), ("fetched_at", NTZ))

GOLD_CSV_LINES = _struct(("file_name", T.StringType()), ("line_no", T.IntegerType()),
                         ("line", T.StringType()))

INDEX_RESPONSES = _struct(("response_id", T.LongType()), ("index_code", T.StringType()),
                          ("req_from", T.DateType()), ("req_to", T.DateType()),
                          ("body", T.StringType()), ("fetched_at", NTZ))

INDICATOR_RESPONSES = _struct(("response_id", T.LongType()), ("indicator", T.StringType()),
                              ("country", T.StringType()), ("page", T.IntegerType()),
                              ("body", T.StringType()), ("fetched_at", NTZ))

LANDED_TABLES: dict[str, T.StructType] = {
    "fx_responses": FX_RESPONSES,
    "gold_responses": GOLD_RESPONSES,
    "gold_csv_lines": GOLD_CSV_LINES,
    "index_responses": INDEX_RESPONSES,
    "indicator_responses": INDICATOR_RESPONSES,
    "markets": MARKETS,
}

ALL_TABLES: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in RAW_TABLES.items()},
    **LANDED_TABLES,
}
