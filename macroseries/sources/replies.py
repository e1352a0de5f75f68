"""Parsers of landed provider replies.

Each landed row holds the reply ``body`` as text plus the parameters of
the request that produced it. The parsers turn bodies into typed rows
and accept only text that is one whole JSON value; all of them are narrow (map-only) apart
from the final de-duplication of repeated deliveries, which is a partial
(map-side combined) aggregation on the reply id, so a reply delivered many
times costs one row per map task before the shuffle. FX replies are dealt out
by their id before they are parsed, which brings repeated ones together.

Numbers are read from the JSON text as decimals (``WIDE``) so that the one
rounding to the table's scale happens on the exact written value, half
away from zero, never on a binary floating-point approximation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.schemas import ANNUAL_PCT, FX_RATE, GOLD_CLOSE, INDEX_LEVEL

# Wide decimal used while parsing: 20 integer and 18 fractional digits.
WIDE = T.DecimalType(38, 18)
# FX replies with about so many bytes of text are unpacked by one task, more where
# that would take over ``MOST_PARTS`` tasks.
TASK_TEXT = 4 << 20
# Up to so many parts, Spark writes a shuffle without holding its rows in memory.
MOST_PARTS = 200


def _whole(text: Column, kind: str) -> Column:
    """A text that is one whole JSON value, as ``kind``; null for any other text.

    A parser stops at the end of the first value. Inside brackets, text after
    that value makes the whole invalid or adds a second element.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    # Inside a function over a one-element array the text is parsed only once.
    return F.get(F.transform(F.array(whole), lambda w: F.when(
        F.try_variant_get(w, "$[1]", "variant").isNull(), F.try_variant_get(w, "$[0]", kind))), F.lit(0))


def _elements(text: Column) -> Column:
    """Elements of a text that is one whole JSON array; null for any other text."""
    return _whole(text, "array<variant>")


def _with_object(responses: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``body``, the fields of replies that are one whole JSON object.

    The output of a generator is worked out once a row, however often it is used.
    """
    fields = F.explode(F.array(_whole(F.col("body"), "map<string,variant>")))
    return responses.select(*columns, fields.alias("body")).filter(F.col("body").isNotNull())


def _number(value: Column, path: str, too_large: Column | None = None) -> Column:
    """A JSON number as a decimal; null for anything else, quoted numbers too.

    A number too large for the decimal becomes ``too_large`` if that is given, else
    it raises an error, as it must not vanish.
    """
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.coalesce(
        F.try_variant_get(value, path, WIDE.simpleString()),
        too_large if too_large is not None else F.raise_error(F.concat(F.lit("number out of range: "), F.try_variant_get(value, path, "string")))))


def _iso_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def _latest_per(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order``.

    ``max_by`` aggregates partially, so repeated keys are collapsed on the
    map side before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys and c != "_order"]
    best = (df.withColumn("_order", order)
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), F.col("_order")).alias("_best")))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


# ----------------------------------------------------------------- FX replies

def _dealt_out(responses: DataFrame, together: Sequence[str]) -> DataFrame:
    """Replies in parts of little text; those alike in the columns ``together`` share one.

    Texts are measured first. Spark itself sizes parts by their compressed bytes, of
    which such texts need so few that the elements of one part could fill a task's
    memory. It deals out only what is small anyway.
    """
    parts = (responses.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // TASK_TEXT
    return responses.repartition(min(parts + 1, MOST_PARTS), *together) if parts else responses.hint("rebalance", *together)


def fx_elements(responses: DataFrame, together: Sequence[str] = ("response_id",)) -> DataFrame:
    """One row per usable element of every FX reply, rate at full precision.

    A single-day reply counts with its first element and the day asked for, a
    range reply with every element and that element's date. Repeated deliveries
    stay repeated; ``pos`` is the element's place in its reply.

    Range replies hold years of days and land together. The replies are dealt out
    in parts of little text first, so that no task unpacks, and then has to group,
    the elements of a whole file of them. Replies alike in the columns ``together``
    stay together; those by which the elements are grouped later keep the groups of
    a task few.
    """
    wanted = F.when(F.col("req_date").isNotNull(), 1).otherwise(2**31 - 1)
    chosen = F.slice(_elements(F.col("body")), F.lit(1), wanted)
    asked = responses.filter(F.col("req_date").isNotNull() | F.col("req_from").isNotNull())
    return (_dealt_out(asked, together)
            .select("response_id", "base", "quote", "req_date", "fetched_at",
                    F.posexplode(chosen).alias("pos", "el"))
            .select("response_id",
                    F.col("base").alias("base_currency"),
                    F.col("quote").alias("target_currency"),
                    F.coalesce("req_date", _iso_date(F.try_variant_get("el", "$.date", "string"))).alias("rate_date"),
                    _number(F.col("el"), "$.rate").alias("rate"),
                    "fetched_at", "pos")
            .filter(F.col("rate").isNotNull() & F.col("rate_date").isNotNull()))


def fx_rows(responses: DataFrame) -> DataFrame:
    """Daily and range FX replies together, each delivery counted once.

    A date repeated inside one body keeps its last element.
    """
    return _latest_per(fx_elements(responses), ["response_id", "rate_date"], F.col("pos")).drop("pos")


def fx_daily_rows(responses: DataFrame) -> DataFrame:
    """Single-day FX replies as rows with the rate still at full precision."""
    return fx_rows(responses.filter(F.col("req_date").isNotNull()))


def fx_series_rows(responses: DataFrame) -> DataFrame:
    """FX range replies, one row per element, rate at full precision."""
    return fx_rows(responses.filter(F.col("req_date").isNull() & F.col("req_from").isNotNull()))


def fx_daily_from_json(responses: DataFrame) -> DataFrame:
    """Parse single-day FX replies: one rate per reply, dated by the request.

    The rate is the first array element's; the payload's own date is
    ignored, so a weekend request keeps its weekend date. Failed,
    truncated, empty and null-rate bodies give no row.
    """
    rows = fx_daily_rows(responses)
    return rows.select("response_id", "base_currency", "target_currency", "rate_date",
                       F.col("rate").cast(FX_RATE).alias("rate"), "fetched_at")


def fx_series_from_json(responses: DataFrame) -> DataFrame:
    """Parse FX range replies: one rate per element, pair from the request."""
    rows = fx_series_rows(responses)
    return rows.select("response_id", "base_currency", "target_currency", "rate_date",
                       F.col("rate").cast(FX_RATE).alias("rate"), "fetched_at")


# --------------------------------------------------------------- gold replies

def _gold_price(fields: Column, too_large: Column | None = None) -> Column:
    """The first of two closes that is present and not zero, else the price."""
    close, other, price = (_number(fields[name], "$", too_large) for name in ("price_close", "close", "price"))
    return F.coalesce(F.nullif(close, F.lit(0)), F.nullif(other, F.lit(0)), price)


def gold_from_json(responses: DataFrame) -> DataFrame:
    """Parse gold price replies into one dated close per usable reply.

    A reply is usable when its body is a JSON object without an ``error``
    key (a key present with a null value still marks an error). The price
    is the first of ``price_close`` and ``close`` that is present and not
    zero, else ``price``.
    """
    rows = (_with_object(responses, "response_id", "req_date", "fetched_at")
            .filter(~F.map_contains_key("body", "error"))
            .select("response_id",
                    F.col("req_date").alias("price_date"),
                    _gold_price(F.col("body")).cast(GOLD_CLOSE).alias("close_usd"),
                    F.lit("goldapi").alias("source"),
                    "fetched_at")
            .filter(F.col("close_usd").isNotNull()))
    return rows.dropDuplicates(["response_id"])


def _csv_fields(line: Column) -> Column:
    """Fields of a CSV line, split at commas outside quotes and unquoted."""
    fields = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(fields, lambda f: F.replace(
        F.regexp_replace(F.trim(f), r'^"([\s\S]*)"$', "$1"), F.lit('""'), F.lit('"')))


def gold_from_csv(lines: DataFrame) -> DataFrame:
    """Parse a landed price-history CSV, one file per ``file_name``.

    Line 1 of each file is the header; ``Date`` and ``Close`` are found by
    name, so column order does not matter, and a header without them is an
    error. Fields may be quoted. Blank lines and lines missing either field are
    dropped; a date or close that can't be read, or is too large, is an error.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    names = _csv_fields(F.col("line"))
    complete = F.array_contains(names, "Date") & F.array_contains(names, "Close")
    header = (lines.filter(F.col("line_no") == 1)
              .select("file_name", F.when(~complete, F.raise_error(F.concat(
                  F.lit("no Date or Close in the header of "), "file_name"))).otherwise(names).alias("names")))
    # The header table has one row per file; adaptive execution broadcasts
    # it when its measured size is small and shuffles otherwise.
    data = (lines.filter((F.col("line_no") > 1) & (F.trim("line") != ""))
            .join(header, "file_name"))
    fields = _csv_fields(F.col("line"))

    def field(name: str) -> Column:
        return F.trim(F.try_element_at(fields, F.array_position("names", name).cast("int")))

    def read(text: Column, value: Column) -> Column:
        return F.coalesce(value, F.raise_error(F.concat(
            F.lit("can't read "), text, F.lit(" in line "), F.col("line_no").cast("string"), F.lit(" of "), "file_name")))

    date_txt, close_txt = field("Date"), field("Close")
    return (data
            .filter((F.length(date_txt) > 0) & (F.length(close_txt) > 0))
            .select("file_name", "line_no",
                    read(date_txt, _iso_date(date_txt)).alias("price_date"),
                    read(close_txt, close_txt.try_cast(WIDE)).cast(GOLD_CLOSE).alias("close_usd"),
                    F.lit("stooq").alias("source")))


# -------------------------------------------------------------- index replies

def index_rows(responses: DataFrame) -> DataFrame:
    """Successful index replies, one row per history element, full precision."""
    columns = ("response_id", "index_code", "req_from", "req_to", "fetched_at")
    success, history = F.col("body")["success"], F.col("body")["history"]
    rows = (_with_object(responses, *columns)
            .filter((F.schema_of_variant(success) == "BOOLEAN") & F.try_variant_get(success, "$", "boolean"))
            .select(*columns, F.posexplode(F.try_variant_get(history, "$", "array<variant>")).alias("pos", "el"))
            .select(*columns, "pos", _iso_date(F.try_variant_get("el", "$.date", "string")).alias("index_date"),
                    _number(F.col("el"), "$.value").alias("asi_value"))
            .filter(F.col("asi_value").isNotNull() & F.col("index_date").isNotNull()))
    return _latest_per(rows, ["response_id", "index_date"], F.col("pos")).drop("pos")


def index_from_json(responses: DataFrame) -> DataFrame:
    """Parse index replies: one level per history element of each successful reply."""
    return index_rows(responses).select(
        "response_id", "index_code", "index_date",
        F.col("asi_value").cast(INDEX_LEVEL).alias("asi_value"), "fetched_at")


# ----------------------------------------------------------- indicator pages

def indicator_rows(responses: DataFrame, indicator: str) -> DataFrame:
    """Records of every landed page of one indicator, value at full precision.

    A page body is ``[metadata, [records]]``; error pages are a single
    element and give nothing, as do records with a null value.
    """
    records = F.try_variant_get(F.get(_elements(F.col("body")), F.lit(1)), "$", "array<variant>")
    rows = (responses.filter(F.col("indicator") == indicator)
            .select("response_id", "fetched_at", F.posexplode(records).alias("pos", "rec"))
            .select("response_id", "fetched_at", "pos",
                    F.try_variant_get("rec", "$.country.id", "string").alias("country"),
                    F.try_variant_get("rec", "$.date", "string").try_cast("int").alias("year"),
                    _number(F.col("rec"), "$.value").alias("value"))
            .filter(F.col("value").isNotNull() & F.col("country").isNotNull() & F.col("year").isNotNull()))
    return _latest_per(rows, ["response_id", "country", "year"], F.col("pos")).drop("pos")


def inflation_from_json(responses: DataFrame) -> DataFrame:
    """Parse inflation pages: one value per country and year per reply."""
    return indicator_rows(responses, "inflation").select(
        "response_id", "country", "year",
        F.col("value").cast(ANNUAL_PCT).alias("inflation"), "fetched_at")


def deposit_rates_from_json(responses: DataFrame) -> DataFrame:
    """Parse deposit-rate pages: one rate per country and year per reply."""
    return indicator_rows(responses, "deposit_rate").select(
        "response_id", "country", "year", F.lit("deposit").alias("rate_type"),
        F.col("value").cast(ANNUAL_PCT).alias("rate_pct"), "fetched_at")


# ------------------------------------------------------------- faulty replies

def _fault(failed: Column, malformed: Column, too_large: Column, no_rate: Column | None = None) -> Column:
    """The first fault that applies, or null."""
    found = F.when(failed, "failed").when(malformed, "malformed")
    if no_rate is not None:
        found = found.when(no_rate, "no_rate")
    return found.when(too_large, "too_large")


def _beyond(value: Column, kind: T.DecimalType) -> Column:
    """Whether a number, once rounded, has too many digits for ``kind``."""
    return F.coalesce(F.abs(F.round(value, kind.scale)) >= 10 ** (kind.precision - kind.scale), F.lit(False))


def faulty_replies(fx: DataFrame, gold: DataFrame, index: DataFrame, indicators: DataFrame) -> DataFrame:
    """Landed replies that can't be loaded: (feed, response_id, reason, fetched_at, body).

    - ``failed``: no body, or one that reports a failure.
    - ``malformed``: not one whole JSON value of the feed's kind.
    - ``no_rate``: an exchange rate reply without a usable rate.
    - ``too_large``: a value that its table can't hold.

    A reply without news, such as that of a closed day, is no fault. Copies of a
    reply count once.
    """
    def checked(replies: DataFrame, feed: str, kind: str, fault: Callable[[Column], Column]) -> DataFrame:
        """Faults of a feed; ``fault`` takes the parsed body, which is parsed once."""
        parsed = F.explode(F.array(F.struct(_whole(F.col("body"), kind).alias("value"))))
        return (replies.select("*", parsed.alias("parsed")).withColumn("reason", fault(F.col("parsed")["value"]))
                .where(F.col("reason").isNotNull())
                .select(F.lit(feed).alias("feed"), "response_id", "reason", "fetched_at", "body")
                .dropDuplicates(["response_id"]))

    no_body = F.col("body").isNull()
    huge = F.lit("1e19").cast(WIDE)  # stands for every number that the decimal can't hold

    def fx_fault(elements: Column) -> Column:
        daily, dated = F.col("req_date").isNotNull(), F.col("req_from").isNotNull()
        rate = lambda el: F.when(daily | (dated & _iso_date(F.try_variant_get(el, "$.date", "string")).isNotNull()),
                                 _number(el, "$.rate", huge))
        asked = F.when(daily, F.slice(elements, 1, 1)).otherwise(elements)
        return _fault(no_body, elements.isNull(), F.exists(asked, lambda el: _beyond(rate(el), FX_RATE)),
                      ~F.exists(asked, lambda el: rate(el).isNotNull()))

    def gold_fault(fields: Column) -> Column:
        return _fault(no_body, fields.isNull(),
                      ~F.map_contains_key(fields, "error") & _beyond(_gold_price(fields, huge), GOLD_CLOSE))

    def index_fault(fields: Column) -> Column:
        success = F.coalesce((F.schema_of_variant(fields["success"]) == "BOOLEAN")
                             & F.try_variant_get(fields["success"], "$", "boolean"), F.lit(False))
        level = lambda el: F.when(_iso_date(F.try_variant_get(el, "$.date", "string")).isNotNull(),
                                  _number(el, "$.value", huge))
        history = F.try_variant_get(fields["history"], "$", "array<variant>")
        return _fault(no_body | (fields.isNotNull() & ~success), fields.isNull(),
                      F.exists(history, lambda el: _beyond(level(el), INDEX_LEVEL)))

    def annual_fault(elements: Column) -> Column:
        records = F.try_variant_get(F.get(elements, F.lit(1)), "$", "array<variant>")
        known = lambda el: (F.try_variant_get(el, "$.country.id", "string").isNotNull()
                            & F.try_variant_get(el, "$.date", "string").try_cast("int").isNotNull())
        return _fault(no_body | (elements.isNotNull() & records.isNull()), elements.isNull(),
                      F.exists(records, lambda el: known(el) & _beyond(_number(el, "$.value", huge), ANNUAL_PCT)))

    return (checked(fx, "fx_responses", "array<variant>", fx_fault)
            .unionByName(checked(gold, "gold_responses", "map<string,variant>", gold_fault))
            .unionByName(checked(index, "index_responses", "map<string,variant>", index_fault))
            .unionByName(checked(indicators, "indicator_responses", "array<variant>", annual_fault)))
