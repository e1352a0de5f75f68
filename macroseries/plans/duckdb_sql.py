"""DuckDB SQL that states what the jobs in ``plans.jobs`` return.

The tables are registered as views under their own names. The SQL is an
independent statement of each result - DuckDB's ``ASOF JOIN``, ``QUALIFY``
and JSON functions rather than the DataFrame operators - used by the tests
to check the Spark jobs. Queries whose output is not fixed (the quality
report, the daily job, streaming loads with their arrival-time stamps)
have no entry.

Conventions shared with the jobs: load time 2026-06-30 06:00:00, run date
2026-06-30, history from 2020-01-01; new keys of an upsert are numbered
after the table's largest id in key order.
"""

from __future__ import annotations

LOAD_TIME = "TIMESTAMP '2026-06-30 06:00:00'"
NUMERIC_JSON = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

# ------------------------------------------------------------ parsed replies

FX_DAILY_ROWS = f"""
fx_daily AS (
  SELECT DISTINCT ON (response_id) response_id, base AS base_currency, quote AS target_currency,
         req_date AS rate_date, json_extract_string(body, '$[0].rate') AS rate_txt, fetched_at
  FROM fx_responses
  WHERE req_date IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_type(body, '$[0].rate') IN {NUMERIC_JSON}
)"""

FX_SERIES_ROWS = f"""
fx_elements AS (
  SELECT response_id, base, quote, fetched_at, unnest(l) AS el, generate_subscripts(l, 1) AS pos
  FROM (SELECT *, json_extract(body, '$[*]') AS l FROM fx_responses
        WHERE req_from IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY')
),
fx_series AS (
  SELECT response_id, base AS base_currency, quote AS target_currency,
         TRY_CAST(json_extract_string(el, '$.date') AS DATE) AS rate_date,
         json_extract_string(el, '$.rate') AS rate_txt, fetched_at
  FROM fx_elements
  WHERE json_type(el, '$.rate') IN {NUMERIC_JSON}
    AND TRY_CAST(json_extract_string(el, '$.date') AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY response_id, rate_date ORDER BY pos DESC) = 1
)"""

INDEX_ROWS = f"""
ix_elements AS (
  SELECT response_id, index_code, req_from, req_to, fetched_at, unnest(l) AS el,
         generate_subscripts(l, 1) AS pos
  FROM (SELECT *, json_extract(body, '$.history[*]') AS l FROM index_responses
        WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.success') = 'BOOLEAN'
          AND json_extract_string(body, '$.success') = 'true')
),
ix_rows AS (
  SELECT response_id, index_code, req_from, req_to,
         TRY_CAST(json_extract_string(el, '$.date') AS DATE) AS index_date,
         json_extract_string(el, '$.value') AS value_txt, fetched_at
  FROM ix_elements
  WHERE json_type(el, '$.value') IN {NUMERIC_JSON}
    AND TRY_CAST(json_extract_string(el, '$.date') AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY response_id, index_date ORDER BY pos DESC) = 1
)"""

GOLD_JSON_ROWS = """
gold_parsed AS (
  SELECT response_id, req_date, fetched_at,
         COALESCE(NULLIF(TRY_CAST(json_extract_string(body, '$.price_close') AS DECIMAL(38,18)), 0),
                  NULLIF(TRY_CAST(json_extract_string(body, '$.close') AS DECIMAL(38,18)), 0),
                  TRY_CAST(json_extract_string(body, '$.price') AS DECIMAL(38,18))) AS price
  FROM gold_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT list_contains(json_keys(body), 'error')
),
gold_json AS (
  SELECT DISTINCT ON (response_id) response_id, req_date AS price_date,
         CAST(price AS DECIMAL(10,2)) AS close_usd, 'goldapi' AS source, fetched_at
  FROM gold_parsed WHERE price IS NOT NULL
)"""

GOLD_CSV_ROWS = """
csv_lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM gold_csv_lines),
csv_header AS (
  SELECT file_name,
         list_position(list_transform(string_split(line, ','), lambda x: trim(x)), 'Date') AS di,
         list_position(list_transform(string_split(line, ','), lambda x: trim(x)), 'Close') AS ci
  FROM csv_lines WHERE line_no = 1
),
csv_fields AS (
  SELECT l.file_name, l.line_no, trim(string_split(l.line, ',')[h.di]) AS date_txt,
         trim(string_split(l.line, ',')[h.ci]) AS close_txt
  FROM csv_lines l JOIN csv_header h USING (file_name)
  WHERE l.line_no > 1 AND trim(l.line) <> ''
),
gold_csv AS (
  SELECT file_name, line_no, TRY_CAST(date_txt AS DATE) AS price_date,
         CAST(TRY_CAST(close_txt AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS close_usd,
         'stooq' AS source
  FROM csv_fields
  WHERE length(date_txt) > 0 AND length(close_txt) > 0
    AND TRY_CAST(date_txt AS DATE) IS NOT NULL AND TRY_CAST(close_txt AS DECIMAL(38,18)) IS NOT NULL
)"""


def _indicator_rows(indicator: str, name: str) -> str:
    return f"""
{name}_records AS (
  SELECT response_id, fetched_at, unnest(l) AS rec, generate_subscripts(l, 1) AS pos
  FROM (SELECT *, json_extract(body, '$[1][*]') AS l FROM indicator_responses
        WHERE indicator = '{indicator}' AND json_valid(body) AND json_type(body) = 'ARRAY'
          AND json_array_length(body) >= 2 AND json_type(body, '$[1]') = 'ARRAY')
),
{name} AS (
  SELECT response_id, json_extract_string(rec, '$.country.id') AS country,
         TRY_CAST(json_extract_string(rec, '$.date') AS INTEGER) AS year,
         json_extract_string(rec, '$.value') AS value_txt, fetched_at
  FROM {name}_records
  WHERE json_type(rec, '$.value') IN {NUMERIC_JSON}
    AND json_extract_string(rec, '$.country.id') IS NOT NULL
    AND TRY_CAST(json_extract_string(rec, '$.date') AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY response_id, country, year ORDER BY pos DESC) = 1
)"""


INFLATION_ROWS = _indicator_rows("inflation", "infl_rows")
DEPOSIT_ROWS = _indicator_rows("deposit_rate", "dep_rows")

FX_DAILY_FROM_JSON = f"""WITH {FX_DAILY_ROWS}
SELECT response_id, base_currency, target_currency, rate_date,
       CAST(rate_txt AS DECIMAL(18,6)) AS rate, fetched_at FROM fx_daily"""

FX_SERIES_FROM_JSON = f"""WITH {FX_SERIES_ROWS}
SELECT response_id, base_currency, target_currency, rate_date,
       CAST(rate_txt AS DECIMAL(18,6)) AS rate, fetched_at FROM fx_series"""

INDEX_FROM_JSON = f"""WITH {INDEX_ROWS}
SELECT response_id, index_code, index_date, CAST(value_txt AS DECIMAL(14,2)) AS asi_value,
       fetched_at FROM ix_rows"""

GOLD_FROM_JSON = f"""WITH {GOLD_JSON_ROWS}
SELECT response_id, price_date, close_usd, source, fetched_at FROM gold_json"""

GOLD_FROM_CSV = f"""WITH {GOLD_CSV_ROWS}
SELECT file_name, line_no, price_date, close_usd, source FROM gold_csv"""

INFLATION_FROM_JSON = f"""WITH {INFLATION_ROWS}
SELECT response_id, country, year, CAST(value_txt AS DECIMAL(18,14)) AS inflation, fetched_at
FROM infl_rows"""

DEPOSIT_RATES_FROM_JSON = f"""WITH {DEPOSIT_ROWS}
SELECT response_id, country, year, 'deposit' AS rate_type,
       CAST(value_txt AS DECIMAL(18,14)) AS rate_pct, fetched_at FROM dep_rows"""

CONFORM_FX = f"""WITH {FX_DAILY_ROWS}, {FX_SERIES_ROWS},
rows AS (SELECT * FROM fx_daily UNION ALL SELECT * FROM fx_series)
SELECT response_id, base_currency, target_currency, CAST(rate_txt AS DECIMAL(18,6)) AS rate,
       rate_date, 'frankfurter' AS source, {LOAD_TIME} AS loaded_at, fetched_at FROM rows"""


# ------------------------------------------------------------------ upserts

def _upsert(table: str, key: list[str], value: str, batch: str, default_source: str | None,
            replace_source: bool, columns: list[str]) -> str:
    """Merge ``batch`` (key, value, source) into ``table`` by ``key``."""
    on = " AND ".join(f"t.{k} = b.{k}" for k in key)
    hit = f"b.{key[0]} IS NOT NULL"
    source_upd = f"CASE WHEN {hit} THEN b.source ELSE t.source END" if replace_source \
        else "t.source"
    new_source = "b.source" if default_source is None else f"'{default_source}'"
    sel_upd = []
    sel_ins = []
    for c in columns:
        if c == "id":
            sel_upd.append("t.id")
            sel_ins.append(f"(SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER "
                           f"(ORDER BY {', '.join('b.' + k for k in key)}) AS id")
        elif c == value:
            sel_upd.append(f"CASE WHEN {hit} THEN b.{c} ELSE t.{c} END AS {c}")
            sel_ins.append(f"b.{c}")
        elif c == "source":
            sel_upd.append(f"{source_upd} AS source")
            sel_ins.append(f"{new_source} AS source")
        elif c == "loaded_at":
            sel_upd.append(f"CASE WHEN {hit} THEN {LOAD_TIME} ELSE t.loaded_at END AS loaded_at")
            sel_ins.append(f"{LOAD_TIME} AS loaded_at")
        else:
            sel_upd.append(f"t.{c}")
            sel_ins.append(f"b.{c}")
    return f"""{batch}
SELECT {', '.join(sel_upd)} FROM {table} t LEFT JOIN batch b ON {on}
UNION ALL
SELECT {', '.join(sel_ins)} FROM batch b WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})"""


FX_COLS = ["id", "base_currency", "target_currency", "rate", "rate_date", "source", "loaded_at"]
FX_KEY = ["base_currency", "target_currency", "rate_date"]
IX_COLS = ["id", "index_code", "index_date", "asi_value", "source", "loaded_at"]
IX_KEY = ["index_code", "index_date"]
GOLD_COLS = ["id", "price_date", "close_usd", "source", "loaded_at"]
INFL_COLS = ["id", "country", "year", "inflation", "source", "loaded_at"]
RATE_COLS = ["id", "country", "year", "rate_type", "rate_pct", "source", "loaded_at"]

LATEST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY fetched_at DESC, response_id DESC) = 1"


def _fx_batch(rows: str) -> str:
    return f"""batch AS (
  SELECT base_currency, target_currency, rate_date, CAST(rate_txt AS DECIMAL(18,6)) AS rate,
         'frankfurter' AS source
  FROM ({rows}) r
  {LATEST.format(k=', '.join(FX_KEY))}
)"""


UPSERT_FX = _upsert("exchange_rates", FX_KEY, "rate", f"""WITH {FX_DAILY_ROWS}, {FX_SERIES_ROWS},
{_fx_batch("SELECT * FROM fx_daily UNION ALL SELECT * FROM fx_series")}""",
                    "frankfurter", False, FX_COLS)

LOAD_DAILY_FX = _upsert("exchange_rates", FX_KEY, "rate", f"""WITH {FX_DAILY_ROWS},
{_fx_batch("SELECT * FROM fx_daily WHERE rate_date = DATE '2026-06-29'")}""",
                        "frankfurter", False, FX_COLS)

BACKFILL_FX = _upsert("exchange_rates", FX_KEY, "rate", f"""WITH {FX_SERIES_ROWS},
{_fx_batch("SELECT * FROM fx_series WHERE rate_date BETWEEN DATE '2020-01-01' AND DATE '2026-06-29'")}""",
                      "frankfurter", False, FX_COLS)


def _ix_batch(where: str) -> str:
    return f"""batch AS (
  SELECT index_code, index_date, CAST(value_txt AS DECIMAL(14,2)) AS asi_value,
         'ngxpulse' AS source
  FROM ix_rows WHERE {where}
  {LATEST.format(k='index_code, index_date')}
)"""


UPSERT_INDEX = _upsert("share_index", IX_KEY, "asi_value",
                       f"WITH {INDEX_ROWS},\n{_ix_batch('TRUE')}", "ngxpulse", False, IX_COLS)

LOAD_DAILY_INDEX = _upsert(
    "share_index", IX_KEY, "asi_value",
    f"WITH {INDEX_ROWS},\n"
    + _ix_batch("req_from = DATE '2026-06-29' AND req_to = DATE '2026-06-29'"),
    "ngxpulse", False, IX_COLS)

BACKFILL_INDEX = _upsert(
    "share_index", IX_KEY, "asi_value",
    f"WITH {INDEX_ROWS},\n"
    + _ix_batch("req_from < req_to AND index_date BETWEEN DATE '2020-01-01' AND DATE '2026-06-29'"),
    "ngxpulse", False, IX_COLS)

LOAD_GOLD_CSV = _upsert("gold_prices", ["price_date"], "close_usd", f"""WITH {GOLD_CSV_ROWS},
batch AS (
  SELECT price_date, close_usd, source FROM gold_csv
  QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY file_name DESC, line_no DESC) = 1
)""", None, True, GOLD_COLS)

LOAD_DAILY_GOLD = _upsert("gold_prices", ["price_date"], "close_usd", f"""WITH {GOLD_JSON_ROWS},
batch AS (
  SELECT price_date, close_usd, source FROM gold_json WHERE price_date = DATE '2026-06-29'
  {LATEST.format(k='price_date')}
)""", None, True, GOLD_COLS)

UPSERT_GOLD = _upsert("gold_prices", ["price_date"], "close_usd", f"""WITH {GOLD_CSV_ROWS}, {GOLD_JSON_ROWS},
ranked AS (
  SELECT price_date, close_usd, source, 0 AS kind, NULL::TIMESTAMP AS fetched_at,
         NULL::BIGINT AS response_id, file_name, line_no FROM gold_csv
  UNION ALL
  SELECT price_date, close_usd, source, 1, fetched_at, response_id, NULL, NULL FROM gold_json
),
batch AS (
  SELECT price_date, close_usd, source FROM ranked
  QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY kind DESC, fetched_at DESC NULLS LAST,
                             response_id DESC NULLS LAST, file_name DESC, line_no DESC) = 1
)""", None, True, GOLD_COLS)


def _annual_batch(rows: str, value: str, where: str, extra: str = "") -> str:
    return f"""batch AS (
  SELECT country, year, {extra}CAST(value_txt AS DECIMAL(18,14)) AS {value}, 'worldbank' AS source
  FROM {rows} WHERE {where}
  {LATEST.format(k='country, year')}
)"""


UPSERT_INFLATION = _upsert("inflation", ["country", "year"], "inflation",
                           f"WITH {INFLATION_ROWS},\n{_annual_batch('infl_rows', 'inflation', 'TRUE')}",
                           "worldbank", False, INFL_COLS)

LOAD_INFLATION = _upsert("inflation", ["country", "year"], "inflation",
                         f"WITH {INFLATION_ROWS},\n"
                         + _annual_batch("infl_rows", "inflation", "year BETWEEN 2020 AND 2026"),
                         "worldbank", False, INFL_COLS)

UPSERT_INTEREST_RATES = _upsert(
    "interest_rates", ["country", "year", "rate_type"], "rate_pct",
    f"WITH {DEPOSIT_ROWS},\n"
    + _annual_batch("dep_rows", "rate_pct", "TRUE", "'deposit' AS rate_type, "),
    "worldbank", False, RATE_COLS)

LOAD_DEPOSIT_RATES = _upsert(
    "interest_rates", ["country", "year", "rate_type"], "rate_pct",
    f"WITH {DEPOSIT_ROWS},\n"
    + _annual_batch("dep_rows", "rate_pct", "year BETWEEN 2020 AND 2026", "'deposit' AS rate_type, "),
    "worldbank", False, RATE_COLS)

INITIAL_BACKFILL = f"""
SELECT 'exchange_rates' AS tbl, count(*) AS n FROM ({BACKFILL_FX})
UNION ALL SELECT 'share_index', count(*) FROM ({BACKFILL_INDEX})
UNION ALL SELECT 'gold_prices', count(*) FROM ({LOAD_GOLD_CSV})
UNION ALL SELECT 'inflation', count(*) FROM ({LOAD_INFLATION})
UNION ALL SELECT 'interest_rates', count(*) FROM ({LOAD_DEPOSIT_RATES})"""

# ---------------------------------------------------------- staging and checks

CLEAN_FX = """SELECT id, base_currency, target_currency, rate, rate_date, loaded_at
FROM exchange_rates WHERE rate > 0"""
CLEAN_GOLD = """SELECT id, price_date, close_usd AS gold_close_usd, source, loaded_at
FROM gold_prices WHERE close_usd > 0"""
CLEAN_INFLATION = """SELECT id, country, year, inflation AS inflation_rate_pct, loaded_at
FROM inflation WHERE inflation IS NOT NULL"""
CLEAN_DEPOSIT_RATES = """SELECT id, country, year, rate_pct AS deposit_rate_pct, loaded_at
FROM interest_rates WHERE rate_type = 'deposit' AND rate_pct IS NOT NULL"""
CLEAN_INDEX = """SELECT id, index_code, index_date, asi_value, loaded_at
FROM share_index WHERE asi_value > 0"""

CHECK_NOT_NULL = "SELECT * FROM interest_rates WHERE rate_pct IS NULL"
CHECK_UNIQUE = """SELECT response_id AS value, count(*) AS n FROM fx_responses
WHERE response_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES = """SELECT source AS value, count(*) AS n FROM gold_prices
WHERE source IS NOT NULL AND source NOT IN ('stooq', 'goldapi') GROUP BY 1"""
CHECK_RANGE = "SELECT * FROM interest_rates WHERE rate_pct < 0 OR rate_pct > 100"
CHECK_UNIQUE_COMBINATION = """SELECT base, quote, req_date, count(*) AS n FROM fx_responses
GROUP BY base, quote, req_date HAVING count(*) > 1"""
ROW_COUNTS = """SELECT 'exchange_rates' AS tbl, count(*) AS n FROM exchange_rates
UNION ALL SELECT 'inflation', count(*) FROM inflation
UNION ALL SELECT 'interest_rates', count(*) FROM interest_rates
UNION ALL SELECT 'share_index', count(*) FROM share_index
UNION ALL SELECT 'gold_prices', count(*) FROM gold_prices"""

# ---------------------------------------------------------------- operators

FILTER_RANGE = """SELECT * FROM exchange_rates
WHERE rate_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND base_currency = 'USD'"""

ASOF_JOIN = """WITH l AS (
  SELECT s.index_code, s.index_date, s.asi_value, m.currency
  FROM share_index s LEFT JOIN markets m USING (index_code) WHERE s.asi_value > 0),
r AS (SELECT target_currency, rate_date, rate FROM exchange_rates
      WHERE rate > 0 AND base_currency = 'USD')
SELECT l.index_code, l.index_date, l.asi_value, r.rate_date, r.rate
FROM l ASOF LEFT JOIN r ON l.currency = r.target_currency AND l.index_date >= r.rate_date"""

CLEAN_SERIES = """
fx AS (SELECT * FROM exchange_rates WHERE rate > 0),
usd AS (SELECT target_currency, rate_date, rate FROM fx WHERE base_currency = 'USD'),
g AS (SELECT price_date, close_usd FROM gold_prices WHERE close_usd > 0),
x AS (SELECT index_code, index_date, asi_value FROM share_index WHERE asi_value > 0),
bounds AS (
  SELECT m.country, m.currency, m.index_code,
         least((SELECT min(rate_date) FROM fx WHERE fx.target_currency = m.currency),
               (SELECT min(price_date) FROM g),
               (SELECT min(index_date) FROM x WHERE x.index_code = m.index_code)) AS min_date,
         greatest((SELECT max(rate_date) FROM fx WHERE fx.target_currency = m.currency),
                  (SELECT max(price_date) FROM g),
                  (SELECT max(index_date) FROM x WHERE x.index_code = m.index_code)) AS max_date
  FROM markets m)"""

DATE_BOUNDS = f"WITH {CLEAN_SERIES}\nSELECT country, min_date, max_date FROM bounds"

DAILY_SPINE = f"""WITH {CLEAN_SERIES}
SELECT country, unnest(generate_series(min_date, max_date, INTERVAL 1 DAY))::DATE AS cal_date
FROM bounds WHERE min_date <= max_date"""

MONTH_END_SPINE = f"""WITH {CLEAN_SERIES}
SELECT country, last_day(unnest(generate_series(date_trunc('month', min_date),
       date_trunc('month', max_date), INTERVAL 1 MONTH))::DATE) AS month_end
FROM bounds WHERE min_date <= max_date"""

ALIGNED = f"""{CLEAN_SERIES},
spine AS (
  SELECT country, currency, index_code,
         unnest(generate_series(min_date, max_date, INTERVAL 1 DAY))::DATE AS cal_date
  FROM bounds WHERE min_date <= max_date AND currency <> 'USD'),
aligned AS (
  SELECT s.country, s.cal_date, u.rate AS usd_rate, gg.close_usd AS gold_close_usd, xx.asi_value
  FROM spine s
  ASOF LEFT JOIN usd u ON s.currency = u.target_currency AND s.cal_date >= u.rate_date
  ASOF LEFT JOIN g gg ON s.cal_date >= gg.price_date
  ASOF LEFT JOIN x xx ON s.index_code = xx.index_code AND s.cal_date >= xx.index_date
  WHERE u.rate IS NOT NULL AND gg.close_usd IS NOT NULL AND xx.asi_value IS NOT NULL)"""

ALIGN_SERIES = f"WITH {ALIGNED}\nSELECT * FROM aligned"

JOIN_ANNUAL = """SELECT i.country, i.year, i.inflation AS inflation_rate_pct,
       d.rate_pct AS deposit_rate_pct
FROM inflation i JOIN interest_rates d ON i.country = d.country AND i.year = d.year
WHERE i.inflation IS NOT NULL AND d.rate_type = 'deposit' AND d.rate_pct IS NOT NULL"""

YEAR_ENDS = f"""{CLEAN_SERIES},
ye_x AS (SELECT index_code, year(index_date) AS year, arg_max(asi_value, index_date) AS v
         FROM x GROUP BY ALL),
ye_u AS (SELECT target_currency, year(rate_date) AS year, arg_max(rate, rate_date) AS v
         FROM usd GROUP BY ALL),
ye_g AS (SELECT year(price_date) AS year, arg_max(close_usd, price_date) AS v FROM g GROUP BY ALL),
yrs AS (
  SELECT m.country, ye_x.year, ye_x.v AS year_end_asi, i.inflation AS inflation_rate_pct,
         d.rate_pct AS deposit_rate_pct, ye_u.v AS year_end_usd_ngn, ye_g.v AS year_end_gold_usd
  FROM markets m JOIN ye_x ON ye_x.index_code = m.index_code
  LEFT JOIN (SELECT * FROM inflation WHERE inflation IS NOT NULL) i
         ON i.country = m.country AND i.year = ye_x.year
  LEFT JOIN (SELECT * FROM interest_rates WHERE rate_type = 'deposit' AND rate_pct IS NOT NULL) d
         ON d.country = m.country AND d.year = ye_x.year
  LEFT JOIN ye_u ON ye_u.target_currency = m.currency AND ye_u.year = ye_x.year
  LEFT JOIN ye_g ON ye_g.year = ye_x.year)"""

ENRICH_YEARS = f"WITH {YEAR_ENDS}\nSELECT * FROM yrs"

REBASE = """SELECT index_code, index_date, asi_value,
  round(1000000 * asi_value / first_value(asi_value) OVER (PARTITION BY index_code
        ORDER BY index_date), 2) AS rebased_value
FROM share_index WHERE asi_value > 0"""

PERIOD_AVERAGE = """SELECT base_currency, target_currency, date_trunc('month', rate_date)::DATE AS month,
       avg(rate) AS avg_rate, count(*) AS n_obs
FROM exchange_rates WHERE rate > 0 GROUP BY ALL"""

PERIOD_LAST = """SELECT index_code, year(index_date)::INTEGER AS year, max(index_date) AS last_date,
       arg_max(asi_value, index_date) AS last_value
FROM share_index WHERE asi_value > 0 GROUP BY ALL"""

LATEST_PER_KEY = """SELECT * FROM exchange_rates
QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date DESC) = 1"""

MONTH_RETURNS = f"""{CLEAN_SERIES},
months AS (
  SELECT country, currency, index_code, last_day(unnest(generate_series(
           date_trunc('month', min_date), date_trunc('month', max_date), INTERVAL 1 MONTH))::DATE) AS me
  FROM bounds WHERE min_date <= max_date),
mv AS (
  SELECT mo.country, mo.me, u.rate AS usd, gg.close_usd AS gold, xx.asi_value AS asi
  FROM months mo
  ASOF LEFT JOIN usd u ON mo.currency = u.target_currency AND mo.me >= u.rate_date
  ASOF LEFT JOIN g gg ON mo.me >= gg.price_date
  ASOF LEFT JOIN x xx ON mo.index_code = xx.index_code AND mo.me >= xx.index_date
  WHERE u.rate IS NOT NULL AND gg.close_usd IS NOT NULL AND xx.asi_value IS NOT NULL),
rets AS (
  SELECT country, me,
         usd / lag(usd) OVER w - 1 AS ru, gold / lag(gold) OVER w - 1 AS rg,
         asi / lag(asi) OVER w - 1 AS ra
  FROM mv WINDOW w AS (PARTITION BY country ORDER BY me)),
stats AS (
  SELECT country,
    covar_samp(ru, rg) / nullif(stddev_samp(ru) * stddev_samp(rg), 0) AS usd_gold,
    covar_samp(ru, ra) / nullif(stddev_samp(ru) * stddev_samp(ra), 0) AS usd_asi,
    covar_samp(rg, ra) / nullif(stddev_samp(rg) * stddev_samp(ra), 0) AS gold_asi,
    count(*) AS n_rows
  FROM rets WHERE ru IS NOT NULL GROUP BY country)"""

PAIRWISE_CORRELATION = f"""WITH {MONTH_RETURNS}
SELECT m.country, s.usd_gold, s.usd_asi, s.gold_asi, coalesce(s.n_rows, 0) AS n_rows
FROM markets m LEFT JOIN stats s USING (country)"""

PCT_CHANGE = """SELECT base_currency, target_currency, rate_date, rate,
  round((rate - lag(rate) OVER w) / lag(rate) OVER w * 100, 2) AS pct_change
FROM exchange_rates WHERE rate > 0
WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)"""

SIMPLE_RETURN = """SELECT index_code, index_date, asi_value,
  asi_value / lag(asi_value) OVER (PARTITION BY index_code ORDER BY index_date) - 1 AS simple_return
FROM share_index WHERE asi_value > 0"""

LOG_RETURN = """SELECT base_currency, target_currency, rate_date, rate,
  ln(rate / lag(rate) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date))
    AS log_return
FROM exchange_rates WHERE rate > 0"""

ROLLING_VOLATILITY = """WITH r AS (
  SELECT index_code, index_date, asi_value,
         ln(asi_value / lag(asi_value) OVER (PARTITION BY index_code ORDER BY index_date)) AS lr
  FROM share_index WHERE asi_value > 0)
SELECT index_code, index_date, asi_value,
  round(stddev_samp(lr) OVER (PARTITION BY index_code ORDER BY index_date
        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) * 100, 2) AS volatility_pct
FROM r WHERE lr IS NOT NULL"""

DRAWDOWN = """WITH p AS (
  SELECT base_currency, target_currency, rate_date, rate,
         max(rate) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
  FROM exchange_rates WHERE rate > 0)
SELECT *, round((rate - running_max) / running_max * 100, 2) AS drawdown_pct FROM p"""

COMPOUND_FACTOR = """SELECT country, year, rate_pct AS deposit_rate_pct,
  coalesce(product(1 + rate_pct::DOUBLE / 100) OVER (PARTITION BY country ORDER BY year
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS factor
FROM interest_rates WHERE rate_type = 'deposit' AND rate_pct IS NOT NULL"""

TOP_ONE = "SELECT * FROM gold_prices ORDER BY price_date DESC LIMIT 1"
ORDERED_PAGE = "SELECT * FROM share_index ORDER BY index_code, index_date LIMIT 1000"

# -------------------------------------------------------------------- marts

PURCHASING_POWER = """WITH k AS (
  SELECT country, year, inflation AS inflation_rate_pct FROM inflation
  WHERE inflation IS NOT NULL AND year >= 2020),
f AS (
  SELECT *, coalesce(product(1 + inflation_rate_pct::DOUBLE / 100) OVER (PARTITION BY country
         ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0)
         AS cumulative_inflation_factor FROM k)
SELECT country, year, inflation_rate_pct, cumulative_inflation_factor,
       round(1000000 / cumulative_inflation_factor, 2) AS real_value_of_1m_naira FROM f"""

FX_HISTORY = """WITH m AS (
  SELECT base_currency, target_currency, date_trunc('month', rate_date)::DATE AS month,
         sum(rate) / count(*) AS mean,
         -- the mean in cents, rounded half up exactly from the sum in millionths
         (2 * CAST(sum(rate) * 1000000 AS HUGEINT) + count(*) * 10000)
           // (2 * count(*) * 10000) AS mean_cents
  FROM exchange_rates WHERE rate > 0 GROUP BY ALL)
SELECT base_currency, target_currency, month, mean_cents / 100.0 AS avg_monthly_rate,
  round((mean - lag(mean, 12) OVER w) / nullif(lag(mean, 12) OVER w, 0) * 100, 2)
    AS yoy_change_pct
FROM m WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY month)"""

REAL_SAVINGS_RETURN = f"""WITH j AS ({JOIN_ANNUAL})
SELECT country, year, inflation_rate_pct, deposit_rate_pct,
  round(deposit_rate_pct - inflation_rate_pct, 2)::DOUBLE AS approx_real_return_pct,
  round(((1 + deposit_rate_pct::DOUBLE / 100) / (1 + inflation_rate_pct::DOUBLE / 100) - 1) * 100, 2)
    AS fisher_real_return_pct,
  CASE WHEN deposit_rate_pct > inflation_rate_pct THEN 'positive_real_return'
       ELSE 'negative_real_return' END AS real_return_flag
FROM j"""

RETURNS_COMPARISON = f"""WITH {ALIGNED},
anchored AS (
  SELECT *, first_value(usd_rate) OVER w AS fx0, first_value(gold_close_usd) OVER w AS g0,
         first_value(asi_value) OVER w AS a0
  FROM aligned WINDOW w AS (PARTITION BY country ORDER BY cal_date))
SELECT country, cal_date AS price_date, usd_rate AS usd_ngn_rate, gold_close_usd, asi_value,
  round(1000000 / fx0 * usd_rate, 2) AS usd_position_ngn,
  round(1000000 / fx0 / g0 * gold_close_usd * usd_rate, 2) AS gold_position_ngn,
  round(1000000 / a0 * asi_value, 2) AS ngx_position_ngn
FROM anchored"""

FX_VOLATILITY = """WITH r AS (
  SELECT base_currency, target_currency, rate_date, rate,
         ln(rate / lag(rate) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date))
           AS lr
  FROM exchange_rates WHERE rate > 0)
SELECT base_currency, target_currency, rate_date, rate,
  round(stddev_samp(lr) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date
        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) * 100, 2)
    AS rolling_30d_annualized_volatility_pct
FROM r WHERE lr IS NOT NULL"""

GOLD_IN_LOCAL_CURRENCY = """WITH u AS (
  SELECT target_currency, rate_date, rate FROM exchange_rates
  WHERE rate > 0 AND base_currency = 'USD'),
k AS (SELECT target_currency, min(rate_date) AS first_date FROM u GROUP BY 1),
g AS (SELECT price_date, close_usd FROM gold_prices WHERE close_usd > 0),
gk AS (SELECT k.target_currency, g.price_date, g.close_usd FROM k JOIN g
       ON g.price_date >= k.first_date)
SELECT gk.target_currency, gk.price_date, gk.close_usd AS gold_close_usd,
       u.rate AS usd_ngn_rate, round(gk.close_usd * u.rate, 2)::DOUBLE AS gold_price_ngn_per_oz,
       round(gk.close_usd * u.rate / 31.1035, 2) AS gold_price_ngn_per_gram
FROM gk ASOF JOIN u ON gk.target_currency = u.target_currency AND gk.price_date >= u.rate_date"""

INDEX_DRAWDOWN = """WITH p AS (
  SELECT index_code, index_date, asi_value,
         max(asi_value) OVER (PARTITION BY index_code ORDER BY index_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_peak_to_date
  FROM share_index WHERE asi_value > 0)
SELECT *, round((asi_value - running_peak_to_date) / running_peak_to_date * 100, 2)
  AS drawdown_from_peak_pct FROM p"""

ANNUAL_SUMMARY = f"""WITH {YEAR_ENDS}
SELECT country, year::INTEGER AS year, inflation_rate_pct, deposit_rate_pct, year_end_usd_ngn,
  round((year_end_usd_ngn - lag(year_end_usd_ngn) OVER w)
        / nullif(lag(year_end_usd_ngn) OVER w, 0) * 100, 2) AS naira_depreciation_yoy_pct,
  year_end_gold_usd,
  round((year_end_gold_usd - lag(year_end_gold_usd) OVER w)
        / nullif(lag(year_end_gold_usd) OVER w, 0) * 100, 2) AS gold_return_yoy_pct,
  year_end_asi,
  round((year_end_asi - lag(year_end_asi) OVER w)
        / nullif(lag(year_end_asi) OVER w, 0) * 100, 2) AS asi_return_yoy_pct
FROM yrs WINDOW w AS (PARTITION BY country ORDER BY year)"""

ASSET_CORRELATION = f"""WITH {MONTH_RETURNS}
SELECT m.country, round(s.usd_gold, 3) AS usd_gold_correlation,
       round(s.usd_asi, 3) AS usd_asi_correlation, round(s.gold_asi, 3) AS gold_asi_correlation,
       coalesce(s.n_rows, 0) AS months_used
FROM markets m LEFT JOIN stats s USING (country)"""

REFRESH_MARTS = f"""
SELECT 'purchasing_power' AS mart, count(*) AS row_count FROM ({PURCHASING_POWER})
UNION ALL SELECT 'fx_history', count(*) FROM ({FX_HISTORY})
UNION ALL SELECT 'real_savings_return', count(*) FROM ({REAL_SAVINGS_RETURN})
UNION ALL SELECT 'returns_comparison', count(*) FROM ({RETURNS_COMPARISON})
UNION ALL SELECT 'fx_volatility', count(*) FROM ({FX_VOLATILITY})
UNION ALL SELECT 'gold_in_local_currency', count(*) FROM ({GOLD_IN_LOCAL_CURRENCY})
UNION ALL SELECT 'index_drawdown', count(*) FROM ({INDEX_DRAWDOWN})
UNION ALL SELECT 'annual_summary', count(*) FROM ({ANNUAL_SUMMARY})
UNION ALL SELECT 'asset_correlation', count(*) FROM ({ASSET_CORRELATION})"""

# ------------------------------------------------------------ serving queries

QUERY_PURCHASING_POWER = f"""SELECT year, inflation_rate_pct, cumulative_inflation_factor,
  real_value_of_1m_naira FROM ({PURCHASING_POWER}) WHERE country = 'NG' ORDER BY year"""
QUERY_REAL_SAVINGS = f"""SELECT year, inflation_rate_pct, deposit_rate_pct,
  fisher_real_return_pct AS real_return_pct, real_return_flag
FROM ({REAL_SAVINGS_RETURN}) WHERE country = 'NG' ORDER BY year"""
QUERY_RETURNS = f"""SELECT price_date, usd_ngn_rate, gold_close_usd, asi_value, usd_position_ngn,
  gold_position_ngn, ngx_position_ngn FROM ({RETURNS_COMPARISON}) WHERE country = 'NG'
ORDER BY price_date LIMIT 1000"""
QUERY_VOLATILITY = f"""SELECT base_currency, target_currency, rate_date, rate,
  rolling_30d_annualized_volatility_pct FROM ({FX_VOLATILITY})
ORDER BY base_currency, rate_date, target_currency LIMIT 1000"""
QUERY_GOLD_LOCAL = f"""SELECT price_date, gold_close_usd, usd_ngn_rate, gold_price_ngn_per_oz,
  gold_price_ngn_per_gram FROM ({GOLD_IN_LOCAL_CURRENCY}) WHERE target_currency = 'NGN'
ORDER BY price_date LIMIT 1000"""
QUERY_DRAWDOWN = f"""SELECT index_date, asi_value, running_peak_to_date, drawdown_from_peak_pct
FROM ({INDEX_DRAWDOWN}) WHERE index_code = 'NG-ASI' ORDER BY index_date LIMIT 1000"""
QUERY_ANNUAL_SUMMARY = f"""SELECT * EXCLUDE (country) FROM ({ANNUAL_SUMMARY})
WHERE country = 'NG' ORDER BY year"""
QUERY_CORRELATION = f"""SELECT usd_gold_correlation, usd_asi_correlation, gold_asi_correlation,
  months_used FROM ({ASSET_CORRELATION}) WHERE country = 'NG'"""

LATEST_RATES = """SELECT base_currency, target_currency, rate, rate_date FROM exchange_rates
QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date DESC) = 1"""
RATE_HISTORY = """SELECT base_currency, target_currency, rate, rate_date FROM exchange_rates
WHERE base_currency = 'USD' AND rate_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
ORDER BY rate_date, target_currency LIMIT 1000"""
LATEST_GOLD = "SELECT price_date, close_usd FROM gold_prices ORDER BY price_date DESC LIMIT 1"
GOLD_HISTORY = """SELECT price_date, close_usd FROM gold_prices
WHERE price_date BETWEEN DATE '2025-06-01' AND DATE '2026-06-30' ORDER BY price_date LIMIT 1000"""
LATEST_INFLATION = """SELECT country, year, inflation AS inflation_rate_pct FROM inflation
WHERE country = 'NG' ORDER BY year DESC LIMIT 1"""
INFLATION_SERIES = """SELECT country, year, inflation AS inflation_rate_pct FROM inflation
WHERE country = 'NG' ORDER BY year"""
LATEST_INTEREST_RATE = """SELECT country, year, rate_type, rate_pct FROM interest_rates
WHERE country = 'NG' ORDER BY year DESC, rate_type LIMIT 1"""
INTEREST_RATE_SERIES = """SELECT country, year, rate_type, rate_pct FROM interest_rates
WHERE country = 'NG' ORDER BY year, rate_type"""
LATEST_INDEX = """SELECT index_date, asi_value FROM share_index WHERE index_code = 'NG-ASI'
ORDER BY index_date DESC LIMIT 1"""
INDEX_HISTORY = """SELECT index_date, asi_value FROM share_index WHERE index_code = 'NG-ASI'
  AND index_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' ORDER BY index_date LIMIT 1000"""


# ------------------------------------------------------------------- insights

ASSET_OUTCOMES = f"""
WITH days AS ({RETURNS_COMPARISON}), power AS ({PURCHASING_POWER}),
entry AS (
  SELECT country, date_trunc('month', price_date)::DATE AS entry_month, usd_ngn_rate::DOUBLE AS f0,
         gold_close_usd::DOUBLE AS g0, asi_value::DOUBLE AS a0
  FROM days QUALIFY row_number() OVER (PARTITION BY country, entry_month ORDER BY price_date) = 1),
today AS (
  SELECT country, usd_ngn_rate::DOUBLE AS f, gold_close_usd::DOUBLE AS g, asi_value::DOUBLE AS a
  FROM days QUALIFY row_number() OVER (PARTITION BY country ORDER BY price_date DESC) = 1),
worth AS (
  SELECT country, entry_month,
         1e6 * (SELECT cumulative_inflation_factor FROM power p
                WHERE p.country = entry.country AND p.year = year(entry_month))
             / (SELECT max_by(cumulative_inflation_factor, year) FROM power p WHERE p.country = entry.country)
           AS cash_real_value,
         1e6 * f / f0 AS usd_value, 1e6 * g * f / (g0 * f0) AS gold_value, 1e6 * a / a0 AS index_value
  FROM entry JOIN today USING (country))
SELECT * EXCLUDE (top), CASE WHEN 1e6 >= top THEN 'cash' WHEN usd_value >= top THEN 'usd'
               WHEN gold_value >= top THEN 'gold' ELSE 'index' END AS best_asset
FROM (SELECT *, greatest(1e6, usd_value, gold_value, index_value) * (1 - 1e-9) AS top FROM worth)
"""

YEARLY_ASSET_RANKING = f"""
WITH years AS ({ANNUAL_SUMMARY}),
pairs AS (
  SELECT y.country, y.year, y.inflation_rate_pct::DOUBLE AS i, y.deposit_rate_pct::DOUBLE AS deposit,
         y.year_end_usd_ngn::DOUBLE AS e, y.year_end_gold_usd::DOUBLE AS g, y.year_end_asi::DOUBLE AS x,
         b.year_end_usd_ngn::DOUBLE AS e1, b.year_end_gold_usd::DOUBLE AS g1, b.year_end_asi::DOUBLE AS x1
  FROM years y LEFT JOIN years b ON b.country = y.country AND b.year = y.year - 1),
returns AS (
  SELECT country, year, i, 'cash' AS asset, 0.0::DOUBLE AS r FROM pairs
  UNION ALL SELECT country, year, i, 'deposit', deposit FROM pairs
  UNION ALL SELECT country, year, i, 'usd', (e / e1 - 1) * 100 FROM pairs
  UNION ALL SELECT country, year, i, 'gold', (g * e / (g1 * e1) - 1) * 100 FROM pairs
  UNION ALL SELECT country, year, i, 'index', (x / x1 - 1) * 100 FROM pairs)
SELECT country, year, asset, r AS nominal_return_pct, ((1 + r / 100) / (1 + i / 100) - 1) * 100 AS real_return_pct,
       CASE WHEN r > i THEN 'positive_real_return' ELSE 'negative_real_return' END AS real_return_flag,
       rank() OVER (PARTITION BY country, year ORDER BY r DESC) AS rank
FROM returns WHERE i > -100 AND r IS NOT NULL
"""

REFETCH_FX = f"""
WITH {FX_DAILY_ROWS},
{FX_SERIES_ROWS},
answered AS (
  SELECT base_currency, target_currency, rate_date FROM fx_daily
  UNION SELECT base_currency, target_currency, rate_date FROM fx_series),
asked AS (
  SELECT base, quote, req_date AS day, fetched_at FROM fx_responses WHERE req_date IS NOT NULL
  UNION ALL
  SELECT base, quote, unnest(generate_series(req_from, req_to, INTERVAL 1 DAY))::DATE, fetched_at FROM fx_responses
  WHERE req_from IS NOT NULL AND req_to IS NOT NULL),
open_days AS (
  SELECT base, quote, day, max(fetched_at) AS fetched_at FROM asked
  WHERE isodow(day) < 6 AND NOT EXISTS (
    FROM answered WHERE base_currency = base AND target_currency = quote AND rate_date = day)
  GROUP BY ALL),
runs AS (
  SELECT *, sum(CASE WHEN day - before <= CASE WHEN isodow(day) = 1 THEN 3 ELSE 1 END THEN 0 ELSE 1 END)
         OVER (PARTITION BY base, quote ORDER BY day) AS run
  FROM (SELECT *, lag(day) OVER (PARTITION BY base, quote ORDER BY day) AS before FROM open_days))
SELECT base AS base_currency, quote AS target_currency, min(day) AS from_date, max(day) AS to_date,
       count(*) AS days, max(fetched_at) AS last_fetched_at
FROM runs GROUP BY base, quote, run
"""

ORACLES: dict[str, str] = {
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_range": CHECK_RANGE,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION,
    "conform_fx": CONFORM_FX,
    "upsert_fx": UPSERT_FX,
    "upsert_inflation": UPSERT_INFLATION,
    "upsert_interest_rates": UPSERT_INTEREST_RATES,
    "upsert_index": UPSERT_INDEX,
    "upsert_gold": UPSERT_GOLD,
    "clean_fx": CLEAN_FX,
    "clean_gold": CLEAN_GOLD,
    "clean_inflation": CLEAN_INFLATION,
    "clean_deposit_rates": CLEAN_DEPOSIT_RATES,
    "clean_index": CLEAN_INDEX,
    "load_daily_fx": LOAD_DAILY_FX,
    "backfill_fx": BACKFILL_FX,
    "load_gold_csv": LOAD_GOLD_CSV,
    "load_daily_gold": LOAD_DAILY_GOLD,
    "load_inflation": LOAD_INFLATION,
    "load_deposit_rates": LOAD_DEPOSIT_RATES,
    "load_daily_index": LOAD_DAILY_INDEX,
    "backfill_index": BACKFILL_INDEX,
    "initial_backfill": INITIAL_BACKFILL,
    "refresh_marts": REFRESH_MARTS,
    "filter_range": FILTER_RANGE,
    "asof_join": ASOF_JOIN,
    "align_series": ALIGN_SERIES,
    "join_annual": JOIN_ANNUAL,
    "enrich_years": ENRICH_YEARS,
    "rebase": REBASE,
    "date_bounds": DATE_BOUNDS,
    "period_average": PERIOD_AVERAGE,
    "period_last": PERIOD_LAST,
    "latest_per_key": LATEST_PER_KEY,
    "purchasing_power": PURCHASING_POWER,
    "fx_history": FX_HISTORY,
    "real_savings_return": REAL_SAVINGS_RETURN,
    "returns_comparison": RETURNS_COMPARISON,
    "fx_volatility": FX_VOLATILITY,
    "gold_in_local_currency": GOLD_IN_LOCAL_CURRENCY,
    "index_drawdown": INDEX_DRAWDOWN,
    "annual_summary": ANNUAL_SUMMARY,
    "asset_correlation": ASSET_CORRELATION,
    "query_purchasing_power": QUERY_PURCHASING_POWER,
    "query_real_savings": QUERY_REAL_SAVINGS,
    "query_returns": QUERY_RETURNS,
    "query_volatility": QUERY_VOLATILITY,
    "query_gold_local": QUERY_GOLD_LOCAL,
    "query_drawdown": QUERY_DRAWDOWN,
    "query_annual_summary": QUERY_ANNUAL_SUMMARY,
    "query_correlation": QUERY_CORRELATION,
    "latest_rates": LATEST_RATES,
    "rate_history": RATE_HISTORY,
    "latest_gold": LATEST_GOLD,
    "gold_history": GOLD_HISTORY,
    "latest_inflation": LATEST_INFLATION,
    "inflation_series": INFLATION_SERIES,
    "latest_interest_rate": LATEST_INTEREST_RATE,
    "interest_rate_series": INTEREST_RATE_SERIES,
    "latest_index": LATEST_INDEX,
    "index_history": INDEX_HISTORY,
    "fx_daily_from_json": FX_DAILY_FROM_JSON,
    "fx_series_from_json": FX_SERIES_FROM_JSON,
    "gold_from_csv": GOLD_FROM_CSV,
    "gold_from_json": GOLD_FROM_JSON,
    "inflation_from_json": INFLATION_FROM_JSON,
    "deposit_rates_from_json": DEPOSIT_RATES_FROM_JSON,
    "index_from_json": INDEX_FROM_JSON,
    "pairwise_correlation": PAIRWISE_CORRELATION,
    "row_counts": ROW_COUNTS,
    "pct_change": PCT_CHANGE,
    "simple_return": SIMPLE_RETURN,
    "log_return": LOG_RETURN,
    "rolling_volatility": ROLLING_VOLATILITY,
    "drawdown": DRAWDOWN,
    "compound_factor": COMPOUND_FACTOR,
    "top_one": TOP_ONE,
    "ordered_page": ORDERED_PAGE,
    "daily_spine": DAILY_SPINE,
    "month_end_spine": MONTH_END_SPINE,
    "asset_outcomes": ASSET_OUTCOMES,
    "yearly_asset_ranking": YEARLY_ASSET_RANKING,
    "refetch_fx": REFETCH_FX,
}
