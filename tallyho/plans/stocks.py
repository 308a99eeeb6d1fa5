"""End-of-day stock quotes: validation of raw feed lines and volume rankings.

A feed line is ``ticker,date,open,high,low,close,volume``. Validation keeps every
repeated and restated line, so volumes of restated days add up in the rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.dates import month_start, strict_iso_date
from tallyho.operators.ranking import dense_top_n
from tallyho.sources.history import HistoryTable

_WS = r"[ \t\n\x0B\f\r]"
DECIMAL_RE = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS_RE = r"\A[0-9]+\z"
QUOTE_COLUMNS = ("line_id", "ticker", "trade_date", "open", "high", "low", "close", "volume")


def validate_stock_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and ``reason`` (NULL for a valid line).

    One trailing carriage return is dropped, then the line is split at every comma.
    Checks in order: blank, field count, ticker, date (a header fails here), prices, volume.
    """
    clean = F.regexp_replace(F.col("value"), "\r\\z", "")
    f = F.split(clean, ",", -1)
    fields = [F.get(f, i) for i in range(7)]
    prices_ok = None
    for c in fields[2:6]:
        ok = F.coalesce(c.rlike(DECIMAL_RE), F.lit(False))
        prices_ok = ok if prices_ok is None else (prices_ok & ok)
    volume = F.when(fields[6].rlike(DIGITS_RE), fields[6].try_cast("bigint"))
    trade_date = strict_iso_date(fields[1])
    reason = (F.when(clean == "", F.lit("blank line"))
              .when(F.size(f) != 7, F.lit("wrong field count"))
              .when((fields[0] == "") | fields[0].rlike(_WS), F.lit("bad ticker"))
              .when(trade_date.isNull() & (F.lower(fields[0]) == "ticker"), F.lit("header"))
              .when(trade_date.isNull(), F.lit("bad date"))
              .when(~prices_ok, F.lit("bad price"))
              .when(volume.isNull(), F.lit("bad volume")))
    return lines.select(
        "line_id", "source_file", "value", reason.alias("reason"),
        fields[0].alias("ticker"), trade_date.alias("trade_date"),
        *[fields[i].try_cast("double").alias(n) for i, n in
          zip(range(2, 6), ("open", "high", "low", "close"))],
        volume.alias("volume"))


def load_stock_quotes(lines: DataFrame) -> DataFrame:
    """Typed quotes of the valid lines, repeated and restated lines kept."""
    return validate_stock_lines(lines).where(F.col("reason").isNull()).select(*QUOTE_COLUMNS)


def stock_line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines as stored, with the first failed check."""
    return (validate_stock_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "value", "reason"))


def price_history(spark: SparkSession, path: str) -> HistoryTable:
    """The price table under ``path``: per ticker and day the quote with the greatest line id."""
    return HistoryTable(spark, path, ["ticker", "trade_date"], "line_id")


def merge_quote_file(history: HistoryTable, lines: DataFrame, source_file: str) -> bool:
    """Bring ``history`` up to date with the valid lines of one feed file. A file that was merged
    before is passed over, and files may come in any order."""
    quotes = load_stock_quotes(lines.where(F.col("source_file") == source_file))
    return history.merge(quotes.select("ticker", "trade_date", "line_id", "open", "high", "low", "close", "volume"), source_file)


def top_stocks(quotes: DataFrame, period: str = "day", n: int = 5) -> DataFrame:
    """Per period (``day`` or ``month``), tickers whose summed volume is among the ``n``
    highest distinct volumes; ties kept."""
    if period == "day":
        p = F.col("trade_date")
    elif period == "month":
        p = month_start(F.col("trade_date"))
    else:
        raise ValueError(f"period must be 'day' or 'month', not {period!r}")
    vols = quotes.groupBy(p.alias("period"), "ticker").agg(F.sum("volume").alias("volume"))
    return dense_top_n(vols, ["period"], [F.desc("volume")], n)


def stock_monthly_volume(quotes: DataFrame) -> DataFrame:
    """Volume and distinct trading days per (ticker, calendar month)."""
    return (quotes.groupBy("ticker", month_start(F.col("trade_date")).alias("month"))
            .agg(F.sum("volume").alias("volume"),
                 F.count_distinct("trade_date").alias("trading_days")))


def restated_stock_days(quotes: DataFrame) -> DataFrame:
    """Ticker-days reported by more than one valid line."""
    return (quotes.groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("volume").alias("distinct_volumes"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("lines") > 1))


def stock_daily_returns(quotes: DataFrame) -> DataFrame:
    """Close-to-close change per ticker and trading day.

    A restated day keeps its latest line (largest ``line_id``), the feed's correction.
    ``prev_close`` is the close of the ticker's previous trading day in the feed; the
    first day of a ticker has NULL change. The window runs per ticker over at most one
    row per trading day.
    """
    from pyspark.sql import Window
    latest = Window.partitionBy("ticker", "trade_date").orderBy(F.desc("line_id"))
    daily = (quotes.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
             .select("ticker", "trade_date", "close"))
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    out = daily.withColumn("prev_close", prev)
    return out.select("ticker", "trade_date", "close", "prev_close",
                      (F.col("close") - F.col("prev_close")).alias("change"),
                      F.when(F.col("prev_close") != 0,
                             (F.col("close") - F.col("prev_close")) / F.col("prev_close"))
                      .alias("change_ratio"))


# --------------------------------------------------------------------------- reference SQL

_VALID_CTE = r"""
WITH s AS (
  SELECT line_id, source_file, value,
         string_split(regexp_replace(value, '\r$', ''), ',') AS f
  FROM stock_lines
), q AS (
  SELECT line_id, f[1] AS ticker,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS trade_date,
         TRY_CAST(f[3] AS DOUBLE) AS open, TRY_CAST(f[4] AS DOUBLE) AS high,
         TRY_CAST(f[5] AS DOUBLE) AS low, TRY_CAST(f[6] AS DOUBLE) AS close,
         TRY_CAST(f[7] AS BIGINT) AS volume,
         len(f) = 7 AND f[1] <> '' AND NOT regexp_matches(f[1], '[ \t\n\x0B\f\r]')
           AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
           AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
           AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
           AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?')
           AND regexp_full_match(f[7], '[0-9]+') AS shape_ok
  FROM s
), v AS (
  SELECT line_id, ticker, trade_date, open, high, low, close, volume FROM q
  WHERE shape_ok AND trade_date IS NOT NULL AND volume IS NOT NULL
)
"""

LOAD_STOCK_QUOTES_SQL = _VALID_CTE + "SELECT * FROM v"

STOCK_PRICE_HISTORY_SQL = _VALID_CTE + """
SELECT ticker, trade_date, line_id, open, high, low, close, volume FROM v
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id DESC) = 1
"""

STOCK_LINE_REJECTS_SQL = r"""
WITH s AS (
  SELECT line_id, source_file, value, regexp_replace(value, '\r$', '') AS clean,
         string_split(regexp_replace(value, '\r$', ''), ',') AS f
  FROM stock_lines
), c AS (
  SELECT *,
    CASE WHEN len(f) = 7 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS d,
    len(f) = 7
      AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?') AS prices_ok,
    CASE WHEN len(f) = 7 AND regexp_full_match(f[7], '[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END
      AS vol
  FROM s
), r AS (
  SELECT line_id, source_file, value,
    CASE WHEN clean = '' THEN 'blank line'
         WHEN len(f) <> 7 THEN 'wrong field count'
         WHEN f[1] = '' OR regexp_matches(f[1], '[ \t\n\x0B\f\r]') THEN 'bad ticker'
         WHEN d IS NULL AND lower(f[1]) = 'ticker' THEN 'header'
         WHEN d IS NULL THEN 'bad date'
         WHEN NOT prices_ok THEN 'bad price'
         WHEN vol IS NULL THEN 'bad volume' END AS reason
  FROM c
)
SELECT line_id, source_file, value, reason FROM r WHERE reason IS NOT NULL
"""

TOP_STOCKS_BY_DAY_SQL = _VALID_CTE + """
SELECT * FROM (
  SELECT period, ticker, volume,
         CAST(dense_rank() OVER (PARTITION BY period ORDER BY volume DESC) AS INTEGER) AS rank
  FROM (SELECT trade_date AS period, ticker, CAST(sum(volume) AS BIGINT) AS volume
        FROM v GROUP BY 1, 2)
) WHERE rank <= 5
"""

TOP_STOCKS_BY_MONTH_SQL = _VALID_CTE + """
SELECT * FROM (
  SELECT period, ticker, volume,
         CAST(dense_rank() OVER (PARTITION BY period ORDER BY volume DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS period, ticker,
               CAST(sum(volume) AS BIGINT) AS volume
        FROM v GROUP BY 1, 2)
) WHERE rank <= 5
"""

STOCK_MONTHLY_VOLUME_SQL = _VALID_CTE + """
SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       CAST(sum(volume) AS BIGINT) AS volume, count(DISTINCT trade_date) AS trading_days
FROM v GROUP BY 1, 2
"""

RESTATED_STOCK_DAYS_SQL = _VALID_CTE + """
SELECT ticker, trade_date, count(*) AS lines, count(DISTINCT volume) AS distinct_volumes,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM v GROUP BY 1, 2 HAVING count(*) > 1
"""

STOCK_DAILY_RETURNS_SQL = _VALID_CTE + """
, d AS (
  SELECT ticker, trade_date, close FROM (
    SELECT ticker, trade_date, close,
           row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_id DESC) AS r
    FROM v) WHERE r = 1
)
SELECT ticker, trade_date, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS change_ratio
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close FROM d)
"""
