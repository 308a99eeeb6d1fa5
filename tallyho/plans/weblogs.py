"""Web access-log analytics over the raw ``access_log`` table (``seq, arrival_ts, value``).

Lines are parsed with :func:`tallyho.functions.logs.parse_access_log`. Windows are on
``arrival_ts`` unless a report says logged time. Repeated (identical) rows count each
time. Unparseable lines stay in the reports that say so, under a per-report value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.dates import day_prefix, seconds_between, utc_date, utc_floor
from tallyho.functions.logs import (
    PARSED_COLUMNS, agent_product, department_of, lenient_url, matches_access_log,
    parse_access_log, status_class, strict_url)
from tallyho.operators.ranking import top_k
from tallyho.operators.sessions import latest, session_totals, sessionize
from tallyho.operators.sliding import seconds, sliding_sums, sliding_top_k

GAP = "30 minutes"


# --------------------------------------------------------------------------- parsing

def parsed_log(logs: DataFrame) -> DataFrame:
    """``seq, arrival_ts`` and the parsed fields of every line, repeated rows kept."""
    return parse_access_log(logs.select("seq", "arrival_ts", "value")) \
        .select("seq", "arrival_ts", *PARSED_COLUMNS)


def unmatched_log_lines(logs: DataFrame) -> DataFrame:
    """The quarantine: lines that do not have the access-log shape, as stored."""
    return logs.where(~matches_access_log(F.col("value"))).select("seq", "arrival_ts", "value")


# --------------------------------------------------------------------------- traffic windows

def department_hits(logs: DataFrame) -> DataFrame:
    """``arrival_ts, department`` of raw lines requesting a department page (no parsing)."""
    return (logs.select("arrival_ts", department_of(F.col("value")).alias("department"))
            .where(F.col("department").isNotNull()))


def department_traffic(logs: DataFrame, width: str = "30 seconds") -> DataFrame:
    """Department page hits per tumbling interval of arrival time."""
    return sliding_sums(department_hits(logs), "arrival_ts", width, width,
                        {"hits": F.lit(1)}, ["department"])


def department_traffic_sliding(logs: DataFrame, width: str = "5 minutes",
                               slide: str = "1 minute") -> DataFrame:
    """Department page hits over sliding windows of arrival time."""
    return sliding_sums(department_hits(logs), "arrival_ts", width, slide,
                        {"hits": F.lit(1)}, ["department"])


def top_user_agents(logs: DataFrame, width: str = "300 seconds", slide: str = "1 second",
                    k: int = 10) -> DataFrame:
    """The ``k`` most frequent user-agent products per sliding window."""
    p = parsed_log(logs).select("arrival_ts",
                                agent_product(F.col("matched"), F.col("agent")).alias("agent"))
    return sliding_top_k(p, "arrival_ts", "agent", width, slide, k)


def top_urls(logs: DataFrame, width: str = "300 seconds", slide: str = "1 second",
             k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs (three-token requests only) per sliding window."""
    p = parsed_log(logs).select("arrival_ts",
                                strict_url(F.col("matched"), F.col("request")).alias("url"))
    return sliding_top_k(p, "arrival_ts", "url", width, slide, k)


def alarm_verdicts(counts: DataFrame, min_events: int = 100, max_ratio: float = 0.5
                   ) -> DataFrame:
    """Add ``ratio`` (failure / success, NULL without successes) and ``verdict``:
    ``insufficient`` up to ``min_events`` responses, else ``alarm`` when failures exceed
    ``max_ratio`` x successes, else ``ok``."""
    s, f = F.col("success"), F.col("failure")
    verdict = (F.when(s + f <= min_events, F.lit("insufficient"))
               .when(f > F.lit(max_ratio) * s, F.lit("alarm"))
               .otherwise(F.lit("ok")))
    return counts.select("window_start", "window_end", "success", "failure",
                         F.when(s != 0, f.cast("double") / s).alias("ratio"),
                         verdict.alias("verdict"))


def _class_measures(cls: Column) -> dict[str, Column]:
    return {"success": (cls == "success").cast("int"), "failure": (cls == "failure").cast("int")}


def error_rate_alarm(logs: DataFrame, width: str = "300 seconds", slide: str = "1 second",
                     min_events: int = 100, max_ratio: float = 0.5) -> DataFrame:
    """Successes (2xx) and failures (5xx) per sliding window of arrival time, with a verdict.
    Unparseable lines and other statuses count in no class but keep their window."""
    p = parsed_log(logs).select("arrival_ts",
                                status_class(F.col("matched"), F.col("status")).alias("cls"))
    counts = sliding_sums(p, "arrival_ts", width, slide, _class_measures(F.col("cls")))
    return alarm_verdicts(counts, min_events, max_ratio)


def error_alarm_by_log_time(logs: DataFrame, width: str = "300 seconds",
                            slide: str = "60 seconds", min_events: int = 100,
                            max_ratio: float = 0.5) -> DataFrame:
    """The alarm over logged time (parsed lines with a readable time only)."""
    p = (parsed_log(logs).where(F.col("matched") & F.col("log_ts").isNotNull())
         .select("log_ts", status_class(F.col("matched"), F.col("status")).alias("cls")))
    counts = sliding_sums(p, "log_ts", width, slide, _class_measures(F.col("cls")))
    return alarm_verdicts(counts, min_events, max_ratio)


# --------------------------------------------------------------------------- request table

def request_table(logs: DataFrame) -> DataFrame:
    """``requests(url, status, agent)``: unparseable lines become ('error', 0, 'error')."""
    p = parsed_log(logs)
    m = F.col("matched")
    return p.select(
        F.when(m, lenient_url(F.col("request"))).otherwise(F.lit("error")).alias("url"),
        F.when(m, F.col("status")).otherwise(F.lit(0)).alias("status"),
        F.when(m, F.col("agent")).otherwise(F.lit("error")).alias("agent"),
        "arrival_ts", "seq")


AGENT_COUNTS_STATEMENT = "SELECT agent, count(*) AS total FROM requests GROUP BY agent"


def batch_agent_counts(logs: DataFrame) -> DataFrame:
    """Requests per full user-agent string, the whole table taken as one batch."""
    return (request_table(logs).groupBy("agent")
            .agg(F.count(F.lit(1)).alias("total")))


# --------------------------------------------------------------------------- sessions

def session_events(logs: DataFrame) -> DataFrame:
    """``ip, arrival_ts, seq, url`` per line; unparseable lines use ip and url 'error'."""
    p = parsed_log(logs)
    m = F.col("matched")
    return p.select(F.when(m, F.col("ip")).otherwise(F.lit("error")).alias("ip"),
                    "arrival_ts", "seq",
                    F.when(m, lenient_url(F.col("request"))).otherwise(F.lit("error"))
                    .alias("url"))


def clickstream_sessions(logs: DataFrame, gap: str = GAP, max_clicks: int = 10) -> DataFrame:
    """Visits per client address split at idle gaps over ``gap``, with the first URLs."""
    return sessionize(session_events(logs), "ip", "arrival_ts", "seq", "url", gap, max_clicks)


def open_sessions_snapshot(logs: DataFrame, gap: str = GAP, max_clicks: int = 10) -> DataFrame:
    """Sessions still open at the end of the table: last seen at most ``gap`` before the
    latest arrival."""
    sessions = clickstream_sessions(logs, gap, max_clicks)
    cutoff = latest(logs, "arrival_ts") - F.expr(f"INTERVAL {seconds(gap)} SECONDS")
    return sessions.where(F.col("last_seen") >= cutoff)


def session_summaries(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions as in :func:`clickstream_sessions` with ``first_value`` (the landing URL)
    instead of the click list."""
    return session_totals(session_events(logs), "ip", "arrival_ts", "seq", "url", gap)


def sessions_per_client(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """Per key: sessions, total hits and the longest session."""
    return (session_summaries(logs, gap).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("session_length").alias("hits"),
                 F.max("session_length").alias("longest_session")))


def top_landing_pages(logs: DataFrame, gap: str = GAP, k: int = 10) -> DataFrame:
    """The ``k`` URLs that most often open a session."""
    landing = (session_summaries(logs, gap)
               .groupBy(F.col("first_value").alias("url"))
               .agg(F.count(F.lit(1)).alias("sessions")))
    return top_k(landing, [], [F.desc("sessions"), F.asc("url")], k)


def session_duration_by_hour(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """Per UTC hour of session start: sessions, mean and longest duration in seconds
    (last minus first hit) and mean hits per session; a view of how the idle rule cuts
    visits through the day."""
    s = session_summaries(logs, gap)
    # exact microsecond integers are averaged, then scaled once
    duration_us = F.unix_micros(F.col("last_seen")) - F.unix_micros(F.col("session_start"))
    return (s.groupBy(utc_floor(F.col("session_start"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 (F.avg(duration_us) / F.lit(1_000_000.0)).alias("avg_duration_seconds"),
                 (F.max(duration_us) / F.lit(1_000_000.0)).alias("max_duration_seconds"),
                 F.avg("session_length").alias("avg_hits")))


# --------------------------------------------------------------------------- per-hour reports

def status_counts_per_minute(logs: DataFrame) -> DataFrame:
    """Responses per (UTC minute of logged time, status)."""
    p = parsed_log(logs).where(F.col("matched") & F.col("log_ts").isNotNull())
    return (p.groupBy(utc_floor(F.col("log_ts"), 60).alias("minute"), "status")
            .agg(F.count(F.lit(1)).alias("hits")))


def top_failing_urls(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs with the most 5xx responses over the whole log."""
    p = parsed_log(logs).where(F.col("matched") & F.col("status").between(500, 599))
    fails = (p.groupBy(strict_url(F.col("matched"), F.col("request")).alias("url"))
             .agg(F.count(F.lit(1)).alias("failures")))
    return top_k(fails, [], [F.desc("failures"), F.asc("url")], k)


def _client_rows(logs: DataFrame) -> DataFrame:
    return (parsed_log(logs).where(F.col("matched") & F.col("ip").isNotNull())
            .select(utc_floor(F.col("arrival_ts"), 3600).alias("hour_start"), "ip"))


def top_clients_per_hour(logs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest client addresses per hour of arrival."""
    hits = _client_rows(logs).groupBy("hour_start", "ip").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(hits, ["hour_start"], [F.desc("hits"), F.asc("ip")], k)


def client_share_per_hour(logs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per UTC hour of arrival, client addresses sending at least ``min_share`` of the
    hour's parsed requests (crawlers and other heavy clients), with their requests,
    bytes and share. Per-(hour, ip) counts are partial aggregates; the hour totals are one
    row per hour."""
    p = (parsed_log(logs).where(F.col("matched") & F.col("ip").isNotNull())
         .select(utc_floor(F.col("arrival_ts"), 3600).alias("hour_start"), "ip", "bytes"))
    per_client = (p.groupBy("hour_start", "ip")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")))
    per_hour = per_client.groupBy("hour_start").agg(F.sum("requests").alias("_total"))
    return (per_client.join(per_hour, "hour_start")
            .withColumn("share", F.col("requests") / F.col("_total"))
            .where(F.col("share") >= min_share)
            .select("hour_start", "ip", "requests", "bytes", "share"))


def unique_clients_per_hour(logs: DataFrame) -> DataFrame:
    """Exact distinct client addresses per hour of arrival."""
    return (_client_rows(logs).groupBy("hour_start")
            .agg(F.count_distinct("ip").alias("clients")))


def approx_unique_clients_per_hour(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per hour.

    ``rsd`` is the relative standard deviation; the default 1% keeps a 5% error bound
    at five standard deviations. Sketches merge across tasks, so the estimate does not
    depend on partitioning, and memory per group is fixed (about 16k registers).
    """
    return (_client_rows(logs).groupBy("hour_start")
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("clients")))


def late_log_lines(logs: DataFrame, threshold_s: int = 300) -> DataFrame:
    """Parsed lines that arrived more than ``threshold_s`` seconds after their logged time."""
    p = parsed_log(logs).where(F.col("matched") & F.col("log_ts").isNotNull())
    lag = seconds_between(F.col("arrival_ts"), F.col("log_ts"))
    return (p.select("seq", "arrival_ts", "log_ts", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > threshold_s))


def product_views(logs: DataFrame) -> DataFrame:
    """Successful (2xx) requests of product pages as ``seq, day, product_id``."""
    p = parsed_log(logs).where(F.col("matched") & F.col("status").between(200, 299))
    url = strict_url(F.col("matched"), F.col("request"))
    digits = F.regexp_extract("url", r"\A/product/([0-9]+)\z", 1)
    # other pages give an empty text, and a cast that fails costs many times more than one of null
    return (p.select("seq", utc_date(F.col("arrival_ts")).alias("day"), url.alias("url"))
            .select("seq", "day", F.nullif(digits, F.lit("")).try_cast("bigint").alias("product_id"))
            .where(F.col("product_id").isNotNull()))


def product_conversion_funnel(logs: DataFrame, products: DataFrame, orders: DataFrame,
                              items: DataFrame) -> DataFrame:
    """Page views and ordered quantity per catalogue product and UTC day, and their ratio.

    Log rows, orders and items that were delivered twice count once. Products that were only
    viewed or only ordered on a day have 0 on the other side; without views there is no ratio.
    """
    known = products.select("product_id").distinct()
    views = (product_views(logs).dropDuplicates(["seq"]).groupBy("day", "product_id")
             .agg(F.count(F.lit(1)).alias("views")))
    days = (orders.dropDuplicates(["order_id"])
            .select("order_id", day_prefix(F.col("order_date")).alias("day"))
            .where(F.col("day").isNotNull()))
    ordered = (items.dropDuplicates(["order_item_id"])
               .join(days, F.col("order_item_order_id") == F.col("order_id"))
               .groupBy("day", F.col("order_item_product_id").cast("bigint").alias("product_id"))
               .agg(F.sum("order_item_quantity").cast("bigint").alias("ordered_quantity")))
    sides = (views.join(ordered, ["day", "product_id"], "full")
             .join(known, "product_id", "left_semi").na.fill(0, ["views", "ordered_quantity"]))
    return sides.select("day", F.col("product_id").cast("bigint").alias("product_id"), "views",
                        "ordered_quantity",
                        F.try_divide("ordered_quantity", "views").alias("conversion"))


def top_viewed_products(logs: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed catalogue products per day of arrival (2xx product pages)."""
    views = product_views(logs).groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("views"))
    named = views.join(products.select("product_id", "product_name"), "product_id")
    ranked = top_k(named, ["day"], [F.desc("views"), F.asc("product_id")], k)
    return ranked.select("day", "product_id", "product_name", "views", "rank")


# --------------------------------------------------------------------------- reference SQL
# Plain SQL over ``access_log`` (and ``products``); RE2 accepts the same pattern as Java.

def _log_cte() -> str:
    from tallyho.functions.logs import ACCESS_LOG_PATTERN as P
    g = [f"regexp_extract(value, '{P}', {i})" for i in range(1, 10)]
    return f"""
WITH pl AS (
  SELECT seq, arrival_ts, value, regexp_matches(value, '{P}') AS matched FROM access_log
), p AS (
  SELECT seq, arrival_ts, value, matched,
    CASE WHEN matched THEN nullif({g[0]}, '') END AS ip,
    CASE WHEN matched THEN {g[1]} END AS client,
    CASE WHEN matched THEN {g[2]} END AS "user",
    CASE WHEN matched THEN try_strptime({g[3]}, '%d/%b/%Y:%H:%M:%S %z') END AS log_ts,
    CASE WHEN matched THEN {g[4]} END AS request,
    CASE WHEN matched THEN CAST({g[5]} AS INTEGER) END AS status,
    CASE WHEN matched AND regexp_full_match({g[6]}, '[0-9]+')
         THEN TRY_CAST({g[6]} AS BIGINT) END AS bytes,
    CASE WHEN matched THEN {g[7]} END AS referer,
    CASE WHEN matched THEN {g[8]} END AS agent
  FROM pl
), r AS (
  SELECT *, string_split(request, ' ') AS req_toks, string_split(agent, ' ') AS agent_toks,
         epoch_us(arrival_ts) // 1000000 AS sec
  FROM p
)
"""


_LOG = _log_cte()
_STRICT_URL = "CASE WHEN matched AND len(req_toks) = 3 THEN req_toks[2] ELSE '[error]' END"
_LENIENT_URL = "CASE WHEN len(req_toks) >= 2 THEN req_toks[2] ELSE '[error]' END"
_AGENT = "CASE WHEN matched AND len(agent_toks) >= 2 THEN agent_toks[1] ELSE '[error]' END"
_CLS = ("CASE WHEN matched AND status BETWEEN 200 AND 299 THEN 'success' "
        "WHEN matched AND status BETWEEN 500 AND 599 THEN 'failure' ELSE 'other' END")

PARSE_ACCESS_LOG_SQL = _LOG + """
SELECT seq, arrival_ts, matched, ip, client, "user", log_ts, request, status, bytes,
       referer, agent FROM p
"""

UNMATCHED_LOG_LINES_SQL = _LOG + "SELECT seq, arrival_ts, value FROM p WHERE NOT matched"

_DEPT = """
WITH d AS (
  SELECT epoch_us(arrival_ts) // 1000000 AS sec,
         nullif(string_split(string_split(value, ' ')[7], '/')[3], '') AS department
  FROM access_log WHERE contains(value, 'GET /department/')
)
"""

DEPARTMENT_TRAFFIC_SQL = _DEPT + """
SELECT make_timestamp((sec // 30) * 30 * 1000000) AS window_start,
       make_timestamp(((sec // 30) * 30 + 30) * 1000000) AS window_end,
       department, count(*) AS hits
FROM d WHERE department IS NOT NULL GROUP BY 1, 2, 3
"""

DEPARTMENT_TRAFFIC_SLIDING_SQL = _DEPT + """
SELECT make_timestamp(w * 60 * 1000000) AS window_start,
       make_timestamp((w * 60 + 300) * 1000000) AS window_end, department, count(*) AS hits
FROM (SELECT unnest(generate_series(sec // 60 - 4, sec // 60)) AS w, department
      FROM d WHERE department IS NOT NULL)
GROUP BY 1, 2, 3
"""


def _sliding_top_sql(key_expr: str, name: str) -> str:
    return _LOG + f"""
, c AS (
  SELECT w, {name}, count(*) AS hits
  FROM (SELECT unnest(generate_series(sec - 299, sec)) AS w, {key_expr} AS {name} FROM r)
  GROUP BY 1, 2
)
SELECT make_timestamp(w * 1000000) AS window_start,
       make_timestamp((w + 300) * 1000000) AS window_end, {name}, hits, rank
FROM (SELECT w, {name}, hits,
             CAST(row_number() OVER (PARTITION BY w ORDER BY hits DESC, {name} ASC) AS INTEGER)
               AS rank
      FROM c)
WHERE rank <= 10
"""


TOP_USER_AGENTS_SQL = _sliding_top_sql(_AGENT, "agent")
TOP_URLS_SQL = _sliding_top_sql(_STRICT_URL, "url")


def _alarm_sql(ts_expr: str, width: int, slide: int, where: str) -> str:
    n = width // slide
    return _LOG + f"""
, c AS (
  SELECT w, count(*) FILTER (WHERE cls = 'success') AS success,
         count(*) FILTER (WHERE cls = 'failure') AS failure
  FROM (SELECT unnest(generate_series(t // {slide} - {n - 1}, t // {slide})) AS w, cls
        FROM (SELECT {ts_expr} AS t, {_CLS} AS cls FROM r WHERE {where}))
  GROUP BY 1
)
SELECT make_timestamp(w * {slide} * 1000000) AS window_start,
       make_timestamp((w * {slide} + {width}) * 1000000) AS window_end,
       success, failure,
       CASE WHEN success <> 0 THEN failure / success END AS ratio,
       CASE WHEN success + failure <= 100 THEN 'insufficient'
            WHEN failure > 0.5 * success THEN 'alarm' ELSE 'ok' END AS verdict
FROM c
"""


ERROR_RATE_ALARM_SQL = _alarm_sql("sec", 300, 1, "true")
ERROR_ALARM_BY_LOG_TIME_SQL = _alarm_sql("epoch_us(log_ts) // 1000000", 300, 60,
                                         "matched AND log_ts IS NOT NULL")

BATCH_AGENT_COUNTS_SQL = _LOG + """
SELECT CASE WHEN matched THEN agent ELSE 'error' END AS agent, count(*) AS total
FROM r GROUP BY 1
"""

_SESSIONS = _LOG + f"""
, e AS (
  SELECT CASE WHEN matched THEN ip ELSE 'error' END AS ip, arrival_ts, seq,
         CASE WHEN matched THEN {_LENIENT_URL} ELSE 'error' END AS url
  FROM r
), g AS (
  SELECT *, CASE WHEN lag(arrival_ts) OVER k IS NULL
                   OR arrival_ts - lag(arrival_ts) OVER k > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS brk
  FROM e WINDOW k AS (PARTITION BY ip ORDER BY arrival_ts, seq)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY arrival_ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid,
         row_number() OVER (PARTITION BY ip ORDER BY arrival_ts, seq) AS rn
  FROM g
), sess AS (
  SELECT ip, min(arrival_ts) AS session_start, max(arrival_ts) AS last_seen,
         count(*) AS session_length,
         list(url ORDER BY rn) AS urls
  FROM s GROUP BY ip, sid
)
"""

CLICKSTREAM_SESSIONS_SQL = _SESSIONS + """
SELECT ip, session_start, last_seen, session_length, urls[1:10] AS clickstream FROM sess
"""

OPEN_SESSIONS_SNAPSHOT_SQL = _SESSIONS + """
SELECT ip, session_start, last_seen, session_length, urls[1:10] AS clickstream FROM sess
WHERE last_seen >= (SELECT max(arrival_ts) FROM access_log) - INTERVAL 30 MINUTE
"""

SESSIONS_PER_CLIENT_SQL = _SESSIONS + """
SELECT ip, count(*) AS sessions, CAST(sum(session_length) AS BIGINT) AS hits,
       max(session_length) AS longest_session
FROM sess GROUP BY ip
"""

TOP_LANDING_PAGES_SQL = _SESSIONS + """
SELECT url, sessions, rank FROM (
  SELECT url, sessions,
         CAST(row_number() OVER (ORDER BY sessions DESC, url ASC) AS INTEGER) AS rank
  FROM (SELECT urls[1] AS url, count(*) AS sessions FROM sess GROUP BY 1)
) WHERE rank <= 10
"""

STATUS_COUNTS_PER_MINUTE_SQL = _LOG + """
SELECT make_timestamp((epoch_us(log_ts) // 60000000) * 60000000) AS minute, status,
       count(*) AS hits
FROM r WHERE matched AND log_ts IS NOT NULL GROUP BY 1, 2
"""

TOP_FAILING_URLS_SQL = _LOG + f"""
SELECT url, failures, rank FROM (
  SELECT url, failures,
         CAST(row_number() OVER (ORDER BY failures DESC, url ASC) AS INTEGER) AS rank
  FROM (SELECT {_STRICT_URL} AS url, count(*) AS failures FROM r
        WHERE matched AND status BETWEEN 500 AND 599 GROUP BY 1)
) WHERE rank <= 10
"""

_HOURLY = _LOG + """
, h AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start, ip
  FROM r WHERE matched AND ip IS NOT NULL
)
"""

TOP_CLIENTS_PER_HOUR_SQL = _HOURLY + """
SELECT hour_start, ip, hits, rank FROM (
  SELECT hour_start, ip, hits,
         CAST(row_number() OVER (PARTITION BY hour_start ORDER BY hits DESC, ip ASC)
              AS INTEGER) AS rank
  FROM (SELECT hour_start, ip, count(*) AS hits FROM h GROUP BY 1, 2)
) WHERE rank <= 5
"""

UNIQUE_CLIENTS_PER_HOUR_SQL = _HOURLY + """
SELECT hour_start, count(DISTINCT ip) AS clients FROM h GROUP BY 1
"""

LATE_LOG_LINES_SQL = _LOG + """
SELECT seq, arrival_ts, log_ts,
       (epoch_us(arrival_ts) - epoch_us(log_ts)) / 1000000.0 AS lag_seconds
FROM r
WHERE matched AND log_ts IS NOT NULL
  AND (epoch_us(arrival_ts) - epoch_us(log_ts)) / 1000000.0 > 300
"""

TOP_VIEWED_PRODUCTS_SQL = _LOG + f"""
, v AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day,
         TRY_CAST(substr({_STRICT_URL}, 10) AS BIGINT) AS product_id
  FROM r
  WHERE matched AND status BETWEEN 200 AND 299
    AND regexp_full_match({_STRICT_URL}, '/product/[0-9]+')
)
SELECT day, product_id, product_name, views, rank FROM (
  SELECT v.day, v.product_id, p.product_name, count(*) AS views,
         CAST(row_number() OVER (PARTITION BY v.day ORDER BY count(*) DESC, v.product_id ASC)
              AS INTEGER) AS rank
  FROM v JOIN products p ON p.product_id = v.product_id
  GROUP BY v.day, v.product_id, p.product_name
) WHERE rank <= 10
"""

PRODUCT_CONVERSION_FUNNEL_SQL = _LOG + f"""
, v AS (
  SELECT day, product_id, count(DISTINCT seq) AS views
  FROM (SELECT seq, CAST(timezone('UTC', arrival_ts) AS DATE) AS day,
               TRY_CAST(substr({_STRICT_URL}, 10) AS BIGINT) AS product_id
        FROM r
        WHERE matched AND status BETWEEN 200 AND 299
          AND regexp_full_match({_STRICT_URL}, '/product/[0-9]+'))
  GROUP BY 1, 2
), o AS (
  SELECT DISTINCT order_id, CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) AS day
  FROM recent_orders
), i AS (
  SELECT DISTINCT ON (order_item_id) * FROM recent_order_items
), q AS (
  SELECT day, order_item_product_id AS product_id, sum(order_item_quantity) AS quantity
  FROM i JOIN o ON order_item_order_id = order_id WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(product_id AS BIGINT) AS product_id, coalesce(views, 0) AS views,
       CAST(coalesce(quantity, 0) AS BIGINT) AS ordered_quantity,
       CASE WHEN views > 0 THEN coalesce(quantity, 0) / CAST(views AS DOUBLE) END AS conversion
FROM v FULL JOIN q USING (day, product_id)
WHERE product_id IN (SELECT product_id FROM products)
"""

SESSION_DURATION_BY_HOUR_SQL = _SESSIONS + """
SELECT make_timestamp((epoch_us(session_start) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS sessions,
       avg(epoch_us(last_seen) - epoch_us(session_start)) / 1000000.0 AS avg_duration_seconds,
       max(epoch_us(last_seen) - epoch_us(session_start)) / 1000000.0 AS max_duration_seconds,
       avg(session_length) AS avg_hits
FROM sess GROUP BY 1
"""

CLIENT_SHARE_PER_HOUR_SQL = _LOG + """
, c AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start, ip,
         count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
  FROM r WHERE matched AND ip IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, ip, requests, bytes, share FROM (
  SELECT *, requests / sum(requests) OVER (PARTITION BY hour_start) AS share FROM c
) WHERE share >= 0.05
"""
