"""Hand-built edge cases for tokens, log fields, ranking ties, alarms and sessions."""

import datetime as dt

from pyspark.sql import functions as F

from tallyho.functions.dates import strict_iso_date
from tallyho.functions.logs import parse_access_log, strict_url, lenient_url, agent_product
from tallyho.functions.text import normal_form, space_tokens, utf16_length, hashtags
from tallyho.operators.ranking import dense_top_n
from tallyho.operators.sessions import sessionize
from tallyho.plans import retail, stocks, text, weblogs


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a  b ",), ("a\tb c  ",)], "value string")
    got = [r[0] for r in df.select(space_tokens(F.col("value"))).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["a\tb c"]]


def test_stop_words_keep_original_tokens(spark):
    lines = spark.createDataFrame([(1, "The cat, a1 it's 42 IS.")], "line_id bigint, value string")
    kept = [r.token for r in text.remove_stop_words(lines).orderBy("pos").collect()]
    assert kept == ["cat,", "it's", "42"]
    assert [r[0] for r in spark.createDataFrame([("A1!",)], "t string")
            .select(normal_form(F.col("t"))).collect()] == ["a"]


def test_utf16_length_and_hashtags(spark):
    df = spark.createDataFrame([("a\U0001F600",), (None,), ("#a #A #a, # x#y",)], "t string")
    assert [r[0] for r in df.select(utf16_length(F.col("t"))).collect()] == [3, 0, 15]
    tags = df.select(hashtags(F.col("t"))).collect()[2][0]
    assert tags == ["#a", "#A", "#a,", "#"]


def test_log_fields(spark):
    # made-up log lines for the test
    good = '1.2.3.4 - - [14/Mar/2026:10:00:00 -0500] "GET /a HTTP/1.1" 304 - "-" "curl/8.0"'
    lines = [
        good,
        good[len("1.2.3.4"):],                       # address missing, leading blank kept
        "host.example - - [14/Mar/2026:10:00:00 +0000] \"GET / HTTP/1.1\" 200 1 \"-\" \"x\"",
        good + " trailing",
        good + "\n",
        '1.2.3.4 - - [x] "GET "quoted" HTTP/1.1" 200 5 "r" "Mozilla/5.0 (X11)"',
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 14), v) for i, v in enumerate(lines)],
                               "seq bigint, arrival_ts timestamp, value string")
    rows = parse_access_log(df).orderBy("seq").collect()
    assert [r.matched for r in rows] == [True, True, False, False, False, True]
    assert rows[0].ip == "1.2.3.4" and rows[0].bytes is None and rows[0].status == 304
    assert rows[0].log_ts == dt.datetime(2026, 3, 14, 15, 0, 0)
    assert rows[1].ip is None
    assert rows[5].request == 'GET "quoted" HTTP/1.1' and rows[5].log_ts is None
    reqs = spark.createDataFrame([("GET /a HTTP/1.1",), ("GET /a",), ("-",)], "r string")
    got = reqs.select(strict_url(F.lit(True), F.col("r")), lenient_url(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("/a", "/a"), ("[error]", "/a"), ("[error]", "[error]")]
    agents = spark.createDataFrame([("Mozilla/5.0 (X11)",), ("curl/8.0",), ("-",)], "a string")
    assert [r[0] for r in agents.select(agent_product(F.lit(True), F.col("a"))).collect()] == \
        ["Mozilla/5.0", "[error]", "[error]"]


def test_log_lines_that_hold_the_separator(spark):
    # made-up log lines for the test; some hold the character that parts the fields inside the parser
    good = '1.2.3.4 - bob [14/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "curl\u0001/8.0"'
    lines = [good, good, good[len("1.2.3.4"):], good + " trailing", "\u0001" + "\u0001".join("abcdefghi"), "\u0001", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq bigint, value string")
    rows = parse_access_log(df).orderBy("seq").collect()
    assert [r.matched for r in rows] == [True] * 3 + [False] * 5
    assert [r.value for r in rows] == lines
    assert [r.ip for r in rows[:3]] == ["1.2.3.4", "1.2.3.4", None]
    assert {(r.client, r.user, r.request, r.status, r.bytes, r.referer, r.agent) for r in rows[:3]} == \
        {("-", "bob", "GET /a HTTP/1.1", 200, 12, "-", "curl\u0001/8.0")}
    assert all(x is None for r in rows[3:] for x in r[3:])


def test_product_views_of_odd_pages(spark):
    # made-up log lines for the test
    pages = ["/product/12", "/product/007", "/product/", "/product/1x", "/product/1/reviews", "/", "", "/product/99999999999999999999"]
    line = '1.2.3.4 - - [14/Mar/2026:10:00:00 +0000] "GET {} HTTP/1.1" 200 1 "-" "-"'
    lines = [*map(line.format, pages), line.format("/product/12"), "/product/12", None]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 14), v) for i, v in enumerate(lines)],
                               "seq bigint, arrival_ts timestamp, value string")
    assert sorted((r.seq, r.product_id) for r in weblogs.product_views(df).collect()) == [(0, 12), (1, 7), (8, 12)]


def test_dense_rank_ties(spark):
    df = spark.createDataFrame([(1, i, p) for i, p in enumerate([9, 9, 8, 7, 7, 6])],
                               "g int, id int, price int")
    got = sorted(r["rank"] for r in dense_top_n(df, ["g"], [F.desc("price")], 3).collect())
    assert got == [1, 1, 2, 3, 3]
    assert dense_top_n(df, ["g"], [F.desc("price")], 0).count() == 0


def test_revenue_status_rules(spark):
    orders = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00.0", 7, "COMPLETE"), (2, "2024-01-01 00:00:00.0", 7, "CLOSED"),
         (3, "2024-01-01 00:00:00.0", 7, "PENDING"), (4, "", 7, "COMPLETE")],
        "order_id bigint, order_date string, order_customer_id bigint, order_status string")
    items = spark.createDataFrame(
        [(1, 1, 10, 1, "10.10", "10.10"), (2, 2, 10, 1, "5.00", "5.00"),
         (3, 3, 10, 1, "7.00", "7.00"), (4, 4, 10, 1, "1.00", "1.00")],
        "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
        "order_item_quantity int, order_item_subtotal string, order_item_price string") \
        .withColumn("order_item_subtotal", F.col("order_item_subtotal").cast("decimal(12,2)")) \
        .withColumn("order_item_price", F.col("order_item_price").cast("decimal(12,2)"))
    daily = {r.order_date: r.revenue for r in retail.daily_revenue(orders, items).collect()}
    assert daily == {"2024-01-01 00:00:00.0": 10.10, "": 1.0}
    products = spark.createDataFrame([(10, 1, "p")], "product_id bigint, product_category_id int, product_name string")
    cats = spark.createDataFrame([(1, 5)], "category_id int, category_department_id int")
    depts = spark.createDataFrame([(5, "Golf")], "department_id int, department_name string")
    dept = retail.department_daily_revenue(orders, items, products, cats, depts).collect()
    assert [(str(r.order_day), r.department_name, round(r.revenue, 2)) for r in dept] == \
        [("2024-01-01", "Golf", 15.10)]


def test_stock_volumes_compare_as_exact_integers(spark):
    lines = spark.createDataFrame(
        [(1, "f", "ticker,date,open,high,low,close,volume"),
         (2, "f", "AA,2009-01-02,1,1,1,1,16777217\r"), (3, "f", "BB,2009-01-02,1,1,1,1,16777216"),
         (4, "f", " CC,2009-01-02,1,1,1,1,5"), (5, "f", "DD,02-Jan-2009,1,1,1,1,5"),
         (6, "f", "EE,2009-01-02,1,1,1,1,N/A"), (7, "f", "")],
        "line_id bigint, source_file string, value string")
    quotes = stocks.load_stock_quotes(lines)
    top = stocks.top_stocks(quotes, "day", 1).collect()
    assert [(r.ticker, r.volume) for r in top] == [("AA", 16777217)]
    assert stocks.stock_line_rejects(lines).count() == 5


def test_alarm_verdicts(spark):
    counts = spark.createDataFrame([(50, 50), (68, 34), (67, 34), (0, 101)],
                                   "success bigint, failure bigint") \
        .withColumn("window_start", F.current_timestamp()).withColumn("window_end", F.current_timestamp())
    got = [(r.verdict, r.ratio) for r in weblogs.alarm_verdicts(counts).collect()]
    assert [g[0] for g in got] == ["insufficient", "ok", "alarm", "alarm"]
    assert got[3][1] is None


def test_session_gap_is_strictly_more_than_thirty_minutes(spark):
    t0 = dt.datetime(2026, 3, 14, 10, 0, 0)
    rows = [("a", t0 + dt.timedelta(minutes=i), i, f"/u{i}") for i in range(12)]
    rows += [("b", t0, 100, "/x"), ("b", t0 + dt.timedelta(seconds=1800), 101, "/y"),
             ("b", t0 + dt.timedelta(seconds=3601), 102, "/z")]
    rows += [(None, t0, 200, "/n")]
    df = spark.createDataFrame(rows, "ip string, arrival_ts timestamp, seq bigint, url string")
    out = {(r.ip, r.session_start): r for r in
           sessionize(df, "ip", "arrival_ts", "seq", "url", "30 minutes", 10).collect()}
    a = out[("a", t0)]
    assert a.session_length == 12 and a.clickstream == [f"/u{i}" for i in range(10)]
    assert out[("b", t0)].session_length == 2
    assert out[("b", t0 + dt.timedelta(seconds=3601))].session_length == 1
    assert out[(None, t0)].session_length == 1


def test_fields_end_where_the_text_ends(spark):
    # made up for this test: line breaks after fields that are well-formed without them
    dates = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "d string")
    assert [r[0] for r in dates.select(strict_iso_date(F.col("d"))).collect()] == [dt.date(2024, 1, 2), None]
    text = spark.createDataFrame([("100",), ("100\n",), ("100\r\r",)], "d string")
    assert [r[0] for r in text.select(F.col("d").rlike(stocks.DIGITS_RE)).collect()] == [True, False, False]
