"""Column expressions checked against straightforward Python versions on generated input."""

import random
import re

from pyspark.sql import functions as F

from tallyho.functions.logs import parse_access_log
from tallyho.functions.text import space_tokens


def java_split_spaces(value: str) -> list[str]:
    """String.split(" ") semantics: trailing empty tokens dropped; "" gives [""]."""
    if value == "":
        return [""]
    parts = value.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_space_tokens_match_java_split_rules(spark):
    rnd = random.Random(17)
    alphabet = [" ", " ", "a", "b", "\t", " ", "é", "\U0001F600", ","]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    got = {r.id: r.t for r in df.select("id", space_tokens(F.col("value")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_split_spaces(v), (v, got[i])


_NS = r"[^ \t\n\x0B\f\r]+"
PY_PATTERN = re.compile(
    r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})?"
    rf" ({_NS}) ({_NS}) \[(.+?)\] \"(.*?)\" ([0-9]{{3}}) ({_NS}) \"(.*?)\" \"(.*?)\"", re.S)


def test_one_pass_parser_matches_backtracking_regex(spark):
    rnd = random.Random(5)
    pieces = ["a", "b", " ", '"', "]", "[", "-", "/x", "é", "\n"]

    def text(k):
        return "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, k)))

    lines = []
    for _ in range(600):
        # made-up access-log-like lines with quotes, brackets and blanks in odd places
        ip = rnd.choice(["1.2.3.4", "", "10.0.0.256", "host"])
        line = (f'{ip} {rnd.choice(["-", "c"])} {rnd.choice(["-", "u"])} [{text(4) or "t"}] '
                f'"{text(8)}" {rnd.choice(["200", "404", "5000", "20"])} '
                f'{rnd.choice(["-", "12", "1 2"])} "{text(5)}" "{text(6)}"{rnd.choice(["", "", " x"])}')
        lines.append(line)
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)],
                               "seq bigint, arrival_ts timestamp, value string")
    got = {r.seq: r for r in parse_access_log(df).collect()}
    matched = 0
    for i, v in enumerate(lines):
        m = PY_PATTERN.fullmatch(v)
        row = got[i]
        assert row.matched == (m is not None), v
        if m:
            matched += 1
            assert row.ip == (m.group(1) or None)
            assert (row.client, row.user, row.request, row.referer, row.agent) == \
                (m.group(2), m.group(3), m.group(5), m.group(8), m.group(9)), v
            assert row.status == int(m.group(6))
    assert matched > 50


def python_sessions(rows, gap_s=1800, max_clicks=10):
    """Plain sessionisation: per key, rows in (time, seq) order, split when the next row
    is more than ``gap_s`` later."""
    by_key = {}
    for key, ts, seq, url in rows:
        by_key.setdefault(key, []).append((ts, seq, url))
    out = []
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[0], r[1]))
        current = None
        for ts, _, url in items:
            if current is None or (ts - current[2]).total_seconds() > gap_s:
                if current is not None:
                    out.append(tuple(current[:4]) + (tuple(current[4]),))
                current = [key, ts, ts, 0, []]
            current[2] = ts
            current[3] += 1
            if len(current[4]) < max_clicks:
                current[4].append(url)
        out.append(tuple(current[:4]) + (tuple(current[4]),))
    return sorted(out, key=repr)


def test_sessionize_matches_plain_python(spark):
    import datetime as dt

    from tallyho.operators.sessions import sessionize

    rnd = random.Random(23)
    t0 = dt.datetime(2026, 3, 14, 0, 0, 0)
    rows = []
    for seq in range(900):
        key = rnd.choice(["a", "b", "c", None, "hot", "hot", "hot"])
        offset = rnd.choice([0, 30, 1799, 1800, 1801, 2700]) * rnd.randint(0, 40)
        rows.append((key, t0 + dt.timedelta(seconds=offset), seq, f"/u{rnd.randint(0, 30)}"))
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "ip string, arrival_ts timestamp, seq bigint, url string")
    got = sorted((tuple(r[:4]) + (tuple(r[4]),) for r in
                  sessionize(df, "ip", "arrival_ts", "seq", "url").collect()), key=repr)
    assert got == python_sessions(rows)


def test_utf16_length_and_hashtags_match_python(spark):
    from tallyho.functions.text import hashtags, utf16_length

    rnd = random.Random(29)
    alphabet = ["#", "a", "B", " ", ",", "\U0001F600", "é", "\n", "x"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 15))) for _ in range(300)]
    texts.append(None)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: (r.n, r.h) for r in
           df.select("id", utf16_length(F.col("t")).alias("n"), hashtags(F.col("t")).alias("h"))
           .collect()}
    for i, t in enumerate(texts):
        n = 0 if t is None else len(t.encode("utf-16-le")) // 2
        tags = None if t is None else [tok for tok in t.split(" ") if tok.startswith("#")]
        assert got[i][0] == n
        assert (got[i][1] or []) == (tags or []), t


def python_stock_reason(value: str):
    import datetime as dt

    clean = value[:-1] if value.endswith("\r") else value
    f = clean.split(",")
    if clean == "":
        return "blank line"
    if len(f) != 7:
        return "wrong field count"
    if f[0] == "" or re.search(r"[ \t\n\x0b\f\r]", f[0]):
        return "bad ticker"
    day = None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[1]):
        try:
            day = dt.date.fromisoformat(f[1])
        except ValueError:
            day = None
    if day is None:
        return "header" if f[0].lower() == "ticker" else "bad date"
    if not all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", x) for x in f[2:6]):
        return "bad price"
    if not re.fullmatch(r"[0-9]+", f[6]) or int(f[6]) > 2**63 - 1:
        return "bad volume"
    return None


def test_stock_validation_matches_python(spark):
    from tallyho.plans.stocks import validate_stock_lines

    rnd = random.Random(31)
    variants = [
        lambda: "AA,2009-01-02,1.5,2,1,1.25,100",
        lambda: "ticker,date,open,high,low,close,volume",
        lambda: "",
        lambda: "\r",
        lambda: " BB,2009-01-02,1,1,1,1,5",
        lambda: "CC,2009-02-30,1,1,1,1,5",
        lambda: "DD,02-Jan-2009,1,1,1,1,5",
        lambda: "EE,2009-01-02,1,1,1,1,N/A",
        lambda: "FF,2009-01-02,1,1,1,1,",
        lambda: "GG,2009-01-02,1,1,1,1,99999999999999999999",
        lambda: "HH,2009-01-02,1,x,1,1,7",
        lambda: "II,2009-01-02,1,1",
        lambda: "JJ,2009-01-02,1,1,1,1,5,adj",
        lambda: "KK,2010-12-31,-1.0,+2,3,4,9223372036854775807\r",
    ]
    # made-up feed lines with the defects the feed is known to carry
    lines = [rnd.choice(variants)() for _ in range(300)]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)],
                               "line_id bigint, source_file string, value string")
    got = {r.line_id: r.reason for r in validate_stock_lines(df).collect()}
    for i, v in enumerate(lines):
        assert got[i] == python_stock_reason(v), (v, got[i])
