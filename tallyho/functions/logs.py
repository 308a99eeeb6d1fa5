"""Access-log parsing (combined log format) as native column expressions.

The whole line must match. Fields: optional IPv4-shaped address, client, user, bracketed
time, quoted request, three-digit status, bytes, quoted referer and quoted agent, separated
by single spaces. Quoted fields take the shortest text that lets the line match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NS = r"[^ \t\n\x0B\f\r]+"  # a run without white space
# Java regex for one access-log line; (?s) lets quoted fields hold any character and
# \A ... \z anchors the whole value (no trailing newline allowed).
ACCESS_LOG_PATTERN = (
    r"(?s)\A([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})?"
    rf" ({_NS}) ({_NS}) \[(.+?)\] \"(.*?)\" ([0-9]{{3}}) ({_NS}) \"(.*?)\" \"(.*?)\"\z"
)
# The same line shape with quoted and bracketed fields that hold no quote (or bracket).
# Whenever it matches, the shortest-match pattern above matches with identical groups, so
# it serves as a fast path; other lines fall back to the full pattern.
_FAST_PATTERN = (
    r"\A([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})?"
    rf" ({_NS}) ({_NS}) \[([^\]]+)\] \"([^\"]*)\" ([0-9]{{3}}) ({_NS}) \"([^\"]*)\" \"([^\"]*)\"\z"
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = ("matched", "ip", "client", "user", "log_ts", "request", "status", "bytes",
                  "referer", "agent")

# Field separator used to pull all nine groups out of one regex evaluation. Lines that
# already contain it are read group by group, so no line is mis-split.
_SEP = "\u0001"
_PACKED = _SEP + _SEP.join(f"${i}" for i in range(1, 10))


def _groups(value: Column) -> Column:
    """The nine groups of a matching line at positions 1 to 9 of an array, which other lines do
    not fill."""
    # a packed line starts with the separator, where the full pattern gives up at once
    packed = F.regexp_replace(F.regexp_replace(value, _FAST_PATTERN, _PACKED), ACCESS_LOG_PATTERN, _PACKED)
    one_by_one = F.when(value.rlike(ACCESS_LOG_PATTERN), F.array(
        F.lit(""), *(F.regexp_extract(value, ACCESS_LOG_PATTERN, i) for i in range(1, 10))))
    return F.when(value.contains(_SEP), one_by_one).otherwise(F.split(packed, _SEP, -1))


def matches_access_log(value: Column) -> Column:
    """True when the whole line has the access-log shape."""
    return F.coalesce(value.rlike(_FAST_PATTERN) | value.rlike(ACCESS_LOG_PATTERN),
                      F.lit(False))


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``matched`` and the typed fields of each log line; all fields are NULL when the
    line does not match. Input columns pass through."""
    # A one-element explode has Spark match and split each line once. Otherwise it would do so
    # again for every field, and in filters on them that it moves down to the scan.
    split_lines = lines.select("*", F.explode(F.array(_groups(F.col(value_col)))).alias("_groups"))
    ip, client, user, log_time, request, status, size, referer, agent = (F.get("_groups", F.lit(i)) for i in range(1, 10))
    return split_lines.select(
        *[F.col(c) for c in lines.columns],
        agent.isNotNull().alias("matched"),
        F.nullif(ip, F.lit("")).alias("ip"),
        client.alias("client"),
        user.alias("user"),
        F.try_to_timestamp(log_time, F.lit(LOG_TIME_FORMAT)).alias("log_ts"),
        request.alias("request"),
        status.cast("int").alias("status"),
        F.when(size.rlike("^[0-9]+$"), size.try_cast("bigint")).alias("bytes"),
        referer.alias("referer"),
        agent.alias("agent"),
    )


def request_tokens(request: Column) -> Column:
    return F.split(request, " ", -1)


def strict_url(matched: Column, request: Column) -> Column:
    """Token 1 of a three-token request (``METHOD path PROTOCOL``), else ``[error]``."""
    toks = request_tokens(request)
    return F.when(matched & (F.size(toks) == 3), F.get(toks, 1)).otherwise(F.lit("[error]"))


def lenient_url(request: Column) -> Column:
    """Token 1 of a request with at least two tokens, else ``[error]`` (for matched lines)."""
    toks = request_tokens(request)
    return F.when(F.size(toks) >= 2, F.get(toks, 1)).otherwise(F.lit("[error]"))


def agent_product(matched: Column, agent: Column) -> Column:
    """First token of an agent with at least two space-separated tokens, else ``[error]``."""
    toks = F.split(agent, " ", -1)
    return F.when(matched & (F.size(toks) >= 2), F.get(toks, 0)).otherwise(F.lit("[error]"))


def status_class(matched: Column, status: Column) -> Column:
    """``success`` for 2xx, ``failure`` for 5xx, ``other`` for the rest and unmatched lines."""
    return (F.when(matched & status.between(200, 299), F.lit("success"))
            .when(matched & status.between(500, 599), F.lit("failure"))
            .otherwise(F.lit("other")))


def department_of(value: Column) -> Column:
    """Department slug of a raw line requesting ``GET /department/...``: space token 6, then
    slash token 2, as written. NULL when a token is missing or empty."""
    slug = F.get(F.split(F.get(F.split(value, " ", -1), 6), "/", -1), 2)
    return F.when(value.contains("GET /department/"), F.nullif(slug, F.lit("")))
