"""Social-post analytics over the ``posts`` table (or a stream with the same schema).

Hashtags are the tokens of ``text`` split at single spaces that start with ``#``, kept
as written. Post length counts UTF-16 code units, NULL text counting 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.dates import seconds_between, utc_date, utc_floor
from tallyho.functions.text import hashtags, utf16_length
from tallyho.operators.influence import link_influence
from tallyho.operators.ranking import top_k
from tallyho.operators.running import running_aggregates
from tallyho.operators.sliding import pane_of, seconds, sliding_top_k

POST_COLUMNS = ("post_id", "created_at", "received_at", "author_id", "author_handle", "lang",
                "text")


def hashtag_rows(posts: DataFrame, ts_col: str) -> DataFrame:
    """One row per hashtag occurrence: ``<ts_col>, hashtag``."""
    return posts.select(ts_col, F.explode(hashtags(F.col("text"))).alias("hashtag"))


def trending_hashtags(posts: DataFrame, width: str = "60 seconds", slide: str = "1 second",
                      k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags per sliding window of arrival (``received_at``)."""
    return sliding_top_k(hashtag_rows(posts, "received_at"), "received_at", "hashtag",
                         width, slide, k)


def interval_lengths(posts: DataFrame, interval: str = "1 second") -> DataFrame:
    """Per tumbling interval of ``received_at``: posts, summed and largest length."""
    width = seconds(interval)
    return (posts.select(pane_of(F.col("received_at"), width).alias("interval"),
                         utf16_length(F.col("text")).alias("len"))
            .groupBy("interval")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("len").alias("chars"),
                 F.max("len").alias("longest")))


def running_lengths(per_interval: DataFrame, interval: str, before: Mapping[str, int] | None = None) -> DataFrame:
    """Running values over the totals of :func:`interval_lengths`, in time order, with the
    ``interval`` number. ``before`` holds the running values that they go on from."""
    width, before = seconds(interval), before or {}
    run = running_aggregates(per_interval.withColumn("peak", F.col("chars")), "interval", sums=["posts", "chars"],
                             maxes=["longest", "peak"], block_size=max(1, 3600 // width), prefix="r_")
    posts = (F.col("r_posts") + before.get("total_posts", 0)).cast("bigint")
    chars = (F.col("r_chars") + before.get("total_chars", 0)).cast("bigint")
    most = lambda c, name: F.greatest(F.col(c).cast("bigint"), F.lit(before.get(name)).cast("bigint"))
    return run.select(
        "interval", F.timestamp_micros(F.col("interval") * F.lit(width * 1_000_000)).alias("interval_start"),
        posts.alias("total_posts"), chars.alias("total_chars"), (chars / posts).cast("bigint").alias("avg_length"),
        most("r_longest", "longest_post").alias("longest_post"),
        most("r_peak", "peak_interval_chars").alias("peak_interval_chars"))


def post_length_stats(posts: DataFrame, interval: str = "1 second") -> DataFrame:
    """Running post count, characters, integer average, longest post and the largest
    single-interval character total, per interval in time order."""
    return running_lengths(interval_lengths(posts, interval), interval).drop("interval")


def author_influence(posts: DataFrame) -> DataFrame:
    """Influence of each author handle, from who mentions whom. A mention is a token (split as for
    hashtags) that equals a handle."""
    words = posts.select(F.col("author_handle").alias("source"), F.explode(F.array_distinct(F.split("text", " ", -1))).alias("target"))
    handles = posts.select(F.col("author_handle").alias("node"))
    return link_influence(handles, words).select(
        F.col("node").alias("handle"), F.col("linked_by").alias("mentioned_by"), "influence")


def hashtag_counts_per_hour(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences per UTC hour of ``created_at``."""
    return (hashtag_rows(posts, "created_at")
            .groupBy(utc_floor(F.col("created_at"), 3600).alias("hour_start"), "hashtag")
            .agg(F.count(F.lit(1)).alias("hits")))


def post_volume_per_minute(posts: DataFrame) -> DataFrame:
    """Posts and UTF-16 characters per UTC minute of ``created_at``."""
    return (posts.groupBy(utc_floor(F.col("created_at"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum(utf16_length(F.col("text"))).cast("bigint").alias("chars")))


def posts_by_language(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per declared language (NULL is its own group)."""
    return (posts.groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("author_id").alias("authors")))


def approx_distinct_authors_per_hour(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC hour of ``created_at``
    (1% relative standard deviation, so a 5% bound holds at five deviations)."""
    return (posts.groupBy(utc_floor(F.col("created_at"), 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("authors")))


def late_posts(posts: DataFrame, threshold_s: int = 60) -> DataFrame:
    """Posts received more than ``threshold_s`` seconds after creation."""
    delay = seconds_between(F.col("received_at"), F.col("created_at"))
    return (posts.select("post_id", "created_at", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > threshold_s))


def top_hashtags_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per UTC day of ``created_at``."""
    counts = (hashtag_rows(posts, "created_at")
              .groupBy(utc_date(F.col("created_at")).alias("day"), "hashtag")
              .agg(F.count(F.lit(1)).alias("hits")))
    return top_k(counts, ["day"], [F.desc("hits"), F.asc("hashtag")], k)


def hashtag_cooccurrence_daily(posts: DataFrame) -> DataFrame:
    """Posts per UTC day of ``created_at`` and pair of different hashtags that they hold both.

    Pairs are made within one post, the smaller hashtag first, and counted before the shuffle.
    """
    tagged = posts.select(utc_date(F.col("created_at")).alias("day"),
                          F.array_sort(F.array_distinct(hashtags(F.col("text")))).alias("tags"))
    pairs = F.flatten(F.transform("tags", lambda a, i: F.transform(
        F.slice("tags", i + 2, F.size("tags")),
        lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b")))))
    return (tagged.where(F.size("tags") > 1).select("day", F.explode(pairs).alias("pair"))
            .groupBy("day", "pair.hashtag_a", "pair.hashtag_b")
            .agg(F.count(F.lit(1)).alias("posts")))


# --------------------------------------------------------------------------- reference SQL

_LEN16 = ("(coalesce(length(text), 0) + "
          "coalesce(length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')), 0))")
_TAGS = """
WITH tags AS (
  SELECT created_at, received_at, tok AS hashtag
  FROM (SELECT created_at, received_at, unnest(string_split(text, ' ')) AS tok FROM posts)
  WHERE starts_with(tok, '#')
)
"""

TRENDING_HASHTAGS_SQL = _TAGS + """
, c AS (
  SELECT w, hashtag, count(*) AS hits
  FROM (SELECT unnest(generate_series(epoch_us(received_at) // 1000000 - 59,
                                      epoch_us(received_at) // 1000000)) AS w, hashtag
        FROM tags)
  GROUP BY 1, 2
)
SELECT make_timestamp(w * 1000000) AS window_start,
       make_timestamp((w + 60) * 1000000) AS window_end, hashtag, hits, rank
FROM (SELECT w, hashtag, hits,
             CAST(row_number() OVER (PARTITION BY w ORDER BY hits DESC, hashtag ASC) AS INTEGER)
               AS rank
      FROM c)
WHERE rank <= 10
"""

POST_LENGTH_STATS_SQL = f"""
WITH i AS (
  SELECT epoch_us(received_at) // 1000000 AS sec, count(*) AS posts,
         sum({_LEN16}) AS chars, max({_LEN16}) AS longest
  FROM posts GROUP BY 1
)
SELECT make_timestamp(sec * 1000000) AS interval_start,
       CAST(sum(posts) OVER w AS BIGINT) AS total_posts,
       CAST(sum(chars) OVER w AS BIGINT) AS total_chars,
       CAST((sum(chars) OVER w) // (sum(posts) OVER w) AS BIGINT) AS avg_length,
       CAST(max(longest) OVER w AS BIGINT) AS longest_post,
       CAST(max(chars) OVER w AS BIGINT) AS peak_interval_chars
FROM i WINDOW w AS (ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HASHTAG_COUNTS_PER_HOUR_SQL = _TAGS + """
SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS hour_start,
       hashtag, count(*) AS hits
FROM tags GROUP BY 1, 2
"""

POST_VOLUME_PER_MINUTE_SQL = f"""
SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS minute,
       count(*) AS posts, CAST(sum({_LEN16}) AS BIGINT) AS chars
FROM posts GROUP BY 1
"""

POSTS_BY_LANGUAGE_SQL = """
SELECT lang, count(*) AS posts, count(DISTINCT author_id) AS authors FROM posts GROUP BY 1
"""

LATE_POSTS_SQL = """
SELECT post_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 AS delay_seconds
FROM posts
WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 > 60
"""

HASHTAG_COOCCURRENCE_DAILY_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS post, created_at, text FROM posts),
tags AS (
  SELECT DISTINCT post, CAST(timezone('UTC', created_at) AS DATE) AS day, tok AS hashtag
  FROM (SELECT post, created_at, unnest(string_split(text, ' ')) AS tok FROM numbered)
  WHERE starts_with(tok, '#')
)
SELECT a.day, a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.post = b.post AND a.hashtag < b.hashtag
GROUP BY 1, 2, 3
"""

TOP_HASHTAGS_DAILY_SQL = _TAGS + """
SELECT day, hashtag, hits, rank FROM (
  SELECT day, hashtag, hits,
         CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, hashtag ASC) AS INTEGER)
           AS rank
  FROM (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, hashtag, count(*) AS hits
        FROM tags GROUP BY 1, 2)
) WHERE rank <= 10
"""
