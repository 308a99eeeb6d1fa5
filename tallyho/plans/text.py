"""Text corpus jobs: tokenising, blank-line metrics, stop-word removal and word counts.

Tokens are split at U+0020 only, with Java ``String.split`` rules (see
``tallyho.functions.text.space_tokens``). Every job explodes lines into tokens inside one
task per input split; counts aggregate with map-side partial aggregation, so frequent
words (``the``, ``a``) never concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyho.functions.text import STOP_WORDS, normal_form, space_tokens
from tallyho.operators.ranking import top_k


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, pos (0-based), token."""
    return lines.select("line_id", F.posexplode(space_tokens(F.col("value")))) \
        .select("line_id", F.col("pos").cast("int").alias("pos"), F.col("col").alias("token"))


def tokenize_lines(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Tokens plus an observation that reports ``blank_lines`` (zero-length values) once an
    action has run over the returned DataFrame; one pass serves both."""
    obs = Observation("tokenize_lines")
    observed = lines.observe(obs, F.count_if(F.col("value") == "").alias("blank_lines"))
    return tokens(observed), obs


def blank_line_count(lines: DataFrame) -> DataFrame:
    """One row: the number of zero-length lines (lines of spaces or tabs are not blank)."""
    return lines.agg(F.count_if(F.col("value") == "").alias("blank_lines"))


def remove_stop_words(lines: DataFrame, stop_words: Sequence[str] | DataFrame = STOP_WORDS
                      ) -> DataFrame:
    """Tokens whose normal form is not a stop word, emitted unchanged with their position.

    A fixed word list is tested in-expression (a hash-set lookup inside generated code).
    A stop-word DataFrame (column ``word``) is anti-joined instead; Spark broadcasts it
    when its measured size is below the broadcast threshold.
    """
    toks = tokens(lines)
    if isinstance(stop_words, DataFrame):
        words = stop_words.select(F.col("word").alias("_stop")).distinct()
        return (toks.join(words, normal_form(F.col("token")) == F.col("_stop"), "left_anti"))
    return toks.where(~normal_form(F.col("token")).isin(list(stop_words)))


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct non-empty token, compared exactly."""
    return (tokens(lines).where(F.col("token") != "")
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def top_content_words(lines: DataFrame, k: int = 20,
                      stop_words: Sequence[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent normalised words after stop-word removal."""
    words = (remove_stop_words(lines, stop_words)
             .select(normal_form(F.col("token")).alias("word"))
             .where(F.col("word") != "")
             .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    return top_k(words, [], [F.desc("occurrences"), F.asc("word")], k)


def document_words(lines: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``doc_name, word, occurrences`` of the normalised words of each file, without stop words."""
    words = lines.select("doc_name", F.explode(space_tokens(F.col("value"))).alias("token")) \
        .select("doc_name", normal_form(F.col("token")).alias("word"))
    return words.where((F.col("word") != "") & ~F.col("word").isin(list(stop_words))) \
        .groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("occurrences"))


def document_keywords(lines: DataFrame, k: int = 10, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Per file the ``k`` words that it uses most for how few files have them: occurrences times
    the logarithm of all files per file with the word."""
    words = document_words(lines, stop_words)
    files = lines.agg(F.count_distinct("doc_name")).scalar()
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = words.join(spread, "word") \
        .withColumn("score", F.round(F.col("occurrences") * F.log(files / F.col("files")), 6))
    return top_k(scored, ["doc_name"], [F.desc("score"), F.asc("word")], k) \
        .select("doc_name", "rank", "word", "occurrences", "score")


def document_token_stats(lines: DataFrame) -> DataFrame:
    """Per text file: lines, blank lines, tokens (empty ones included) and longest line in
    code points."""
    return (lines.groupBy("doc_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("value") == "").alias("blank_lines"),
                 F.sum(F.size(space_tokens(F.col("value")))).cast("bigint").alias("tokens"),
                 F.max(F.char_length(F.col("value"))).cast("int").alias("longest_line")))


# --------------------------------------------------------------------------- reference SQL

_TOKENS_CTE = r"""
WITH l AS (
  SELECT line_id, value, rtrim(value, ' ') AS r FROM text_lines
), t AS (
  SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, tok AS token
  FROM (
    SELECT line_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos
    FROM (SELECT line_id,
                 CASE WHEN value = '' THEN [''] WHEN r = '' THEN []::VARCHAR[]
                      ELSE string_split(r, ' ') END AS toks
          FROM l)
  )
)
"""

_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
_NORMAL = "regexp_replace(lower(token), '[^a-z]', '', 'g')"

TOKENIZE_LINES_SQL = _TOKENS_CTE + "SELECT line_id, pos, token FROM t"

BLANK_LINE_COUNT_SQL = "SELECT count(*) FILTER (WHERE value = '') AS blank_lines FROM text_lines"

REMOVE_STOP_WORDS_SQL = _TOKENS_CTE + f"""
SELECT line_id, pos, token FROM t WHERE {_NORMAL} NOT IN ({_STOP_LIST})
"""

TOKEN_COUNTS_SQL = _TOKENS_CTE + """
SELECT token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY token
"""

TOP_CONTENT_WORDS_SQL = _TOKENS_CTE + f"""
SELECT word, occurrences, rank FROM (
  SELECT word, occurrences,
         CAST(row_number() OVER (ORDER BY occurrences DESC, word ASC) AS INTEGER) AS rank
  FROM (SELECT {_NORMAL} AS word, count(*) AS occurrences FROM t
        WHERE {_NORMAL} NOT IN ({_STOP_LIST}) AND {_NORMAL} <> ''
        GROUP BY 1)
) WHERE rank <= 20
"""

DOCUMENT_KEYWORDS_SQL = _TOKENS_CTE + f"""
, w AS (
  SELECT doc_name, {_NORMAL} AS word, count(*) AS occurrences
  FROM t JOIN text_lines USING (line_id)
  WHERE {_NORMAL} NOT IN ({_STOP_LIST}) AND {_NORMAL} <> '' GROUP BY 1, 2
), s AS (
  SELECT doc_name, word, occurrences,
         round(occurrences * ln((SELECT count(DISTINCT doc_name) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM w
)
SELECT doc_name, CAST(row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, occurrences, score
FROM s QUALIFY rank <= 10
"""

DOCUMENT_TOKEN_STATS_SQL = """
SELECT doc_name, count(*) AS lines, count(*) FILTER (WHERE value = '') AS blank_lines,
       CAST(sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS BIGINT) AS tokens,
       CAST(max(length(value)) AS INTEGER) AS longest_line
FROM text_lines GROUP BY doc_name
"""
