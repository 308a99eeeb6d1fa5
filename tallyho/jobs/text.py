"""Text-corpus jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans import text
from tallyho.sources.tables import read_table


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "text_lines")


def tokenize_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.tokens(_lines(spark, source_dir))


def blank_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.blank_line_count(_lines(spark, source_dir))


def remove_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.remove_stop_words(_lines(spark, source_dir))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.token_counts(_lines(spark, source_dir))


def top_content_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.top_content_words(_lines(spark, source_dir))


def document_token_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.document_token_stats(_lines(spark, source_dir))


def document_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.document_keywords(_lines(spark, source_dir))
