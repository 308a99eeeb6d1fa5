"""Social-post jobs over the ``posts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans import posts
from tallyho.sources.tables import read_table


def _posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "posts")


def trending_hashtags(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.trending_hashtags(_posts(spark, source_dir))


def post_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.post_length_stats(_posts(spark, source_dir))


def hashtag_counts_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.hashtag_counts_per_hour(_posts(spark, source_dir))


def post_volume_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.post_volume_per_minute(_posts(spark, source_dir))


def posts_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.posts_by_language(_posts(spark, source_dir))


def approx_distinct_authors_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.approx_distinct_authors_per_hour(_posts(spark, source_dir))


def late_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.late_posts(_posts(spark, source_dir))


def hashtag_cooccurrence_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.hashtag_cooccurrence_daily(_posts(spark, source_dir))


def top_hashtags_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.top_hashtags_daily(_posts(spark, source_dir))


def author_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    return posts.author_influence(_posts(spark, source_dir))
