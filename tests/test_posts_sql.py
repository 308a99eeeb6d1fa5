"""Post jobs agree with their reference SQL run in DuckDB."""

import pytest
from pyspark.sql import functions as F

from tallyho.jobs import posts as jobs
from tallyho.plans import posts as plans

from tests.sqlcheck import assert_same, duck_connection

CASES = [
    (jobs.trending_hashtags, plans.TRENDING_HASHTAGS_SQL),
    (jobs.post_length_stats, plans.POST_LENGTH_STATS_SQL),
    (jobs.hashtag_counts_per_hour, plans.HASHTAG_COUNTS_PER_HOUR_SQL),
    (jobs.post_volume_per_minute, plans.POST_VOLUME_PER_MINUTE_SQL),
    (jobs.posts_by_language, plans.POSTS_BY_LANGUAGE_SQL),
    (jobs.late_posts, plans.LATE_POSTS_SQL),
    (jobs.hashtag_cooccurrence_daily, plans.HASHTAG_COOCCURRENCE_DAILY_SQL),
    (jobs.top_hashtags_daily, plans.TOP_HASHTAGS_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert assert_same(job(spark, source), duck_connection(source), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_authors_within_five_percent(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    posts = spark.read.parquet(f"{source}/posts.parquet")
    exact = (posts.groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
             .agg(F.count_distinct("author_id").alias("exact")))
    approx = jobs.approx_distinct_authors_per_hour(spark, source)
    rows = exact.join(approx, "hour_start", "full").collect()
    assert rows
    for r in rows:
        assert abs(r.authors - r.exact) <= 0.05 * r.exact
