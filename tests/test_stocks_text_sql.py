"""Stock and text jobs agree with their reference SQL run in DuckDB."""

import pytest

from tallyho.jobs import stocks as stock_jobs
from tallyho.jobs import text as text_jobs
from tallyho.plans import stocks as stock_plans
from tallyho.plans import text as text_plans

from tests.sqlcheck import assert_same, duck_connection

CASES = [
    (stock_jobs.load_stock_quotes, stock_plans.LOAD_STOCK_QUOTES_SQL),
    (stock_jobs.top_stocks_by_day, stock_plans.TOP_STOCKS_BY_DAY_SQL),
    (stock_jobs.top_stocks_by_month, stock_plans.TOP_STOCKS_BY_MONTH_SQL),
    (stock_jobs.stock_monthly_volume, stock_plans.STOCK_MONTHLY_VOLUME_SQL),
    (stock_jobs.restated_stock_days, stock_plans.RESTATED_STOCK_DAYS_SQL),
    (text_jobs.tokenize_lines, text_plans.TOKENIZE_LINES_SQL),
    (text_jobs.blank_line_count, text_plans.BLANK_LINE_COUNT_SQL),
    (text_jobs.remove_stop_words, text_plans.REMOVE_STOP_WORDS_SQL),
    (text_jobs.token_counts, text_plans.TOKEN_COUNTS_SQL),
    (text_jobs.top_content_words, text_plans.TOP_CONTENT_WORDS_SQL),
    (text_jobs.document_token_stats, text_plans.DOCUMENT_TOKEN_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert assert_same(job(spark, source), duck_connection(source), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_match_sql_and_partition_the_feed(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    con = duck_connection(source)
    rejects = stock_jobs.stock_line_rejects(spark, source)
    assert_same(rejects, con, stock_plans.STOCK_LINE_REJECTS_SQL)
    quotes = stock_jobs.load_stock_quotes(spark, source)
    total = con.execute("select count(*) from stock_lines").fetchall()[0][0]
    assert rejects.count() + quotes.count() == total
    assert rejects.where("reason is null").count() == 0
