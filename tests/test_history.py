"""The price history is the same whatever order its files come in, and whatever stops it."""

import itertools
import random

import pytest

from tallyho.jobs.stocks import stock_price_history
from tallyho.plans import stocks
from tallyho.sources import history as module

from tests.streamkit import scratch

FILES = ["2009.csv", "2010.csv", "2011.csv"]


def _feed(spark):
    rnd = random.Random(3)
    # made-up quote lines; days come again in later files, some of them broken
    lines = [(i, FILES[i // 100], f"T{rnd.randrange(4)},2010-0{rnd.randrange(1, 4)}-1{rnd.randrange(5)},1,2,3,4,"
              + rnd.choice(["N/A", str(i)])) for i in range(300)]
    best = {}
    for i, _, value in lines:
        ticker, day, *_, volume = value.split(",")
        if volume != "N/A":
            best[ticker, day] = (i, int(volume))
    return spark.createDataFrame(lines, "line_id long, source_file string, value string"), best


def _rows(history):
    return {(r.ticker, str(r.trade_date)): (r.line_id, r.volume) for r in history.current().collect()}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0), (1, 1, 2, 0)])
def test_order_and_repeats_change_nothing(spark, order):
    lines, best = _feed(spark)
    path = scratch()
    merged = [stocks.merge_quote_file(stocks.price_history(spark, path), lines, FILES[i]) for i in order]
    assert merged == [i not in order[:k] for k, i in enumerate(order)]
    history = stocks.price_history(spark, path)
    assert history.current().count() == len(best) and _rows(history) == best


def test_a_merge_that_stops_half_way_runs_again(spark, monkeypatch):
    lines, best = _feed(spark)
    history, real = stocks.price_history(spark, scratch()), module.write_batch
    assert history.current() is None
    for name, fails in itertools.product(FILES, (True, False)):
        monkeypatch.setattr(module, "write_batch", (lambda *a: 1 / 0) if fails else real)
        if fails:
            before = history.current()
            with pytest.raises(ZeroDivisionError):
                stocks.merge_quote_file(history, lines, name)
            assert before is None or before.count() == history.current().count()
        else:
            assert stocks.merge_quote_file(history, lines, name)
    assert _rows(history) == best


def test_a_merge_stores_only_what_its_file_brings(spark):
    lines, _ = _feed(spark)
    path = scratch()
    for name in FILES:
        stocks.merge_quote_file(stocks.price_history(spark, path), lines, name)
    new = {(name, *value.split(",")[:2]) for _, name, value in lines.collect() if not value.endswith("N/A")}
    assert len(new) > 30 and spark.read.parquet(path).count() == len(new)


def test_the_whole_feed_whatever_its_files_are_called(spark):
    lines, best = _feed(spark)
    names = {"2009.csv": "", "2010.csv": "2010", "2011.csv": "a b/\u00e9=1.csv"}
    root = scratch()
    lines.replace(names, subset="source_file").write.parquet(f"{root}/stock_lines.parquet")
    rows = stock_price_history(spark, root).collect()
    assert len(rows) == len(best)
    assert {(r.ticker, str(r.trade_date)): (r.line_id, r.volume) for r in rows} == best
