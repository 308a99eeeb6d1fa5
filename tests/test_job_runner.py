"""The command-line runner writes each job's required output format."""

import argparse
import glob
import json
import os
import tempfile

from tallyho.jobs.__main__ import run


def _args(**kw):
    base = dict(master=None, fail_on_reject=False, url=None, table=None, lower=0, upper=0,
                partitions=4, option=[])
    base.update(kw)
    return argparse.Namespace(**base)


def _lines(folder, pattern="part-*"):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_daily_revenue_writes_sorted_csv(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily")
    run("daily_revenue", sf001, out, _args())
    lines = _lines(out, "part-*.csv")
    dates = [ln.split(",")[0] for ln in lines]
    assert len(lines) > 100 and dates == sorted(dates)


def test_top_stocks_writes_tab_separated(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stocks")
    run("top_stocks_by_day", sf001, out, _args())
    lines = _lines(out, "part-*.csv")
    assert lines and all(len(ln.split("\t")) == 3 for ln in lines)


def test_tokenize_reports_blank_lines_from_same_run(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "tokens")
    report = run("tokenize_lines", sf001, out, _args())
    blank = spark.read.parquet(f"{sf001}/text_lines.parquet").where("value = ''").count()
    assert report["blank_lines"] == blank > 0
    with open(os.path.join(out, "metrics.json")) as fh:
        assert json.load(fh)["blank_lines"] == blank
    tokens = spark.read.text(f"{out}/tokens").count()
    assert tokens == spark.read.parquet(f"{sf001}/text_lines.parquet").selectExpr(
        "CASE WHEN value = '' THEN 1 WHEN rtrim(value) = '' THEN 0 "
        "ELSE size(split(rtrim(value), ' ', -1)) END AS n").groupBy().sum("n").first()[0]


def test_parse_job_writes_table_and_quarantine(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "logs")
    run("parse_access_log", sf001, out, _args())
    parsed = spark.read.parquet(f"{out}/parsed")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert parsed.where("not matched").count() == quarantine.count() > 0
