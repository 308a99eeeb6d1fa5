"""Command-line runner: ``python -m tallyho.jobs NAME SOURCE_DIR OUTPUT_DIR [options]``.

SOURCE_DIR holds the input tables as ``<table>.parquet``; OUTPUT_DIR receives the job's
outputs and must not exist yet (nothing is overwritten). Most jobs write one parquet table; jobs with a required format write it:

- ``daily_revenue``: comma-delimited text sorted by order date;
- ``stock_price_history``: OUTPUT_DIR is a history that the source's new files are merged into;
- ``top_stocks_by_day`` / ``top_stocks_by_month``: tab-separated ``period, ticker, volume``;
- ``tokenize_lines``: tokens as text, one per line, plus ``blank_lines`` in ``metrics.json``
  measured in the same pass;
- ``parse_access_log``: the typed table in ``parsed/`` and unmatched lines in
  ``quarantine/``;
- ``load_stock_quotes``: quotes in ``quotes/`` and rejected lines with a reason in
  ``quarantine/``;
- ``error_rate_alarm``: all windows in ``windows/`` and alarm rows in ``alerts/``;
- ``sales_fact_table``: ``table=sales`` and, with a reason, ``table=quarantine``;
- ``product_keyed_export``: SequenceFiles in ``sequence/``;
- ``retail_delimited_load``: reads delimited lines from SOURCE_DIR (a folder of text
  files) and writes good rows to ``rows/`` and rejects to ``rejects/``
  (``--fail-on-reject`` to fail instead of report);
- ``customer_parallel_extract``: reads a JDBC table (``--url``, ``--table``, bounds,
  ``--partitions``, ``--option key=value`` for driver and credentials).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import functions as F

from tallyho.jobs import exports, posts, retail, stocks, streams, text, weblogs
from tallyho.plans import retail as retail_plans
from tallyho.plans import stocks as stock_plans
from tallyho.plans import text as text_plans
from tallyho.plans import weblogs as weblog_plans
from tallyho.session import build_session
from tallyho.sources.tables import read_table
from tallyho.streaming.sinks import write_file

JOBS = {}
for _module in (retail, stocks, text, weblogs, posts, streams):
    for _name in dir(_module):
        _fn = getattr(_module, _name)
        if callable(_fn) and getattr(_fn, "__module__", "") == _module.__name__ \
                and not _name.startswith("_") and _name not in ("table_stream",):
            JOBS[_name] = _fn
JOBS["product_keyed_export"] = exports.product_keyed_export


# jobs whose OUTPUT_DIR holds named sub-outputs (and a metrics.json report)
_FOLDER_OUTPUTS = {"tokenize_lines", "parse_access_log", "load_stock_quotes",
                   "error_rate_alarm", "product_keyed_export", "retail_delimited_load"}


def _write_default(df, out):
    df.write.parquet(out)


def run(name: str, source: str, out: str, args: argparse.Namespace) -> dict:
    spark = build_session(f"tallyho-{name}", master=args.master)
    report: dict = {"job": name}
    if name == "daily_revenue":
        df = JOBS[name](spark, source)
        df.write.option("sep", ",").csv(out)
    elif name in ("top_stocks_by_day", "top_stocks_by_month"):
        df = JOBS[name](spark, source)
        df.select(F.col("period").cast("string"), "ticker", F.col("volume").cast("string")) \
            .write.option("sep", "\t").csv(out)
    elif name == "tokenize_lines":
        toks, obs = text_plans.tokenize_lines(read_table(spark, source, "text_lines"))
        toks.select("token").write.text(f"{out}/tokens")
        report["blank_lines"] = obs.get["blank_lines"]
    elif name == "parse_access_log":
        logs = read_table(spark, source, "access_log")
        weblog_plans.parsed_log(logs).write.parquet(f"{out}/parsed")
        weblog_plans.unmatched_log_lines(logs).write.parquet(f"{out}/quarantine")
    elif name == "load_stock_quotes":
        stock_plans.load_stock_quotes(read_table(spark, source, "stock_lines")) \
            .write.parquet(f"{out}/quotes")
        stock_plans.stock_line_rejects(read_table(spark, source, "stock_lines")) \
            .write.parquet(f"{out}/quarantine")
    elif name == "error_rate_alarm":
        windows = JOBS[name](spark, source)
        windows.write.parquet(f"{out}/windows")
        spark.read.parquet(f"{out}/windows").where(F.col("verdict") == "alarm") \
            .write.parquet(f"{out}/alerts")
    elif name == "sales_fact_table":
        tables = ("shop_orders", "order_items", "products", "categories", "departments")
        retail_plans.write_sales(retail_plans.placed_order_items(*(read_table(spark, source, t) for t in tables)), out)
    elif name == "stock_price_history":
        # the output is kept and grows: files merged before are passed over
        stocks.merge_feed(stock_plans.price_history(spark, out), read_table(spark, source, "stock_lines"))
    elif name == "product_keyed_export":
        exports.product_keyed_export(spark, source, f"{out}/sequence")
    elif name == "retail_delimited_load":
        good, rejected = exports.order_items_delimited_load(
            spark, source, f"{out}/rejects", "fail" if args.fail_on_reject else "report")
        good.write.parquet(f"{out}/rows")
        report["rejected_lines"] = rejected
    elif name == "customer_parallel_extract":
        options = dict(kv.split("=", 1) for kv in args.option)
        exports.customer_extract(spark, args.url, args.table, args.lower, args.upper,
                                 args.partitions, options) \
            .write.parquet(out)
    elif name in JOBS:
        _write_default(JOBS[name](spark, source), out)
    else:
        raise SystemExit(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    if name in _FOLDER_OUTPUTS:
        # jobs writing named sub-outputs also leave their report beside them
        write_file(spark, f"{out}/metrics.json", json.dumps(report))
    return report


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tallyho.jobs")
    ap.add_argument("name")
    ap.add_argument("source", nargs="?", default="")
    ap.add_argument("output")
    ap.add_argument("--master", default=None)
    ap.add_argument("--fail-on-reject", action="store_true")
    ap.add_argument("--url")
    ap.add_argument("--table")
    ap.add_argument("--lower", type=int)
    ap.add_argument("--upper", type=int)
    ap.add_argument("--partitions", type=int, default=8)
    ap.add_argument("--option", action="append", default=[])
    args = ap.parse_args(argv)
    if args.name == "customer_parallel_extract" and (args.lower is None or args.upper is None or args.lower >= args.upper):
        ap.error("--lower and --upper must give the range of customer ids that the tasks divide")
    print(json.dumps(run(args.name, args.source, args.output, args)))


if __name__ == "__main__":
    main(sys.argv[1:])
