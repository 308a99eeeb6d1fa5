"""Run a caller's SQL statement on every micro-batch, exposed as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyho.plans.weblogs import AGENT_COUNTS_STATEMENT, request_table
from tallyho.streaming.sinks import write_batch


def sql_per_batch(stream: DataFrame, statement: str, view: str, out_path: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """For each micro-batch: register it as temporary view ``view``, run ``statement``
    in the batch's session and write the result under ``<out_path>/batch_id=<id>``.
    Results are per batch, not cumulative."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        write_batch(batch.sparkSession.sql(statement), out_path, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def request_sql_per_batch(lines: DataFrame, statement: str, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Parse raw log lines and run ``statement`` over each batch as table ``requests``
    (``url, status, agent``)."""
    requests = request_table(lines).select("url", "status", "agent")
    return sql_per_batch(requests, statement, "requests", out_path, checkpoint, trigger)


def agent_counts_per_batch(lines: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Requests per full user-agent string in each micro-batch."""
    return request_sql_per_batch(lines, AGENT_COUNTS_STATEMENT, out_path, checkpoint, trigger)
