"""Running counts of fetched responses by requested date and outcome.

Each response is classified where it is read; only its id, requested date
and status travel on. A response id is counted once: the stream drops
re-deliveries with keyed state (RocksDB keeps the id set on disk), then a
streaming aggregation keeps one counter per date and status. A late
response simply increments its date's counter. Every micro-batch publishes
the complete, small counts table as a new report version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.session import ensure_utc
from stratus.sources import responses as R
from stratus.sources import store
from stratus.streaming.runs import drain, table_stream, use_rocksdb_state

REPORT = "response_status"


def status_counts(responses: DataFrame) -> DataFrame:
    """Distinct responses per UTC date of request_dt and status (works on a batch or a stream)."""
    classified = R.decode(responses).select(
        "response_id",
        F.to_date(F.timestamp_seconds("request_dt")).alias("obs_date"),
        "status",
    )
    return (
        classified.dropDuplicates(["response_id"])
        .groupBy("obs_date", "status")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def start_status_stream(spark: SparkSession, data_dir: str, reports_root: str, checkpoint: str, files_per_batch: int = 64) -> None:
    """Count every response file present now; counts resume from the checkpoint."""
    ensure_utc(spark)
    use_rocksdb_state(spark)
    counts = status_counts(table_stream(spark, data_dir, "history_responses", S.HISTORY_RESPONSES, files_per_batch))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: store.publish_report(spark, df, reports_root, REPORT, sort_by=["obs_date", "status"])
    )
    drain(writer, checkpoint)


def current_counts(spark: SparkSession, reports_root: str) -> DataFrame:
    return store.read_report(spark, reports_root, REPORT)
