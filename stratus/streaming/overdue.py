"""Requests that stay without a usable answer, reported while responses arrive.

Requests and usable responses are two streams, joined on place and requested
time. A request waits in the join's state until the watermark passes the
moment it is overdue; if nothing answered it by then, it is written once to
the report. The watermark follows the slower of both streams, and what it has
passed leaves the state.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.sources import responses as R
from stratus.streaming.runs import drain

REQUESTS = "place_id long, latitude double, longitude double, request_dt long, asked_at timestamp"
ANSWERS = "lat double, lon double, answered_dt long, fetched_at timestamp"
#: A response fetched earlier than this before the requested time is no answer to it.
EARLIEST = "1 day"


def answers(responses: DataFrame, units: str = "metric") -> DataFrame:
    """Keys and times of the responses; unusable ones have no ``answered_dt`` and answer nothing."""
    decoded = R.decode(responses.where(F.col("units") == units))
    usable = F.col("status") == S.STATUS_OK
    return decoded.select("lat", "lon", F.when(usable, F.col("request_dt")).alias("answered_dt"), F.col("fetched_at").cast("timestamp"))


def report_overdue(spark: SparkSession, requests_path: str, answers_path: str, report_path: str, checkpoint: str, days: int = 5) -> None:
    """Process the requests and answers that arrived since the last call and add overdue requests to the report.

    Both folders hold Parquet files in the columns of ``REQUESTS`` and
    ``ANSWERS``. Call it again with the same checkpoint to go on; file sink
    and checkpoint together report every request once.
    """
    asked = spark.readStream.schema(REQUESTS).parquet(requests_path).withWatermark("asked_at", "0 seconds")
    answered = spark.readStream.schema(ANSWERS).parquet(answers_path).withWatermark("fetched_at", "0 seconds")
    in_time = F.expr(f"fetched_at >= asked_at - interval {EARLIEST} and fetched_at < asked_at + interval {days} days")
    same = (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lon")) & (F.col("request_dt") == F.col("answered_dt"))
    overdue = asked.join(answered, same & in_time, "left_outer").where("fetched_at is null")
    report = overdue.select(
        "place_id", "latitude", "longitude", "request_dt", F.expr(f"cast(asked_at + interval {days} days as timestamp_ntz)").alias("overdue_at")
    )
    drain(report.writeStream.format("parquet").option("path", report_path), checkpoint)


def replay_overdue(spark: SparkSession, requests: DataFrame, stored: DataFrame, root: str, bounds: list[str], days: int = 5) -> DataFrame:
    """The report over stored requests and answers, handed to the stream in the periods between ``bounds``.

    Everything before the first and after the last bound belongs to the first
    and last period. Closing rows in both streams then let all requests become
    overdue.
    """
    folders = {name: os.path.join(root, name) for name in ("requests", "answers", "report", "checkpoint")}

    def arrive(frame: DataFrame, time: str, folder: str, start: str | None, end: str | None) -> None:
        after = F.lit(True) if start is None else F.col(time) >= start
        frame.where(after & (F.lit(True) if end is None else F.col(time) < end)).write.mode("append").parquet(folders[folder])

    for start, end in zip([None, *bounds], [*bounds, None]):
        arrive(requests, "asked_at", "requests", start, end)
        arrive(stored, "fetched_at", "answers", start, end)
        report_overdue(spark, *folders.values(), days)
    last = requests.agg(F.max("asked_at")).first()[0]
    # A batch works with the watermark of the batch before it, so closing takes two. Closing rows answer
    # nothing but need keys: rows without are dropped before they could move the watermark.
    for closing in (1, 2) if last is not None else ():
        at = last + _dt.timedelta(days=closing * 2 * days)
        spark.createDataFrame([(None, 0.0, 0.0, -1, at)], REQUESTS).write.mode("append").parquet(folders["requests"])
        spark.createDataFrame([(0.0, 0.0, 0, at)], ANSWERS).write.mode("append").parquet(folders["answers"])
        report_overdue(spark, *folders.values(), days)
    # Closing rows name no place.
    return spark.read.parquet(folders["report"]).where("place_id is not null")
