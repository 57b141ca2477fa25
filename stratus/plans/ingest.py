"""The ingest: location specs and stored responses for a date window in,
one deduplicated flat observation row per place and time out.

One lazy plan: parse and resolve the specs, pair them with the window's
dates, match the stored responses, decode them, pick each request's latest
good response, keep one row per (latitude, longitude, dt) and flatten
``current`` into columns. Requests that give no row go to a quarantine with
their reason, so accepted plus rejected requests always equal the grid.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions import time as T
from stratus.operators.nested import flatten_struct
from stratus.operators.ranking import asc, desc, top_per_group
from stratus.plans import locations, requests

log = logging.getLogger(__name__)

KEY = ["latitude", "longitude", "dt"]

REJECT_COLUMNS = ["location_id", "spec", "request_dt", "status", "response_id"]


@dataclass
class IngestResult:
    """The batch of flat observations and the quarantine of what failed."""

    batch: DataFrame
    rejects: DataFrame

    def sorted_batch(self) -> DataFrame:
        """The batch ordered by latitude, longitude and dt, as it is loaded."""
        return self.batch.orderBy(*KEY)


def flat_rows(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Drop ``rain`` and ``weather``, flatten ``snow`` and add the timestamp columns."""
    rows = rows.drop("rain", "weather")
    rows = flatten_struct(rows, ["snow"])
    return rows.select(
        *S.LOCATION_COLUMNS,
        *[c for c, _ in S.CURRENT_MEMBERS],
        "snow_1h",
        T.epoch_to_timestamp("dt").alias("dt_weather"),
        T.epoch_to_timestamp("sunrise").alias("dt_sunrise"),
        T.epoch_to_timestamp("sunset").alias("dt_sunset"),
        *(extra or []),
    )


def observation_rows(cells: DataFrame, extra_order: list | None = None) -> DataFrame:
    """Rows of the ok requests, one per (latitude, longitude, dt).

    Rows sharing a key keep the latest response, then the lowest place_id.
    """
    ok = cells.where(F.col("status") == S.STATUS_OK)
    order = [*(extra_order or []), desc("fetched_at"), desc("response_id"), asc("place_id")]
    carry = [c for c in ok.columns if c not in KEY and c not in ("status",)]
    return top_per_group(ok, KEY, order, carry)


def ingest(
    specs: DataFrame, gazetteer: DataFrame, responses: DataFrame, as_of: str, days: int, requests_path: str | None = None
) -> IngestResult:
    """Plan the ingest of a window ending at ``as_of`` and covering ``days`` + 1 dates.

    With ``requests_path`` the decided requests are written there first, so
    that batch and quarantine read them and every response is decoded once.
    """
    if days < 0:
        raise ValueError(f"days must be >= 0, got {days}")
    resolved = locations.geocode_lookup(specs, gazetteer)
    names = ["city_name", "state_name", "country_code"]
    grid = requests.request_grid(resolved, as_of, days, carry=names)
    cells = requests.decided_cells(grid, responses, as_of, days, carry=names)
    if requests_path is not None:
        cells.drop("rain", "weather").write.mode("overwrite").parquet(requests_path)
        cells = specs.sparkSession.read.parquet(requests_path)
    batch = flat_rows(observation_rows(cells))
    spec_text = specs.select("location_id", "spec")
    failed = cells.where(F.col("status") != S.STATUS_OK).join(spec_text, "location_id").select(*REJECT_COLUMNS)
    unresolved = locations.unresolved_locations(specs, gazetteer).select(
        "location_id",
        "spec",
        F.lit(None).cast("bigint").alias("request_dt"),
        F.lit(S.STATUS_UNRESOLVED).alias("status"),
        F.lit(None).cast("bigint").alias("response_id"),
    )
    return IngestResult(batch=batch, rejects=unresolved.unionByName(failed))


def write_ingest(result: IngestResult, batch_path: str, rejects_path: str) -> int:
    """Write the batch partitioned by observation date and its quarantine beside it.

    The row count is observed during the write itself and logged.
    """
    from pyspark.sql import Observation

    seen = Observation("ingest")
    batch = result.batch.withColumn("obs_date", F.to_date("dt_weather")).observe(seen, F.count(F.lit(1)).alias("rows"))
    batch.hint("rebalance", "obs_date").sortWithinPartitions(*KEY).write.mode("overwrite").partitionBy("obs_date").parquet(batch_path)
    result.rejects.write.mode("overwrite").parquet(rejects_path)
    rows = int(seen.get["rows"])
    log.info("ingest produced %d rows into %s", rows, batch_path)
    return rows
