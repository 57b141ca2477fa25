"""The observation store: a Parquet table partitioned by observation date.

Loads are idempotent. An upsert stages the batch, rewrites only the
observation dates the batch touches, and commits them with a dynamic
partition overwrite:

1. the batch is written to ``_staging/<id>/batch`` (this also cuts its
   lineage, so a lost executor never recomputes the ingest);
2. the stored rows of the touched dates that the batch does not replace are
   unioned with the batch and written to ``_staging/<id>/merged``;
3. a ``_READY`` marker is written, then the merged rows overwrite exactly
   their partitions of the store;
4. ``_COMMITTED`` is written and the staging folder is removed.

A load that stops after step 3 is finished by ``replay_pending`` before the
next load: it overwrites the same partitions with the same staged rows
again. The store assumes a single writer; it is atomic per partition but not
across partitions, which a transactional table format would add.

A compaction writes all rows to a new folder inside the store and then
switches a small pointer file, so readers see either all old or all new files.

With a change log, a load also stages the rows it removes and adds. They are
logged under the name of the load as part of its commit, so a load that stops
and is finished later is logged once.

Reports are published as versions that stay as they are. A small file lists
them; replacing it switches readers to a new version, so they never see a
half-written report.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from stratus.functions.time import obs_date_of_epoch
from stratus.operators import keys as K
from stratus.operators.ranking import Order, top_per_group
from stratus.sources import fs

log = logging.getLogger(__name__)

PARTITION = "obs_date"
KEY = ["latitude", "longitude", "dt"]
STAGING = "_staging"
COMPACTED = "_compacted"
CHANGES = "_changes"
#: Names the folder or the versions that readers are to use.
CURRENT = "_CURRENT"
# Folder value Spark writes for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _files_folder(spark: SparkSession, path: str) -> str:
    """Where the data files of a store lie: in ``path`` itself or in the folder of its last compaction."""
    folder = fs.read_text(spark, os.path.join(path, CURRENT)) if fs.is_dir(spark, path) else None
    return path if folder is None else os.path.join(path, COMPACTED, folder.strip())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table exists at ``path``.

    A missing folder or one without data files means absent; any other
    failure of the check raises, so a broken check is never taken as an
    empty store.
    """
    try:
        spark.read.parquet(_files_folder(spark, path)).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def scan(spark: SparkSession, path: str, absent: StructType | None = None) -> DataFrame:
    """Every stored row with the merged schema of all files; the storage-only
    partition column is not returned.

    With the schema ``absent``, a store that nothing was loaded into yet is an empty table.
    """
    if absent is not None and not table_exists(spark, path):
        return spark.createDataFrame([], absent)
    df = spark.read.option("mergeSchema", "true").parquet(_files_folder(spark, path))
    return df.drop(PARTITION) if PARTITION in df.columns else df


def with_partition(batch: DataFrame) -> DataFrame:
    return batch.withColumn(PARTITION, obs_date_of_epoch("dt"))


def balanced(df: DataFrame, column: str = PARTITION) -> DataFrame:
    """Shuffle rows by ``column`` into evenly sized partitions before a partitioned write.

    Adaptive execution merges small partitions, so a small load writes one
    file per date instead of one per task and date, and splits a date that
    holds far more rows than the others into several files.
    """
    return df.hint("rebalance", column)


def write_new(batch: DataFrame, path: str) -> None:
    """Create a store from ``batch``, partitioned by observation date."""
    balanced(with_partition(batch)).sortWithinPartitions(PARTITION, *KEY).write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def create_or_append(spark: SparkSession, batch: DataFrame, path: str) -> str:
    """Create the store from the batch when absent, else append every batch row.

    An interrupted load is finished first, so that it cannot undo this one.
    A batch with new columns widens the schema: readers merge the schemas of
    all files. Returns 'created' or 'appended'.
    """
    replay_pending(spark, path)
    outcome = "appended" if table_exists(spark, path) else "created"
    balanced(with_partition(batch)).write.mode("append").partitionBy(PARTITION).parquet(_files_folder(spark, path))
    return outcome


def _version(seconds: float | None = None) -> str:
    """A new name that sorts by time: milliseconds since the epoch, now by default, and a random part."""
    return f"{int((time.time() if seconds is None else seconds) * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _new_stage(path: str) -> str:
    return os.path.join(path, STAGING, _version())


def _commit(spark: SparkSession, stage: str, path: str) -> None:
    merged = spark.read.option("mergeSchema", "true").parquet(os.path.join(stage, "merged"))
    replaced = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION)
    replaced.parquet(_files_folder(spark, path))
    staged_changes = os.path.join(stage, "changes")
    if fs.exists(spark, staged_changes):
        logged = os.path.join(path, CHANGES, f"load={os.path.basename(stage)}")
        spark.read.parquet(staged_changes).write.mode("overwrite").parquet(logged)
    fs.write_text(spark, os.path.join(stage, "_COMMITTED"), "committed\n")


def replay_pending(spark: SparkSession, path: str) -> int:
    """Finish loads that staged their merged rows but stopped before committing.

    Returns the number of loads finished.
    """
    root = os.path.join(path, STAGING)
    done = 0
    for name in fs.list_dirs(spark, root):
        stage = os.path.join(root, name)
        if fs.exists(spark, os.path.join(stage, "_READY")) and not fs.exists(spark, os.path.join(stage, "_COMMITTED")):
            log.warning("replaying interrupted load %s", stage)
            _commit(spark, stage, path)
            done += 1
    return done


def _stored_dates(spark: SparkSession, path: str, dates: Sequence, batch: DataFrame) -> DataFrame:
    """Stored rows of the given observation dates, reading only their folders.

    Only the touched partitions are listed and their footers merged, so the
    cost of a load follows the size of the batch, not of the whole history.
    With no touched date stored yet, the result is empty with the batch's
    columns.
    """
    root = _files_folder(spark, path)
    folders = [os.path.join(root, f"{PARTITION}={NULL_PARTITION if d is None else d}") for d in dates]
    present = [f for f in folders if fs.is_dir(spark, f)]
    if not present:
        return batch.where(F.lit(False))
    stored = spark.read.option("basePath", root).option("mergeSchema", "true").parquet(*present)
    return stored.withColumn(PARTITION, F.col(PARTITION).cast("date"))


def _replace_dates(spark: SparkSession, rows: DataFrame, stage: str, path: str) -> None:
    """Stage ``rows``, put them in place of everything stored for their dates, and remove the stage."""
    merged = balanced(rows).sortWithinPartitions(PARTITION, *KEY)
    merged.write.mode("errorifexists").partitionBy(PARTITION).parquet(os.path.join(stage, "merged"))
    fs.write_text(spark, os.path.join(stage, "_READY"), "ready\n")
    _commit(spark, stage, path)
    fs.remove_own(spark, stage)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    match: str = "key",
    keys: Sequence[str] = KEY,
    order: Sequence[Order] | None = None,
    log_changes: bool = False,
) -> dict:
    """Replace stored rows matching the batch and add every batch row.

    ``match='key'`` removes stored rows whose key equals a batch row's key as
    a whole. ``match='per_column'`` removes rows whose value of each key
    column occurs anywhere among the batch's values of that column, which
    can also remove rows the batch does not replace.

    With ``order`` (only for ``match='key'``) a key of the batch keeps one
    row: the first under ``order`` among its stored and its batch rows, so a
    stale row that arrives late never overwrites a newer stored one, and
    loading the same batch twice changes nothing.

    With ``log_changes`` the rows removed and added are kept for ``changes``.

    Creates the store when absent, by the same staged commit; an empty batch
    changes nothing and creates nothing. Returns the outcome and the dates
    rewritten.
    """
    if match not in ("key", "per_column"):
        raise ValueError(f"unknown match rule {match!r}")
    if order is not None and match != "key":
        raise ValueError("an order applies only to whole-key matching")
    replay_pending(spark, path)
    status = "upserted" if table_exists(spark, path) else "created"
    stage = _new_stage(path)
    staged_path = os.path.join(stage, "batch")
    partitioned = with_partition(batch)
    balanced(partitioned).write.mode("errorifexists").partitionBy(PARTITION).parquet(staged_path)
    staged = spark.read.schema(partitioned.schema).parquet(staged_path)
    dates = [r[0] for r in staged.select(PARTITION).distinct().collect()]
    if not dates:
        log.info("empty batch: store %s unchanged", path)
        fs.remove_own(spark, stage)
        return {"status": "unchanged", "dates": []}
    existing = _stored_dates(spark, path, dates, staged)
    batch_rows = staged
    batch_keys = batch_rows.select(*keys).distinct()
    if match == "key":
        survivors = existing.join(batch_keys, list(keys), "left_anti")
    else:
        survivors = K.keep_after_per_column_delete(existing, batch_rows, keys)
    if order is not None:
        contenders = K.union_by_name([existing.join(batch_keys, list(keys), "left_semi"), batch_rows])
        carry = [c for c in contenders.columns if c not in keys]
        batch_rows = top_per_group(contenders, list(keys), order, carry)
    merged = K.union_by_name([survivors.select(*existing.columns), batch_rows])
    if log_changes:
        if match == "key":
            replaced = existing.join(batch_keys, list(keys), "left_semi")
        else:
            replaced = K.delete_matching_per_column(existing, batch_rows, keys)
        K.row_changes(replaced, batch_rows).drop(PARTITION).write.parquet(os.path.join(stage, "changes"))
    _replace_dates(spark, merged, stage, path)
    log.info("upserted batch into %s, rewrote %d dates", path, len(dates))
    return {"status": status, "dates": sorted(str(d) for d in dates)}


def changes(spark: SparkSession, path: str) -> DataFrame:
    """The rows that each logged load removed and added, led by ``load`` and ``change``.

    Names of loads sort by time, so applying the changes in their order to the
    store before the first of them gives the store after the last.
    """
    logged = spark.read.option("mergeSchema", "true").parquet(os.path.join(path, CHANGES))
    return logged.select("load", "change", *[name for name in logged.columns if name not in ("load", "change")])


def remove_repeats(spark: SparkSession, path: str, keys: Sequence[str] = KEY) -> None:
    """Leave one stored row per key, by the same staged commit as a load."""
    replay_pending(spark, path)
    _replace_dates(spark, with_partition(K.any_per_key(scan(spark, path), keys)), _new_stage(path), path)


def compact(spark: SparkSession, path: str) -> None:
    """Rewrite the store's files as few larger ones per observation date; its rows stay as they are.

    A rewrite that stops early leaves the store as it was. The files it
    replaces stay for readers that have already planned to read them, and can
    be deleted once those are done. A store that does not exist is left alone.
    """
    replay_pending(spark, path)
    if not table_exists(spark, path):
        return
    folder = _version()
    write_new(scan(spark, path), os.path.join(path, COMPACTED, folder))
    fs.write_text(spark, os.path.join(path, CURRENT), folder + "\n")


def _report_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of the published versions of a report, the latest last."""
    listed = fs.read_text(spark, os.path.join(root, name, CURRENT))
    return [os.path.join(root, name, f"version={version}") for version in (listed or "").split()]


def publish_report(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    name: str,
    sort_by: Sequence[str] = (),
    published_at: _dt.datetime | None = None,
) -> int:
    """Write a new version of report ``name`` and make the latest one current.

    ``published_at`` is in UTC, by default the present. Earlier versions
    stay. Returns the number of rows in the written files.
    """
    version = _version(published_at and published_at.replace(tzinfo=_dt.timezone.utc).timestamp())
    target = os.path.join(root, name, f"version={version}")
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(target)
    listed = [folder.rpartition("=")[2] for folder in _report_versions(spark, root, name)]
    fs.write_text(spark, os.path.join(root, name, CURRENT), "\n".join(sorted([*listed, version])) + "\n")
    return spark.read.parquet(target).count()


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of report ``name``."""
    versions = _report_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"report {name} has never been published under {root}")
    return spark.read.parquet(versions[-1])


def report_history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of every published version of report ``name``, led by ``published_at``."""
    versions = _report_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"report {name} has never been published under {root}")
    rows = spark.read.option("basePath", os.path.join(root, name)).option("mergeSchema", "true").parquet(*versions)
    published = F.timestamp_millis(F.split_part("version", F.lit("-"), F.lit(1)).cast("long")).cast("timestamp_ntz")
    return rows.select(published.alias("published_at"), *[column for column in rows.columns if column != "version"])
