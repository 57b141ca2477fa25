"""stratus: weather-observation ingest, storage and reporting on Spark.

The package turns location specs and stored weather-API responses into a
deduplicated flat observation history, keeps that history idempotently in a
Parquet store, and rebuilds monthly and per-timestamp temperature reports.
Everything is expressed as DataFrame plans so Catalyst can push filters into
the scans and Spark can spread the work over a cluster.
"""

from stratus.session import ensure_utc, checkpoint_root

__all__ = ["ensure_utc", "checkpoint_root"]
