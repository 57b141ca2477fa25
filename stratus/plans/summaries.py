"""Small summaries of each observation date that can be merged over any range of dates.

A summary holds sketches of the date's temperatures (quantiles) and places
(distinct coordinates). Merged sketches are as accurate as one built over all
the rows, so figures over a month read a few kilobytes per date and not the
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranks of quantiles are off by less than one percent.
QUANTILE_SIZE = 400
#: Distinct counts are off by one percent, as a standard deviation.
DISTINCT_BITS = 14
DATE = "obs_date"


def summarise_dates(history: DataFrame) -> DataFrame:
    """One row per observation date; dates without temperatures have no ``temps``."""
    place = F.xxhash64("latitude", "longitude")
    return history.where("dt_weather is not null").groupBy(F.to_date("dt_weather").alias(DATE)).agg(
        F.count("temp").alias("readings"),
        F.kll_sketch_agg_double("temp", QUANTILE_SIZE).alias("temps"),
        F.hll_sketch_agg(place, DISTINCT_BITS).alias("places"),
    )


def store_summaries(history: DataFrame, path: str) -> None:
    """Write the summaries of the dates in ``history`` in place of their old ones; other dates stay as they are.

    ``history`` must hold all rows of its dates, such as those that a load rewrote.
    """
    writer = summarise_dates(history).repartition(DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DATE).parquet(path)


def trailing_figures(summaries: DataFrame, days: int) -> DataFrame:
    """Readings, median, 90th percentile and number of places over the ``days`` dates up to each summarised date."""
    ends = F.explode(F.sequence(F.col(DATE), F.date_add(DATE, days - 1))).alias("end_date")
    merged = summaries.select(ends, "readings", "temps", "places").join(summaries.select(F.col(DATE).alias("end_date")), "end_date", "left_semi")
    merged = merged.groupBy("end_date").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("temps").alias("temps"), F.hll_union_agg("places").alias("places")
    )

    def quantile(rank: float) -> Column:
        return F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("temps", F.lit(rank)))

    return merged.select(
        "end_date", "readings", quantile(0.5).alias("median_temp"), quantile(0.9).alias("p90_temp"),
        F.hll_sketch_estimate("places").cast("double").alias("places"),
    )
