"""Quota retention: hourly roll-up of old samples, archive merge and expiry.

Roll-up and expiry split one input by the same cutoff, so every sample is either
kept or counted in exactly one archive row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ("id", "account_id", "provider_id", "quota_name", "ts", "used_percent",
                   "remaining_percent", "window_minutes", "point_count")


def cutoff(as_of: dt.datetime, days: int = 30) -> dt.datetime:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of - dt.timedelta(days=days)


def _older(samples: DataFrame, as_of: dt.datetime, days: int) -> Column:
    return F.col("ts") < F.lit(cutoff(as_of, days))


def archive_quotas(samples: DataFrame, as_of: dt.datetime, days: int = 30,
                   series: tuple[str, ...] = ("account_id", "provider_id", "quota_name")) -> DataFrame:
    """Samples strictly older than the cutoff as hourly rows with mean percents and a count.

    The source plays no part; ``point_count`` counts samples with null percents too.
    """
    old = samples.where(_older(samples, as_of, days))
    hour = F.floor(F.unix_seconds("ts") / 3600).cast("long")
    g = old.withColumn("_h", hour).groupBy(*series, "_h").agg(
        F.avg("used_percent").alias("used_percent"),
        F.avg("remaining_percent").alias("remaining_percent"),
        F.max("window_minutes").alias("window_minutes"),
        F.count("*").cast("long").alias("point_count"),
    )
    return g.select(
        F.concat_ws(":", *series, F.col("_h").cast("string")).alias("id"), *series,
        F.timestamp_seconds(F.col("_h") * 3600).alias("ts"),
        "used_percent", "remaining_percent", "window_minutes", "point_count",
    )


def expire_quotas(samples: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Samples at or after the cutoff: exactly those the roll-up leaves out."""
    return samples.where(~_older(samples, as_of, days))


def merge_archive(archive: DataFrame, rolled: DataFrame, merge_remaining: bool = False) -> DataFrame:
    """Next archive: new ids added, stored ids merged by count-weighted used percent.

    On a shared id the counts add and ``used_percent`` becomes the weighted mean
    (null when either side is null). ``remaining_percent`` and the window keep the
    stored values unless ``merge_remaining`` also weights the remainder.
    """
    a = archive.select(*ARCHIVE_COLUMNS).alias("a")
    r = rolled.select(*ARCHIVE_COLUMNS).alias("r")
    j = a.join(r, F.col("a.id") == F.col("r.id"), "full_outer")
    both = F.col("a.id").isNotNull() & F.col("r.id").isNotNull()
    n_a, n_r = F.col("a.point_count"), F.col("r.point_count")

    def weighted(c: str) -> Column:
        return (F.col(f"a.{c}") * n_a + F.col(f"r.{c}") * n_r) / (n_a + n_r)

    def pick(c: str) -> Column:
        return F.when(F.col("a.id").isNotNull(), F.col(f"a.{c}")).otherwise(F.col(f"r.{c}"))

    return j.select(
        *[pick(c).alias(c) for c in ("id", "account_id", "provider_id", "quota_name", "ts")],
        F.when(both, weighted("used_percent")).otherwise(pick("used_percent")).alias("used_percent"),
        (F.when(both, weighted("remaining_percent")).otherwise(pick("remaining_percent"))
         if merge_remaining else pick("remaining_percent")).alias("remaining_percent"),
        pick("window_minutes").alias("window_minutes"),
        F.when(both, n_a + n_r).otherwise(pick("point_count")).cast("long").alias("point_count"),
    )
