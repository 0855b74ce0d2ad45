"""How log scans went: one run per account and provider, as ``source_health`` reads them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenscope.operators.manifest import session_log_listing
from tokenscope.operators.ranking import rank_rows

RUN_COLUMNS = ("run_id", "account_id", "provider_id", "operation", "ts", "ok", "parse_failures", "error")
FIGURES = ("files_read", "sessions", "usage_rows", "parse_failures")


def account_of(path: Column) -> Column:
    """``acct-<n>`` for a file below a folder ``u<n>``, by the first such folder; null without one."""
    number = F.regexp_extract(path, r"(?:^|/)u([0-9]+)(?:/|$)", 1)
    return F.when(number != "", F.concat(F.lit("acct-"), number))


def scan_runs(listing: DataFrame, reread: DataFrame, files: DataFrame | None, usage_files: DataFrame | None, ts: dt.datetime,
              errors: dict[str, str] | None = None) -> DataFrame:
    """One run per account and provider with listed session logs; a scan with nothing to read is a good one.

    ``reread`` are the files that the scan was to read, ``files`` what it found in them (``is_session``, ``parse_failures``),
    and ``usage_files`` has a row with the ``source_file`` of each usage row. ``errors`` holds the providers that failed.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    figures = lambda frame, **found: frame.select("provider_id", "source_file", *[found.get(c, zero).alias(c) for c in FIGURES])
    parts = figures(session_log_listing(listing)).unionByName(figures(reread, files_read=one))
    if files is not None:
        parts = parts.unionByName(figures(files, sessions=F.col("is_session").cast("long"), parse_failures=F.col("parse_failures"))).unionByName(figures(usage_files, usage_rows=one))
    sums = parts.withColumn("account_id", account_of(F.col("source_file"))).where("account_id is not null") \
        .groupBy("account_id", "provider_id").agg(*[F.sum(c).cast("long").alias(c) for c in FIGURES])
    error = F.lit(None).cast("string")
    for provider, text in (errors or {}).items():
        error = F.when(F.col("provider_id") == provider, F.lit(text)).otherwise(error)
    return sums.select("account_id", "provider_id", F.lit(ts).alias("ts"), error.isNull().alias("ok"), *FIGURES, error.alias("error"))


def run_rows(runs: DataFrame, first_id: int) -> DataFrame:
    """Scan runs shaped like the run log, with ids from ``first_id`` on."""
    ranked = rank_rows(runs, [F.col("account_id"), F.col("provider_id")])
    rows = ranked.withColumns({"run_id": F.col("rank") + F.lit(first_id - 1).cast("long"), "operation": F.lit("sync"),
                               "parse_failures": F.when(F.col("ok"), F.col("parse_failures"))})
    return rows.select(*RUN_COLUMNS)
