"""Idempotent merges of new rows into stored tables.

Plain Parquet has no ``MERGE INTO``; each merge is a pure function from the stored
rows and the incoming rows to the next table state. Winners are chosen with
``min_by`` / ``max_by`` over an explicit order, never by an arbitrary
``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenscope.operators.sessions_report import SESSION_COLUMNS

USAGE_KEY = ("provider_id", "session_id", "external_event_id")
USAGE_COLUMNS = ("id", "provider_id", "session_id", "external_event_id", "ts", "model_name", "source",
                 "input_tokens", "output_tokens", "cached_tokens", "reasoning_tokens", "thoughts_tokens",
                 "tool_tokens", "total_tokens", "raw_data", "created_at")
QUOTA_KEY = ("account_id", "provider_id", "quota_name", "source", "ts")
QUOTA_COLUMNS = ("id", "account_id", "provider_id", "quota_name", "source", "ts", "used_percent",
                 "remaining_percent", "window_minutes", "resets_at", "raw_data", "created_at")

_OVERWRITTEN = ("model_name", "project_path", "project_name", "last_seen_at", "metadata")


def upsert_sessions(existing: DataFrame, incoming: DataFrame, order: Column) -> DataFrame:
    """Next sessions table: one row per id of either side.

    For an id with incoming rows, model, project, last-seen time and metadata come
    from its last incoming row by ``order`` (even when null or older); ``created_at``
    stays the stored value, or is the first incoming row's for a new id.
    """
    inc = incoming.withColumn("_o", order).groupBy("id").agg(
        F.max_by(F.struct("provider_id", "external_session_id", *_OVERWRITTEN), F.col("_o")).alias("last"),
        F.min_by(F.col("created_at"), F.col("_o")).alias("first_created"),
    )
    e = existing.select(*SESSION_COLUMNS).alias("e")
    i = inc.alias("i")
    j = e.join(i, F.col("e.id") == F.col("i.id"), "full_outer")
    has_new = F.col("i.id").isNotNull()
    stored = F.col("e.id").isNotNull()

    def newer(c: str) -> Column:
        return F.when(has_new, F.col(f"i.last.{c}")).otherwise(F.col(f"e.{c}"))

    return j.select(
        F.coalesce(F.col("e.id"), F.col("i.id")).alias("id"),
        F.coalesce(F.col("e.provider_id"), F.col("i.last.provider_id")).alias("provider_id"),
        F.coalesce(F.col("e.external_session_id"), F.col("i.last.external_session_id")).alias("external_session_id"),
        newer("model_name").alias("model_name"),
        newer("project_path").alias("project_path"),
        newer("project_name").alias("project_name"),
        F.when(stored, F.col("e.created_at")).otherwise(F.col("i.first_created")).alias("created_at"),
        newer("last_seen_at").alias("last_seen_at"),
        F.coalesce(newer("metadata"), F.lit("{}")).alias("metadata"),
    )


def new_usage(existing: DataFrame, incoming: DataFrame, order: Column,
              key: tuple[str, ...] = USAGE_KEY) -> DataFrame:
    """Incoming usage rows whose key is not stored yet; per key the first by ``order`` wins.

    ``key`` must include ``session_id``.
    """
    firsts = incoming.withColumn("_o", order).groupBy(*key).agg(
        F.min_by(F.struct(*[c for c in USAGE_COLUMNS if c not in key]), F.col("_o")).alias("r"))
    # Only stored rows of the offered sessions can hold an offered key, so the stored
    # side is cut down to them (semi join on the batch's distinct sessions) first.
    touched = incoming.select("session_id").distinct()
    stored_keys = existing.select(*key).join(touched, "session_id", "left_semi")
    fresh = firsts.join(stored_keys, list(key), "left_anti")
    return fresh.select(*[F.col(c) if c in key else F.col(f"r.{c}").alias(c) for c in USAGE_COLUMNS])


def append_usage(existing: DataFrame, incoming: DataFrame, order: Column | None = None) -> DataFrame:
    """Next usage table: stored rows unchanged plus the first offer (by ``offer_seq``) of each unstored key."""
    order = F.col("offer_seq") if order is None else order
    return existing.select(*USAGE_COLUMNS).unionByName(new_usage(existing, incoming, order))


def replace_quotas(existing: DataFrame, incoming: DataFrame, order: Column) -> DataFrame:
    """Next samples table: an incoming row replaces the stored row with its key.

    Among incoming rows with one key the last by ``order`` wins.
    """
    latest = incoming.withColumn("_o", order).groupBy(*QUOTA_KEY).agg(
        F.max_by(F.struct(*[c for c in QUOTA_COLUMNS if c not in QUOTA_KEY]), F.col("_o")).alias("r"))
    fresh = latest.select(*[F.col(c) if c in QUOTA_KEY else F.col(f"r.{c}").alias(c) for c in QUOTA_COLUMNS])
    kept = existing.select(*QUOTA_COLUMNS).join(fresh.select(*QUOTA_KEY), list(QUOTA_KEY), "left_anti")
    return kept.select(*QUOTA_COLUMNS).unionByName(fresh)
