"""Session listing and the headline activity figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.columns import sha256_hex
from tokenscope.operators.ranking import rank_rows
from tokenscope.operators.usage import filter_scope

SESSION_COLUMNS = ("id", "provider_id", "external_session_id", "model_name", "project_path",
                   "project_name", "created_at", "last_seen_at", "metadata")


def session_id(provider: str, external_session_id) -> F.Column:
    """Stored session id: SHA-256 hex of ``provider:external_session_id``."""
    return sha256_hex(F.lit(provider) if isinstance(provider, str) else provider, external_session_id, sep=":")


def list_sessions(sessions: DataFrame, page: int | None = None, page_size: int = 5,
                  provider_id: str | None = None, project_name: str | None = None,
                  model_name: str | None = None) -> DataFrame:
    """Sessions newest first (no last-seen time last, ties by id), optionally one page of them."""
    s = sessions
    for col, value in (("provider_id", provider_id), ("project_name", project_name), ("model_name", model_name)):
        if value is not None:
            s = s.where(F.col(col) == value)
    order = [F.col("last_seen_at").desc_nulls_last(), F.col("id").asc()]
    if page is not None:
        top = s.orderBy(*order).limit(page * page_size)
        ranked = rank_rows(top, order)
        return ranked.where(F.col("rank") > (page - 1) * page_size).select("rank", *SESSION_COLUMNS).orderBy("rank")
    return rank_rows(s, order).select("rank", *SESSION_COLUMNS)


def session_pages(sessions: DataFrame, page_size: int = 5, page: int | None = None, **scope) -> DataFrame:
    """The sessions that meet all filters, with their page and the size of the whole list.

    ``scope`` takes ``provider_id``, ``project_name``, ``model_name``, and ``start`` and ``end`` for the
    time last seen, as :func:`filter_scope` does. With ``page`` only that page is ranked and returned.
    """
    matching = filter_scope(sessions, "last_seen_at", **scope)
    count = matching.select(F.count("*")).scalar()
    return list_sessions(matching, page, page_size).select(
        F.ceil(F.col("rank") / page_size).cast("int").alias("page"), "rank", count.alias("session_count"),
        F.ceil(count / page_size).cast("long").alias("page_count"), *SESSION_COLUMNS)


def activity_summary(sessions: DataFrame, usage: DataFrame, providers: DataFrame) -> DataFrame:
    """Session count, distinct models, enabled providers and the start of the least recently seen session.

    Each figure is a global aggregate read as a scalar subquery, so the result is
    one row without any join.
    """
    n_sessions = sessions.select(F.count("*")).scalar()
    n_models = usage.select(F.count_distinct("model_name")).scalar()
    enabled = providers.select(
        F.when(F.count_if("enabled") > 0, F.count_if("enabled")).otherwise(F.count("*"))).scalar()
    seen = sessions.where(F.col("last_seen_at").isNotNull())
    active_from = seen.select(F.min_by("created_at", F.struct("last_seen_at", "id"))).scalar()
    spark = sessions.sparkSession
    return spark.range(1).select(
        n_sessions.cast("long").alias("session_count"),
        n_models.cast("long").alias("model_count"),
        enabled.cast("long").alias("enabled_providers"),
        active_from.alias("active_from"),
    )
