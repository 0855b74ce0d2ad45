"""Report jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. The parameters are the dashboard defaults.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.operators import pricing, projects, quotas, sessions_report, usage
from tokenscope.sources.tables import Tables

UTC = dt.timezone.utc
DASHBOARD_AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)


def _prices(t: Tables) -> DataFrame:
    return pricing.price_table(t.price_list)


# ---------------------------------------------------------------- prices and usage

def price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows of the configured price map."""
    return _prices(Tables(spark, folder))


def price_search(spark: SparkSession, folder: str, search: str = "GPT-6") -> DataFrame:
    """Rate rows whose key contains the search text, ignoring case."""
    return pricing.price_search(_prices(Tables(spark, folder)), search)


def priced_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored usage row with its costs."""
    t = Tables(spark, folder)
    return pricing.priced_usage(t.token_usage, _prices(t))


def _report(spark: SparkSession, folder: str, group_by: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.token_usage(t.token_usage, _prices(t), group_by)


def usage_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: token sums and estimated cost per provider."""
    return _report(spark, folder, "provider")


def usage_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "model")


def usage_by_session(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "session")


def usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "day")


def usage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "hour")


def recent_usage_by_hour(spark: SparkSession, folder: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """The dashboard's default view: hourly usage over the seven days before ``as_of``."""
    t = Tables(spark, folder)
    return usage.recent_usage(t.token_usage, _prices(t), as_of, "7d")


def daily_cost_by_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.daily_cost_by_model(t.token_usage, _prices(t))


def provider_share(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.provider_share(t.token_usage, _prices(t))


def provider_series(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.provider_series(t.token_usage, _prices(t), "day", "tokens")


def provider_series_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily estimated cost with one column per provider."""
    t = Tables(spark, folder)
    return usage.provider_series(t.token_usage, _prices(t), "day", "cost")


def kind_series(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.kind_series(t.token_usage, _prices(t), "day", "tokens")


def kind_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.kind_breakdown(t.token_usage, _prices(t))


def top_models(spark: SparkSession, folder: str) -> DataFrame:
    return usage.top_models(Tables(spark, folder).token_usage, 15)


def top_sessions_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.top_sessions_by_cost(t.token_usage, t.agent_sessions, _prices(t), 20)


def usage_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored usage that a later read of the logs contradicts; loads never overwrite it."""
    t = Tables(spark, folder)
    return usage.usage_corrections(t.token_usage, t.usage_batch, _prices(t))


# ---------------------------------------------------------------- projects and sessions

def usage_with_project(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return projects.usage_with_project(t.token_usage, t.agent_sessions)


def project_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return projects.project_usage(t.token_usage, t.agent_sessions, limit=10, offset=0)


def project_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return projects.project_totals(t.token_usage, t.agent_sessions)


def project_model_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return projects.project_model_cost(t.token_usage, t.agent_sessions, _prices(t))


def approx_project_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return projects.approx_project_sessions(t.token_usage, t.agent_sessions)


def usage_by_range(spark: SparkSession, folder: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Provider, model and project reports for every range of the dashboard."""
    t = Tables(spark, folder)
    return projects.usage_by_range(t.token_usage, t.agent_sessions, _prices(t), as_of)


def list_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions_report.list_sessions(Tables(spark, folder).agent_sessions)


#: Example filters of the session list, by name.
SESSION_FILTERS = {
    "recent": {"start": DASHBOARD_AS_OF - dt.timedelta(days=30), "end": DASHBOARD_AS_OF},
    "provider": {"start": DASHBOARD_AS_OF - dt.timedelta(days=30), "end": DASHBOARD_AS_OF, "provider_id": "claude"},
    "project": {"project_name": "scheduler"},
    "combined": {"provider_id": "copilot", "project_name": "scheduler", "model_name": "gpt-6-mini"},
}


def list_sessions_page(spark: SparkSession, folder: str) -> DataFrame:
    """The session list in pages of five, under several filters."""
    sessions = Tables(spark, folder).agent_sessions
    lists = [sessions_report.session_pages(sessions, **scope).select(F.lit(name).alias("filter_name"), "*")
             for name, scope in SESSION_FILTERS.items()]
    return reduce(DataFrame.unionByName, lists)


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sessions_report.activity_summary(t.agent_sessions, t.token_usage, t.provider_settings)


# ---------------------------------------------------------------- quotas

def _history(t: Tables) -> DataFrame:
    return quotas.combined_quota_history(t.quota_samples, t.quota_hourly)


def combined_quota_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(Tables(spark, folder))


def quota_history(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.quota_history(_history(Tables(spark, folder)), "desc", 1000)


def downsample_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.downsample_quotas(_history(Tables(spark, folder)), 200)


def latest_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.latest_quotas(Tables(spark, folder).quota_samples)


def rollup_families(spark: SparkSession, folder: str) -> DataFrame:
    latest = quotas.latest_quotas(Tables(spark, folder).quota_samples)
    return quotas.rollup_families(latest).drop("provider_id", "id", "source", "raw_data")


def visible_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.visible_quotas(quotas.latest_quotas(Tables(spark, folder).quota_samples))


def quota_cards(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.quota_cards(quotas.visible_quotas(quotas.latest_quotas(Tables(spark, folder).quota_samples)))


def provider_status(spark: SparkSession, folder: str, visible_only: bool = True) -> DataFrame:
    t = Tables(spark, folder)
    samples = t.quota_samples
    latest = quotas.latest_quotas(samples)
    rows = quotas.visible_quotas(latest) if visible_only else latest
    return quotas.provider_status(rows, t.provider_settings, samples)


def quota_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.quota_alerts(quotas.visible_quotas(quotas.latest_quotas(Tables(spark, folder).quota_samples)))


def quota_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Which quotas run out before they reset, from the pace since the last reset."""
    return quotas.quota_forecast(Tables(spark, folder).quota_samples)


def quota_limit_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When and how long each account sat at a quota's limit."""
    return quotas.limit_episodes(Tables(spark, folder).quota_samples)


def quota_series(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.quota_series(_history(Tables(spark, folder)))


def quota_history_chart(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.quota_history_chart(_history(Tables(spark, folder)), 200)
