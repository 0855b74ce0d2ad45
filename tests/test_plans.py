"""Physical plans: no Python UDFs, broadcast price joins, filters pushed into the scan."""

from __future__ import annotations

import pytest

from tokenscope.plans import parsing, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["usage_by_provider", "usage_by_day", "project_usage", "latest_quotas",
                                  "quota_cards", "downsample_quotas", "top_sessions_by_cost"])
def test_reports_have_no_python_evaluation(spark, data_root, name):
    plan = plan_text(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", ["claude_usage", "codex_usage", "copilot_usage", "gemini_usage",
                                  "gemini_sessions", "copilot_quotas"])
def test_parsers_have_no_python_evaluation(spark, data_root, name):
    plan = plan_text(getattr(parsing, name)(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_price_join_is_broadcast(spark, data_root):
    plan = plan_text(reports.usage_by_provider(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_time_range_reaches_the_scan(spark, data_root):
    df = reports.recent_usage_by_hour(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(reports.provider_series(spark, f"{data_root}/sf0.001"))
    assert "raw_data" not in plan.split("ReadSchema")[1].split("\n")[0]
