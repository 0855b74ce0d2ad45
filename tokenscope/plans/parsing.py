"""Parsing jobs over a folder: session logs and captured quota responses.

Each adapter reads only its provider's session-log lines, as :func:`find_log_files`
selects them from the ``file_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.operators import claude, codex, copilot, gemini, logs, probes
from tokenscope.sources.tables import Tables


def _session_lines(t: Tables, provider: str | None = None) -> DataFrame:
    found = logs.find_log_files(t.file_lines)
    return found if provider is None else found.where(F.col("provider_id") == provider)


def find_log_files(spark: SparkSession, folder: str) -> DataFrame:
    return logs.find_log_files(Tables(spark, folder).file_lines, include_archived=True)


def parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_failures(_session_lines(Tables(spark, folder)))


def claude_usage(spark: SparkSession, folder: str) -> DataFrame:
    return claude.claude_usage(_session_lines(Tables(spark, folder), "claude")).drop("raw_data")


def claude_usage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Every counter that Claude logs with a message, without any text."""
    return claude.usage_counters(claude.claude_usage(_session_lines(Tables(spark, folder), "claude")))


def claude_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return claude.claude_sessions(_session_lines(Tables(spark, folder), "claude"))


def codex_usage(spark: SparkSession, folder: str) -> DataFrame:
    return codex.codex_usage(_session_lines(Tables(spark, folder), "codex")).drop("raw_data")


def codex_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return codex.codex_sessions(_session_lines(Tables(spark, folder), "codex"))


def copilot_usage(spark: SparkSession, folder: str) -> DataFrame:
    return copilot.copilot_usage(_session_lines(Tables(spark, folder), "copilot")).drop("raw_data")


def copilot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return copilot.copilot_sessions(_session_lines(Tables(spark, folder), "copilot"))


def gemini_messages(spark: SparkSession, folder: str) -> DataFrame:
    return gemini.gemini_messages(_session_lines(Tables(spark, folder), "gemini"))


def gemini_usage(spark: SparkSession, folder: str) -> DataFrame:
    return gemini.gemini_usage(_session_lines(Tables(spark, folder), "gemini")).drop("raw_data")


def gemini_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return gemini.gemini_sessions(_session_lines(t, "gemini"), t.file_lines)


def resolve_projects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return gemini.resolve_projects(_session_lines(t, "gemini"), t.file_lines)


def claude_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return probes.claude_quotas(Tables(spark, folder).quota_payloads)


def codex_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return probes.codex_quotas(Tables(spark, folder).quota_payloads)


def copilot_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return probes.copilot_quotas(Tables(spark, folder).quota_payloads)


def gemini_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return probes.gemini_quotas(Tables(spark, folder).quota_payloads)
