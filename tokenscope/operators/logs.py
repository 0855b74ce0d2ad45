"""Session-log discovery and line parsing shared by the provider adapters.

The raw input is a table of numbered lines, ``(provider_id, source_file, line_no,
line)``, one row per line of every file under the users' assistant homes. Each line
is parsed once into a Variant; adapters read typed fields from it by path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.columns import iso_time, not_blank, parse_json

UTC = dt.timezone.utc
# Load clock used for records without a timestamp, unless a job passes its own.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)

# Session-log path rules per provider, matched case-sensitively below the
# provider's home folder.
SESSION_LOG_PATTERNS = {
    "claude": r"/\.claude/projects/(?:[^/]+/)*[^/]*\.jsonl$",
    "codex": r"/\.codex/sessions/(?:[^/]+/)*[^/]*\.jsonl$",
    "codex_archived": r"/\.codex/archived_sessions/[^/]*\.jsonl$",
    "copilot": r"/\.copilot/session-state/(?:[^/]+/)*events\.jsonl$",
    "gemini": r"/\.gemini/tmp/(?:[^/]+/)*chats/(?:[^/]+/)?[^/]*\.jsonl?$",
}


def is_session_log(provider: Column, path: Column, include_archived: bool = True) -> Column:
    """True when ``path`` is a session log of ``provider``."""
    codex = path.rlike(SESSION_LOG_PATTERNS["codex"])
    if include_archived:
        codex = codex | path.rlike(SESSION_LOG_PATTERNS["codex_archived"])
    return (
        ((provider == "claude") & path.rlike(SESSION_LOG_PATTERNS["claude"]))
        | ((provider == "codex") & codex)
        | ((provider == "copilot") & path.rlike(SESSION_LOG_PATTERNS["copilot"]))
        | ((provider == "gemini") & path.rlike(SESSION_LOG_PATTERNS["gemini"]))
    )


def find_log_files(lines: DataFrame, include_archived: bool = True) -> DataFrame:
    """The lines that belong to each provider's session logs, unchanged."""
    return lines.where(is_session_log(F.col("provider_id"), F.col("source_file"), include_archived))


def is_json_document(path: Column) -> Column:
    """A Gemini ``.json`` chat: the whole file is one JSON document."""
    return path.endswith(".json")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their Variant ``v`` and flags.

    ``blank``: only white space; ``failed``: not blank and not JSON; ``is_obj``: a
    JSON object (checked on the text, which is cheaper than inspecting the Variant).
    """
    v = parse_json(F.col("line"))
    return lines.withColumn("v", v).withColumns({
        "blank": ~not_blank(F.col("line")),
        "failed": not_blank(F.col("line")) & F.col("v").isNull(),
        "is_obj": F.col("v").isNotNull() & F.col("line").rlike(r"^\s*\{"),
    })


def parse_failures(session_lines: DataFrame) -> DataFrame:
    """Malformed records per session-log file.

    In a ``.jsonl`` file each non-blank line that is not JSON counts (JSON that is
    not an object does not). A Gemini ``.json`` document counts once when it is not
    JSON or not an object.
    """
    doc = is_json_document(F.col("source_file"))
    lines = parsed_lines(session_lines.where(~doc)).groupBy("provider_id", "source_file").agg(
        F.count_if("failed").alias("parse_failures"))
    docs = parsed_lines(json_documents(session_lines)).select(
        "provider_id", "source_file", F.when(F.col("is_obj"), 0).otherwise(1).alias("parse_failures"))
    return lines.unionByName(docs).select(
        "provider_id", "source_file", F.col("parse_failures").cast("long").alias("parse_failures"))


def record_ts(text: Column, as_of: dt.datetime) -> Column:
    """Timestamp of a record: missing text is the load clock, unparseable text is null."""
    return F.when(text.isNull(), F.lit(as_of)).otherwise(iso_time(text))


def json_documents(session_lines: DataFrame) -> DataFrame:
    """Whole ``.json`` documents: such a file is one line."""
    return session_lines.where(is_json_document(F.col("source_file"))).select("provider_id", "source_file", "line")
