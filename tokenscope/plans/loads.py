"""Loads and maintenance jobs that write the next state of the stored tables.

Writes go to new locations only; a stored table is never overwritten while it is
read. Usage is append-only: a load writes only its new rows as a new segment, and
the next usage table is the stored data plus the segments. The write order makes a
retried load safe: usage first, then sessions, then the file marks, so a crash
before the marks are written only causes the files to be read again, and the id
anti-join then adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope import PROVIDERS
from tokenscope.functions.columns import not_blank
from tokenscope.operators import backfill, gemini, health, ingest, logs, manifest, merge, pricing, probes, projects, retention, scans
from tokenscope.operators.logs import DEFAULT_AS_OF
from tokenscope.operators.merge import QUOTA_COLUMNS, USAGE_COLUMNS
from tokenscope.operators.sessions_report import SESSION_COLUMNS
from tokenscope.session import checkpointed, new_work_path
from tokenscope.sources.ledger import Ledger, path_exists, version_of
from tokenscope.sources.partitioned import DAY, lines_of, overwrite_partitions, values_of
from tokenscope.sources.tables import Tables, table_path

UTC = dt.timezone.utc
RETENTION_AS_OF = dt.datetime(2027, 1, 1, 0, 30, tzinfo=UTC)


def _now() -> dt.datetime:
    return dt.datetime.now(UTC)


def enabled_providers(settings: DataFrame) -> list[str]:
    """Known providers that are enabled; the settings table is a handful of rows."""
    rows = settings.where(F.col("enabled") & F.col("provider_id").isin(*PROVIDERS)).select("provider_id").collect()
    return sorted(r["provider_id"] for r in rows)


@dataclass
class LoadResult:
    """Where a load wrote its output, and what it read."""

    usage_paths: list[str]
    sessions_path: str
    marks_path: str
    failures_path: str
    runs_path: str
    providers_ok: list[str] = field(default_factory=list)
    providers_failed: dict[str, str] = field(default_factory=dict)

    def usage(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*self.usage_paths).select(*USAGE_COLUMNS)


def load_logs(spark: SparkSession, folder: str, out_dir: str, full: bool = False,
              as_of: dt.datetime = DEFAULT_AS_OF, load_time: dt.datetime | None = None,
              usage_paths: list[str] | None = None, sessions_path: str | None = None,
              marks_path: str | None = None) -> LoadResult:
    """Scan session logs into the stored usage and sessions without double counting.

    Reads the listing, marks, lines and settings of ``folder`` (stored usage,
    sessions and marks may be given as other paths, for example a previous load's
    output). Only new or changed files of enabled providers are read, unless
    ``full``. Each provider is parsed and written on its own, so one failing
    provider does not stop the others; its files keep their old marks.
    """
    t = Tables(spark, folder)
    load_time = load_time or _now()
    usage_paths = usage_paths or [table_path(folder, "token_usage")]
    stored_usage = spark.read.parquet(*usage_paths).select(*USAGE_COLUMNS)
    stored_sessions = spark.read.parquet(sessions_path or table_path(folder, "agent_sessions"))
    listing = t.log_files
    marks_path = marks_path or table_path(folder, "file_marks")
    # A full scan leaves marks for all it reads, so it needs none.
    marks = manifest.no_marks(listing) if full else spark.read.parquet(marks_path)
    providers = enabled_providers(t.provider_settings)
    reread = manifest.changed_files(listing, marks, full).where(F.col("provider_id").isin(*providers))
    session_lines = logs.find_log_files(lines_of(t.file_lines, reread))
    # Beside the logs themselves, a Gemini chat needs the project lists of its home.
    list_lines = lines_of(t.file_lines, gemini.project_lists(reread))

    result = LoadResult([*usage_paths], f"{out_dir}/agent_sessions", f"{out_dir}/file_marks",
                        f"{out_dir}/files", f"{out_dir}/sync_runs")

    def load(group: tuple[str, ...], tag: str) -> tuple[str, str]:
        """Parse and write one group of providers: per-file rows first, then new usage."""
        parsed = ingest.parse_logs(session_lines, list_lines, group, as_of, persist=True)
        try:
            files_path, segment = f"{result.failures_path}/{tag}", f"{out_dir}/token_usage_{tag}"
            parsed.files.write.parquet(files_path)
            # What the logs offer is written first: it gives both the new rows and the scan's figures.
            ingest.attach_sessions(parsed.usage, parsed.sessions, load_time).write.parquet(f"{out_dir}/offered/{tag}")
            ingest.new_usage_rows(stored_usage, spark.read.parquet(f"{out_dir}/offered/{tag}")).write.parquet(segment)
            return files_path, segment
        finally:
            parsed.release()

    files_paths = []
    try:
        # Normally all enabled providers are loaded in one pass.
        files_path, segment = load(tuple(providers), "all")
        files_paths.append(files_path)
        result.usage_paths.append(segment)
        result.providers_ok.extend(providers)
    except Exception:
        # A failure is isolated by loading each provider on its own; the others go on.
        for p in providers:
            try:
                files_path, segment = load((p,), p)
                files_paths.append(files_path)
                result.usage_paths.append(segment)
                result.providers_ok.append(p)
            except Exception as exc:
                result.providers_failed[p] = f"{type(exc).__name__}: {exc}"
    files = spark.read.parquet(*files_paths) if files_paths else None
    # Sessions next: stored sessions upserted with this load's parsed sessions.
    if files is not None:
        incoming = ingest.incoming_sessions(files.where(F.col("is_session")).select(*ingest.PARSED_SESSIONS))
        merge.upsert_sessions(stored_sessions, incoming, F.col("source_file")).write.parquet(result.sessions_path)
    else:
        stored_sessions.select(*SESSION_COLUMNS).write.parquet(result.sessions_path)
    # Marks last: files of providers that failed keep their stored marks.
    ok_reread = reread.where(F.col("provider_id").isin(*result.providers_ok)) if result.providers_ok else reread.limit(0)
    listed_ok = listing.where(~F.col("provider_id").isin(*result.providers_failed)) if result.providers_failed else listing
    times = files.select("source_file", "last_event_ts") if files is not None else None
    next_marks = manifest.next_manifest(listed_ok, marks, logs.find_log_files(t.file_lines), ok_reread, times)
    if result.providers_failed and path_exists(spark, marks_path):
        kept = spark.read.parquet(marks_path).where(F.col("provider_id").isin(*result.providers_failed)).select(*manifest.MARK_COLUMNS)
        next_marks = next_marks.unionByName(kept)
    next_marks.write.parquet(result.marks_path)
    offered = spark.read.parquet(*[p.replace(result.failures_path, f"{out_dir}/offered") for p in files_paths]) if files_paths else None
    scanned = listing.where(F.col("provider_id").isin(*providers))
    runs = scans.scan_runs(scanned, reread, files, offered, load_time, result.providers_failed)
    # Ids follow the time, so they stay above those of earlier loads without reading the run log.
    scans.run_rows(runs, int(load_time.timestamp() * 1000) << 20).write.parquet(result.runs_path)
    return result


def incremental_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Next usage table after reading only new or changed logs of enabled providers."""
    result = load_logs(spark, folder, new_work_path(spark, "incremental_log_load"), full=False)
    return result.usage(spark)


def full_rescan_load(spark: SparkSession, folder: str) -> DataFrame:
    """Next usage table after re-reading every listed log of enabled providers."""
    result = load_logs(spark, folder, new_work_path(spark, "full_rescan_load"), full=True)
    return result.usage(spark)


def log_scan_runs(spark: SparkSession, folder: str, out_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scan the new and changed logs of each account, and write the next segment of the run log to ``{out_dir}/sync_runs``.

    Returns one row per account and enabled provider with its figures. A provider that fails gets failed runs with its
    error; the others go on.
    """
    t = Tables(spark, folder)
    providers = enabled_providers(t.provider_settings)
    listing = t.log_files.where(F.col("provider_id").isin(*providers))
    reread = checkpointed(manifest.changed_files(listing, t.file_marks))
    lines, list_lines = logs.find_log_files(lines_of(t.file_lines, reread)), lines_of(t.file_lines, gemini.project_lists(reread))
    errors: dict[str, str] = {}

    def scan(group: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
        parsed = ingest.parse_logs(lines, list_lines, group, as_of)
        files = checkpointed(parsed.files)
        found = files.where("is_session").select(*ingest.PARSED_SESSIONS)
        return files, checkpointed(ingest.attach_sessions(parsed.usage, found, as_of).select("provider_id", "source_file"))

    try:
        parts = [scan(tuple(providers))] if providers else []
    except Exception:
        parts = []
        for p in providers:
            try:
                parts.append(scan((p,)))
            except Exception as exc:
                errors[p] = f"{type(exc).__name__}: {exc}"
    files, usage = (reduce(DataFrame.unionByName, x) for x in zip(*parts)) if parts else (None, None)
    runs = checkpointed(scans.scan_runs(listing, reread, files, usage, as_of, errors))
    last = t.sync_runs.agg(F.max("run_id")).first()[0] or 0
    scans.run_rows(runs, last + 1).write.parquet(f"{out_dir}/sync_runs")
    return runs.select("account_id", "provider_id", "ts", "ok", *scans.FIGURES)


def scan_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """How each account's incremental log scan went."""
    return log_scan_runs(spark, folder, new_work_path(spark, "scan_run_log"))


def _listed_session_lines(t: Tables, providers: list[str]) -> DataFrame:
    listed = manifest.session_log_listing(t.log_files).where(F.col("provider_id").isin(*providers))
    return logs.find_log_files(lines_of(t.file_lines, listed))


def ingest_summary(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions, usage rows, quota rows and parse failures one full load offers, per enabled provider."""
    t = Tables(spark, folder)
    providers = enabled_providers(t.provider_settings)
    lines = _listed_session_lines(t, providers)
    parsed = ingest.parse_logs(lines, t.file_lines, tuple(providers), as_of)
    attached = ingest.attach_sessions(parsed.usage, parsed.sessions, as_of)
    quota_rows = all_quota_samples(t.quota_payloads, providers)
    counts = [
        parsed.sessions.groupBy("provider_id").agg(F.count("*").alias("sessions")),
        attached.groupBy("provider_id").agg(F.count("*").alias("usage_rows")),
        quota_rows.groupBy("provider_id").agg(F.count("*").alias("quota_rows")),
        parsed.failures.groupBy("provider_id").agg(F.sum("parse_failures").alias("parse_failures")),
    ]
    base = spark.createDataFrame([(p,) for p in providers], "provider_id string")
    out = base
    for c in counts:
        out = out.join(c, "provider_id", "left")
    return out.select("provider_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in ("sessions", "usage_rows", "quota_rows", "parse_failures")])


def safe_usage_metadata(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The privacy-safe ``raw_data`` of every parsed usage row: counters and kinds, never text."""
    t = Tables(spark, folder)
    parsed = ingest.parse_logs(logs.find_log_files(t.file_lines), t.file_lines, PROVIDERS, as_of)
    return parsed.usage.select("provider_id", "source_file", "line_no", "external_event_id", "raw_data")


def user_costs(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions, tokens and estimated cost per home folder and provider, straight from the logs."""
    t = Tables(spark, folder)
    parsed = ingest.parse_logs(logs.find_log_files(t.file_lines), t.file_lines, PROVIDERS, as_of)
    usage = ingest.first_per_id(ingest.attach_sessions(parsed.usage, parsed.sessions, as_of))
    return projects.costs_by_home(usage, pricing.price_table(t.price_list))


# ---------------------------------------------------------------- sessions and usage merges

def upsert_sessions(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored sessions upserted with the sessions of every session log, taken in file order."""
    t = Tables(spark, folder)
    parsed = ingest.parse_logs(logs.find_log_files(t.file_lines), t.file_lines, PROVIDERS, as_of)
    incoming = ingest.incoming_sessions(parsed.sessions)
    return merge.upsert_sessions(t.agent_sessions, incoming, F.col("source_file"))


def append_usage_to(spark: SparkSession, usage_paths: list[str], batch: DataFrame, out_dir: str) -> list[str]:
    """Append a usage batch: write only rows whose key is not stored; return the table's paths."""
    stored = spark.read.parquet(*usage_paths).select(*USAGE_COLUMNS)
    fresh = merge.new_usage(stored, batch, F.col("offer_seq"))
    fresh.write.parquet(out_dir)
    return [*usage_paths, out_dir]


def append_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Next usage table after appending the offered batch; stored rows are never rewritten."""
    t = Tables(spark, folder)
    paths = append_usage_to(spark, [table_path(folder, "token_usage")], t.usage_batch,
                            new_work_path(spark, "append_usage"))
    return spark.read.parquet(*paths).select(*USAGE_COLUMNS)


# ---------------------------------------------------------------- quotas

def all_quota_samples(payloads: DataFrame, providers: list[str]) -> DataFrame:
    """The samples of all payloads of some providers; ``entry`` is a sample's place among those of one name in its payload."""
    parsers = {"claude": probes.claude_quotas, "codex": probes.codex_quotas,
               "copilot": probes.copilot_quotas, "gemini": probes.gemini_quotas}
    out = None
    for p in providers:
        entry = F.col("bucket_index") if p == "gemini" else F.lit(0)
        rows = parsers[p](payloads).select(*probes.SAMPLE_COLUMNS, entry.alias("entry"))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return payloads.sparkSession.createDataFrame([], probes.claude_quotas(payloads).select(*probes.SAMPLE_COLUMNS, F.lit(0).alias("entry")).schema)
    return out


def probe_samples(payloads: DataFrame, providers: list[str], load_time: dt.datetime) -> DataFrame:
    """New gauge samples of the payloads, shaped like stored samples."""
    rows = all_quota_samples(payloads, providers)
    key = [F.col(c) for c in merge.QUOTA_KEY]
    return rows.select(
        F.sha2(F.concat_ws(":", *[c.cast("string") for c in key]), 256).alias("id"),
        *[c for c in QUOTA_COLUMNS if c not in ("id", "raw_data", "created_at")],
        F.to_json(F.struct("payload_id")).alias("raw_data"), F.lit(load_time).alias("created_at"),
        "payload_id", "entry",
    )


NO_QUOTA = "no quota data"
#: Among new samples with one key the last by this order wins.
PROBE_ORDER = ("payload_id", "entry")


def quota_probe_load(spark: SparkSession, folder: str, out_dir: str | None = None,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Next samples table after merging the captured responses of enabled providers.

    A new sample replaces a stored one with the same key; among new samples with one
    key the highest payload id wins. A probe run is recorded per account and provider.
    """
    t = Tables(spark, folder)
    out_dir = out_dir or new_work_path(spark, "quota_probe_load")
    load_time = load_time or _now()
    providers = enabled_providers(t.provider_settings)
    new = checkpointed(probe_samples(t.quota_payloads, providers, load_time))
    payloads = t.quota_payloads.where(F.col("provider_id").isin(*providers))
    kept, merged = merge_days(t.quota_samples, new)
    overwrite_partitions(merged, f"{out_dir}/quota_samples", DAY)
    load_runs(payloads, new, load_time).write.parquet(f"{out_dir}/sync_runs")
    return kept.unionByName(spark.read.schema(merged.schema).parquet(f"{out_dir}/quota_samples").select(*QUOTA_COLUMNS))


def merge_days(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored samples of days without new ones, and all samples of the other days with the new ones merged in and their ``day``."""
    day = F.col(DAY) if DAY in stored.columns else F.to_date("ts")
    touched = F.coalesce(day.isin(values_of(new, F.to_date("ts"))), F.lit(False))
    merged = merge.replace_quotas(stored.where(touched), new, F.struct(*PROBE_ORDER)).withColumn(DAY, F.to_date("ts"))
    return stored.where(~touched).select(*QUOTA_COLUMNS), merged


def add_quota_samples(spark: SparkSession, table: str, payloads: DataFrame, providers: list[str], load_time: dt.datetime | None = None) -> None:
    """Merge the samples of some payloads into a table of samples partitioned by day; only their days are read and written."""
    new = checkpointed(probe_samples(payloads, providers, load_time or _now()))
    overwrite_partitions(merge_days(spark.read.parquet(table), new)[1], table, DAY)


def load_runs(payloads: DataFrame, samples: DataFrame, load_time: dt.datetime) -> DataFrame:
    """One run per account and provider of the payloads, good if they gave any sample."""
    pair = ["account_id", "provider_id"]
    got = samples.select(*pair).distinct().withColumn("ok", F.lit(True))
    runs = payloads.select(*pair).distinct().join(got, pair, "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    return runs.select(*pair, F.lit("probe").alias("operation"), F.lit(load_time).alias("ts"), "ok",
                       F.lit(None).cast("long").alias("parse_failures"), F.when(~F.col("ok"), NO_QUOTA).alias("error"))


def log_probe_runs(attempts: DataFrame, payloads: DataFrame, settings: DataFrame, stored_runs: DataFrame, out_dir: str) -> DataFrame:
    """How each quota probe of the enabled providers ended; also written as the next segment of the run log.

    ``{out_dir}/sync_runs`` gets rows like ``stored_runs``, with run ids above all stored ones. Returns one row
    per attempt, with the number of samples its response gave.
    """
    enabled = settings.where("enabled").select("provider_id")
    found = all_quota_samples(payloads, enabled_providers(settings)).groupBy("provider_id", "payload_id").agg(F.count("*").alias("found"))
    tried = attempts.join(enabled, "provider_id", "left_semi").join(found, ["provider_id", "payload_id"], "left")
    error = (F.when(not_blank(F.col("error")), F.col("error"))
             .when(F.col("http_status") >= 400, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
             .when(F.col("found").isNull(), NO_QUOTA))
    first, last = attempts.select(F.min("attempt_id")).scalar(), stored_runs.select(F.max("run_id")).scalar()
    runs = tried.withColumn("error", error).select(
        (F.coalesce(last, F.lit(0)) + 1 + F.col("attempt_id") - first).alias("run_id"), "account_id", "provider_id", F.lit("probe").alias("operation"), "ts",
        F.col("error").isNull().alias("ok"), F.lit(None).cast("long").alias("parse_failures"), "error", "attempt_id",
        F.when(F.col("error").isNull(), F.col("found")).otherwise(0).alias("quota_rows"))
    runs.write.parquet(f"{out_dir}/probe_runs")
    ended = attempts.sparkSession.read.parquet(f"{out_dir}/probe_runs")
    ended.select(*stored_runs.columns).write.parquet(f"{out_dir}/sync_runs")
    return ended.select("attempt_id", "account_id", "provider_id", "ts", "ok", "error", "quota_rows")


def probe_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """How each quota probe ended, with its HTTP status or error."""
    t = Tables(spark, folder)
    return log_probe_runs(t.probe_attempts, t.quota_payloads, t.provider_settings, t.sync_runs, new_work_path(spark, "probe_run_log"))


def archive_quotas(spark: SparkSession, folder: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    return retention.archive_quotas(Tables(spark, folder).quota_samples, as_of, 30)


def expire_quotas(spark: SparkSession, folder: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Samples kept after retention, written to a new location."""
    out = new_work_path(spark, "expire_quotas")
    retention.expire_quotas(Tables(spark, folder).quota_samples, as_of, 30).write.parquet(out)
    return spark.read.parquet(out)


def run_retention(spark: SparkSession, samples_path: str, archive_path: str, out_dir: str,
                  as_of: dt.datetime = RETENTION_AS_OF, days: int = 30, ledger: Ledger | None = None) -> tuple[str, str]:
    """Roll old samples into the archive and expire them, once per cutoff.

    Writes ``quota_hourly`` and ``quota_samples`` under ``out_dir`` and enters it in the ledger. Another run over the
    same samples and cutoff, into any folder, only returns the first one's paths: the weighted merge never applies twice.
    """
    ledger = ledger or Ledger(spark)
    samples = spark.read.parquet(samples_path)
    change = f"roll up {samples_path} before {retention.cutoff(as_of, days):%Y-%m-%dT%H:%M:%S} into {archive_path}"
    version = version_of(samples)
    done = ledger.result(change, version)
    if done is None:
        done = out_dir
        rolled = retention.archive_quotas(samples, as_of, days)
        retention.merge_archive(spark.read.parquet(archive_path), rolled).write.mode("overwrite").parquet(f"{done}/quota_hourly")
        retention.expire_quotas(samples, as_of, days).write.mode("overwrite").parquet(f"{done}/quota_samples")
        ledger.record(change, version, done)
    return f"{done}/quota_hourly", f"{done}/quota_samples"


def quota_retention(spark: SparkSession, folder: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Next hourly archive after rolling up and expiring samples older than 30 days."""
    hourly, _ = run_retention(spark, table_path(folder, "quota_samples"), table_path(folder, "quota_hourly"),
                              new_work_path(spark, "quota_retention"), as_of)
    return spark.read.parquet(hourly)


# ---------------------------------------------------------------- usage repairs

def repair_cached_input(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.repair_cached_input(Tables(spark, folder).token_usage)


def recompute_totals(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.recompute_totals(Tables(spark, folder).token_usage)


def restore_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.restore_from_raw(Tables(spark, folder).token_usage, "claude")


def run_backfill(spark: SparkSession, usage_path: str, out_dir: str, ledger: Ledger | None = None) -> str:
    """Apply the usage repairs once to a stored table; return where the repaired table is.

    Another run over the same table, or over the repaired one, changes nothing.
    """
    ledger = ledger or Ledger(spark)
    usage, change = spark.read.parquet(usage_path), "repair usage"
    version = version_of(usage)
    done = ledger.result(change, version)
    if done is None:
        done = f"{out_dir}/token_usage"
        backfill.usage_backfill(usage).select(*USAGE_COLUMNS).write.mode("overwrite").parquet(done)
        ledger.record(change, version, done)
        ledger.record(change, version_of(spark.read.parquet(done)), done)
    return done


def usage_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Stored usage after the three repairs, written to a new location and entered in the ledger."""
    return spark.read.parquet(run_backfill(spark, table_path(folder, "token_usage"), new_work_path(spark, "usage_backfill")))


def migrate_usage(usage: DataFrame, ledger: DataFrame, part: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored usage and its ledger after each part got the repairs that it lacked, both read back from new locations.

    ``ledger`` has ``part``, ``repair`` and ``applied_at``. Run on its own results, the job changes nothing.
    """
    fixed, missing = backfill.repair_missing(usage, ledger, part)
    spark = usage.sparkSession
    entries = missing.withColumn("applied_at", F.lit(_now()))
    fixed.write.parquet(f"{out_dir}/token_usage")
    # The ledger comes last: a run that was stopped before it left its table unused.
    ledger.select("part", "repair", "applied_at").unionByName(entries).coalesce(1).write.parquet(f"{out_dir}/ledger")
    return spark.read.parquet(f"{out_dir}/token_usage"), spark.read.parquet(f"{out_dir}/ledger")


# ---------------------------------------------------------------- marks and health

HEALTH_AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)


def changed_files(spark: SparkSession, folder: str, full: bool = False) -> DataFrame:
    """Session logs the next scan must re-read, with the reason."""
    t = Tables(spark, folder)
    return manifest.changed_files(t.log_files, t.file_marks, full)


def next_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """File marks an incremental scan leaves behind."""
    t = Tables(spark, folder)
    return manifest.next_manifest(t.log_files, t.file_marks, logs.find_log_files(t.file_lines))


def source_health(spark: SparkSession, folder: str, as_of: dt.datetime = HEALTH_AS_OF) -> DataFrame:
    """Per account and provider: last good scan and probe, last error, and what is due."""
    t = Tables(spark, folder)
    return health.source_health(t.sync_runs, t.provider_settings, as_of)
