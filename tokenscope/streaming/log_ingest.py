"""Continuous loading of arriving log-file snapshots into stored usage and sessions.

Each micro-batch holds whole files. It is parsed once, and its rows are added to three tables of arrivals:
usage, sessions (one row per file) and the projects that Gemini's project lists name. Two further streams
follow these tables, and are caught up after each micro-batch:

* Usage joins the sessions seen so far. The join's state holds usage until its session arrives, and remembers every
  usage id, so the first write of an id wins and a replayed or repeated snapshot adds nothing.
* Sessions keep the fields of their first and last file, by path, whatever order files arrive in.

So the work of a micro-batch follows its own size, not the number of earlier ones. There is no watermark: late
events are always accepted. A chat's project is looked up when sessions are read, in all lists that arrived by then.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenscope.functions.columns import home_of, last_segment
from tokenscope.operators import gemini, ingest, logs, merge
from tokenscope.operators.logs import DEFAULT_AS_OF
from tokenscope.operators.merge import USAGE_COLUMNS
from tokenscope.operators.sessions_report import SESSION_COLUMNS
from tokenscope.plans.loads import enabled_providers
from tokenscope.session import new_work_path
from tokenscope.sources.ledger import path_exists
from tokenscope.sources.tables import Tables, table_path
from tokenscope.streaming.common import latest_per_key, read_batches, table_stream, write_batch

ARRIVALS = ("usage", "sessions", "projects")
SESSION_ARRIVAL = ", ".join(["id string, provider_id string, external_session_id string, model_name string, project_path string, project_name string",
                             "created_at timestamp, last_seen_at timestamp, metadata string, source_file string, project_hash string, arrival long"])
PROJECT_ARRIVAL = "home string, project_path string, hash string"
_LAST = ("provider_id", "external_session_id", "model_name", "project_path", "project_name", "last_seen_at", "metadata", "source_file", "project_hash")


class LogIngest:
    """foreachBatch handler: parse the batch's files, add their rows to the arrivals, and catch up with them."""

    def __init__(self, spark: SparkSession, stored_usage: DataFrame | None, providers: list[str], out_dir: str, checkpoint: str,
                 as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark, self.stored_usage, self.providers = spark, stored_usage, providers
        self.out_dir, self.checkpoint, self.as_of = out_dir, checkpoint, as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = logs.find_log_files(batch).where(F.col("provider_id").isin(*self.providers))
        parsed = ingest.parse_logs(lines, batch, tuple(self.providers), self.as_of, persist=True)
        try:
            sessions = ingest.with_session_ids(parsed.files.where("is_session")).withColumn("arrival", F.lit(batch_id).cast("long"))
            self._arrive("sessions", batch_id, sessions.select(*[c.split()[0] for c in SESSION_ARRIVAL.split(", ")]))
            self._arrive("projects", batch_id, gemini.project_candidates(batch))
            if self.stored_usage is not None:
                usage = ingest.first_per_id(ingest.usage_rows(parsed.usage, dt.datetime.now(dt.timezone.utc)))
                self._arrive("usage", batch_id, usage.select(*USAGE_COLUMNS))
        finally:
            parsed.release()
        self._follow("sessions", self._latest_sessions(), "update", lambda df, n: write_batch(df, f"{self.out_dir}/sessions", n))
        if self.stored_usage is not None:
            self._follow("usage", self._attached_usage(), "append", self._write_usage)

    def _arrive(self, name: str, batch_id: int, rows: DataFrame) -> None:
        # A replayed batch adds a folder instead of replacing one that a stream may be reading.
        rows.write.parquet(f"{self.out_dir}/arrivals/{name}/{batch_id:09d}-{uuid.uuid4().hex[:8]}")

    def _arrivals(self, name: str, schema) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(f"{self.out_dir}/arrivals/{name}/*")

    def _attached_usage(self) -> DataFrame:
        usage = self._arrivals("usage", self.stored_usage.schema).dropDuplicates(["id"])
        known = self._arrivals("sessions", SESSION_ARRIVAL).select(F.col("id").alias("session_id")).dropDuplicates(["session_id"])
        return usage.join(known, "session_id").select(*USAGE_COLUMNS)

    def _write_usage(self, usage: DataFrame, batch_id: int) -> None:
        """Only stored rows of the batch's sessions can hold one of its ids."""
        stored = self.stored_usage.select("id", "session_id").join(usage.select("session_id").distinct(), "session_id", "left_semi")
        write_batch(usage.join(stored, "id", "left_anti"), f"{self.out_dir}/usage", batch_id)

    def _latest_sessions(self) -> DataFrame:
        first = F.struct("source_file", (-F.col("arrival")).alias("newest"))
        return self._arrivals("sessions", SESSION_ARRIVAL).groupBy("id").agg(
            F.min_by("created_at", first).alias("created_at"),
            F.max_by(F.struct(*_LAST), F.struct("source_file", "arrival")).alias("last")).select("id", "created_at", "last.*")

    def _follow(self, name: str, rows: DataFrame, mode: str, write) -> None:
        rows.writeStream.outputMode(mode).option("checkpointLocation", f"{self.checkpoint}/{name}").foreachBatch(write) \
            .trigger(availableNow=True).start().awaitTermination()


def start_log_ingest(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                     stored_usage_paths: list[str] | None = None, available_now: bool = True,
                     processing_time: str = "1 minute", files_per_batch: int | None = None, with_usage: bool = True) -> StreamingQuery:
    """Start the stream over ``file_lines`` snapshots arriving in ``folder``; without ``with_usage`` it keeps sessions only."""
    t = Tables(spark, folder)
    stored = spark.read.parquet(*(stored_usage_paths or [table_path(folder, "token_usage")])).select(*USAGE_COLUMNS) if with_usage else None
    load = LogIngest(spark, stored, enabled_providers(t.provider_settings), out_dir, f"{checkpoint}/followers")
    writer = table_stream(spark, folder, "file_lines", files_per_batch).writeStream.foreachBatch(load) \
        .option("checkpointLocation", f"{checkpoint}/files")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_usage(spark: SparkSession, out_dir: str, stored_usage_paths: list[str]) -> DataFrame:
    """The usage table as the stream has built it: stored rows plus every batch's new rows."""
    base = spark.read.parquet(*stored_usage_paths).select(*USAGE_COLUMNS)
    return base.unionByName(read_batches(spark, f"{out_dir}/usage", base.schema).select(*USAGE_COLUMNS))


def ingested_sessions(spark: SparkSession, out_dir: str, stored_sessions: DataFrame) -> DataFrame:
    """Stored sessions upserted with those of all files, with the projects that all lists so far give."""
    schema = spark.createDataFrame([], SESSION_ARRIVAL).drop("arrival").select("id", "created_at", *_LAST).schema
    last = latest_per_key(read_batches(spark, f"{out_dir}/sessions", schema), ["id"], ["created_at", *_LAST], F.col("batch_id"))
    arrived = f"{out_dir}/arrivals/projects"
    projects = (spark.read.schema(PROJECT_ARRIVAL).parquet(f"{arrived}/*") if path_exists(spark, arrived) else spark.createDataFrame([], PROJECT_ARRIVAL)).distinct()
    chat = F.col("provider_id") == "gemini"
    found = last.withColumn("home", F.when(chat, home_of(F.col("source_file"), ".gemini"))).join(
        projects.select("home", F.col("hash").alias("project_hash"), F.col("project_path").alias("listed")), ["home", "project_hash"], "left")
    sessions = found.withColumns({"project_path": F.when(chat, F.col("listed")).otherwise(F.col("project_path")),
                                  "project_name": F.when(chat, last_segment(F.col("listed"))).otherwise(F.col("project_name"))})
    return merge.upsert_sessions(stored_sessions, sessions.select(*SESSION_COLUMNS), F.lit(0))


def stream_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the folder's log lines until caught up; return the usage table."""
    work = new_work_path(spark, "stream_log_ingest")
    start_log_ingest(spark, folder, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return ingested_usage(spark, f"{work}/out", [table_path(folder, "token_usage")])


def stream_session_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the folder's log lines until caught up; return the sessions table."""
    work = new_work_path(spark, "stream_session_load")
    start_log_ingest(spark, folder, f"{work}/out", f"{work}/checkpoint", with_usage=False).awaitTermination()
    return ingested_sessions(spark, f"{work}/out", Tables(spark, folder).agent_sessions)
