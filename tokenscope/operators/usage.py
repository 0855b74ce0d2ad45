"""Token and cost reports over stored usage.

Every report prices rows with a broadcast rate join, aggregates partially on the
map side and shuffles once on the report key. Skewed sessions are harmless here:
partial aggregation collapses a hot key before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope import PROVIDERS
from tokenscope.operators.pricing import dollars, with_cost_units

TOKEN_KINDS = ("input_tokens", "output_tokens", "cached_tokens", "reasoning_tokens",
               "thoughts_tokens", "tool_tokens")
REPORT_COLUMNS = ("bucket", "input_tokens", "output_tokens", "cached_tokens", "reasoning_tokens",
                  "thoughts_tokens", "tool_tokens", "total_tokens", "estimated_cost", "input_cost",
                  "output_cost", "cached_cost")
GROUPINGS = ("provider", "model", "session", "day", "hour")

# Range presets: span and bucket grain.
PRESETS = {
    "24h": (dt.timedelta(days=1), "hour"),
    "7d": (dt.timedelta(days=7), "hour"),
    "30d": (dt.timedelta(days=30), "day"),
    "all": (None, "day"),
}


def day_bucket(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def hour_bucket(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH")


def bucket_column(group_by: str) -> Column:
    if group_by == "provider":
        return F.col("provider_id")
    if group_by == "model":
        return F.col("model_name")
    if group_by == "session":
        return F.col("session_id")
    if group_by == "day":
        return day_bucket(F.col("ts"))
    if group_by == "hour":
        return hour_bucket(F.col("ts"))
    raise ValueError(f"group_by must be one of {GROUPINGS}, not {group_by!r}")


def filter_scope(df: DataFrame, time_col: str = "ts", start: dt.datetime | None = None,
                 end: dt.datetime | None = None, **equals) -> DataFrame:
    """Optional equality filters and a time range inclusive at both ends, in whole seconds.

    A row counts when ``start <= ts < end + 1 second``; the bare column is compared so
    Parquet statistics can skip row groups.
    """
    for col, value in equals.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    if start is None and end is None:
        return df
    return df.where(in_range(F.col(time_col), start, end))


def in_range(ts: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """True for times from ``start`` to the end of the second ``end``; an open range takes null times too."""
    inside = F.lit(True)
    if start is not None:
        inside = inside & (ts >= F.lit(_utc(start)))
    if end is not None:
        inside = inside & (ts < F.lit(_utc(end) + dt.timedelta(seconds=1)))
    return inside


def _utc(t: dt.datetime) -> dt.datetime:
    if t.tzinfo is None:
        return t.replace(tzinfo=dt.timezone.utc)
    return t


def preset_range(preset: str, as_of: dt.datetime) -> tuple[dt.datetime | None, dt.datetime | None, str]:
    """(start, end, grain) of a dashboard range preset ending at ``as_of``."""
    if preset not in PRESETS:
        raise ValueError(f"preset must be one of {tuple(PRESETS)}")
    span, grain = PRESETS[preset]
    if span is None:
        return None, None, grain
    return as_of - span, as_of, grain


def _sums(extra: dict[str, Column] | None = None) -> list[Column]:
    cols = [
        F.sum("billable_input_tokens").cast("long").alias("input_tokens"),
        *[F.sum(c).cast("long").alias(c) for c in TOKEN_KINDS[1:]],
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.sum("input_units").alias("_in"),
        F.sum("cached_units").alias("_ca"),
        F.sum("output_units").alias("_out"),
    ]
    return cols + [v.alias(k) for k, v in (extra or {}).items()]


def _cost_columns() -> list[Column]:
    return [
        dollars(F.col("_in") + F.col("_ca") + F.col("_out")).alias("estimated_cost"),
        dollars(F.col("_in")).alias("input_cost"),
        dollars(F.col("_out")).alias("output_cost"),
        dollars(F.col("_ca")).alias("cached_cost"),
    ]


def token_usage(usage: DataFrame, prices: DataFrame, group_by: str = "provider",
                gross_input_providers: tuple[str, ...] = ("codex",), **scope) -> DataFrame:
    """Seven token sums and four cost sums per bucket, ordered by bucket.

    ``group_by`` is provider, model, session, day (``YYYY-MM-DD``) or hour
    (``YYYY-MM-DDTHH``), all in UTC. ``scope`` takes ``start``, ``end`` and equality
    filters as :func:`filter_scope` does.
    """
    bucket = bucket_column(group_by)
    u = filter_scope(usage, **scope) if scope else usage
    u = u.select("provider_id", "model_name", "session_id", "ts", *TOKEN_KINDS, "total_tokens")
    priced = with_cost_units(u, prices, gross_input_providers).withColumn("bucket", bucket)
    agg = priced.groupBy("bucket").agg(*_sums())
    return agg.select("bucket", "input_tokens", *TOKEN_KINDS[1:], "total_tokens", *_cost_columns()) \
        .select(*REPORT_COLUMNS).orderBy(F.col("bucket").asc_nulls_last())


def recent_usage(usage: DataFrame, prices: DataFrame, as_of: dt.datetime, preset: str = "7d") -> DataFrame:
    """Usage report for a dashboard range preset: hour buckets for 24h and 7d, days otherwise."""
    start, end, grain = preset_range(preset, as_of)
    return token_usage(usage, prices, grain, start=start, end=end)


def daily_cost_by_model(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily tokens and estimated cost per provider and stored model name."""
    u = usage.select("provider_id", "model_name", "ts", *TOKEN_KINDS, "total_tokens")
    priced = with_cost_units(u, prices).withColumn("day", day_bucket(F.col("ts")))
    agg = priced.groupBy("day", "provider_id", "model_name").agg(
        F.sum("billable_input_tokens").cast("long").alias("input_tokens"),
        F.sum("output_tokens").cast("long").alias("output_tokens"),
        F.sum("cached_tokens").cast("long").alias("cached_tokens"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.sum(F.col("input_units") + F.col("cached_units") + F.col("output_units")).alias("_units"),
    )
    return agg.select("day", "provider_id", "model_name", "input_tokens", "output_tokens",
                      "cached_tokens", "total_tokens", dollars(F.col("_units")).alias("estimated_cost"))


def provider_share(usage: DataFrame, prices: DataFrame, providers: tuple[str, ...] = PROVIDERS) -> DataFrame:
    """Tokens, cost and percent of all tokens for each provider, zero-filled, with grand totals."""
    u = usage.select("provider_id", "model_name", *TOKEN_KINDS, "total_tokens")
    per = with_cost_units(u, prices).groupBy("provider_id").agg(
        F.sum("total_tokens").cast("long").alias("tokens"),
        F.sum(F.col("input_units") + F.col("cached_units") + F.col("output_units")).alias("_units"),
    )
    spark = usage.sparkSession
    base = spark.createDataFrame([(p,) for p in providers], "provider_id string")
    rows = base.join(per, "provider_id", "left").select(
        "provider_id",
        F.coalesce("tokens", F.lit(0).cast("long")).alias("tokens"),
        F.coalesce(dollars(F.col("_units")), F.lit(0.0)).alias("cost"),
    )
    # The result has one row per provider, so a window over all of it is tiny.
    everything = Window.partitionBy()
    rows = rows.withColumns({
        "all_tokens": F.sum("tokens").over(everything).cast("long"),
        "all_cost": F.sum("cost").over(everything),
    })
    return rows.select(
        "provider_id", "tokens", "cost",
        F.when(F.col("all_tokens") != 0, F.col("tokens") * 100.0 / F.col("all_tokens")).alias("token_percent"),
        "all_tokens", "all_cost",
    ).orderBy("provider_id")


def provider_series(usage: DataFrame, prices: DataFrame | None = None, grain: str = "day",
                    measure: str = "tokens", providers: tuple[str, ...] = PROVIDERS) -> DataFrame:
    """One row per time bucket with one column per provider (tokens or cost); gaps are 0."""
    bucket = bucket_column(grain)
    u = usage.where(F.col("ts").isNotNull())
    if measure == "tokens":
        value = F.col("total_tokens")
        u = u.select("provider_id", "ts", "total_tokens")
    elif measure == "cost":
        u = with_cost_units(u.select("provider_id", "model_name", "ts", *TOKEN_KINDS, "total_tokens"), prices)
        value = F.col("input_units") + F.col("cached_units") + F.col("output_units")
    else:
        raise ValueError("measure must be 'tokens' or 'cost'")
    pivoted = (u.withColumn("bucket", bucket).withColumn("_v", value)
               .groupBy("bucket").pivot("provider_id", list(providers)).agg(F.sum("_v")))
    if measure == "tokens":
        cols = [F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p) for p in providers]
    else:
        cols = [F.coalesce(dollars(F.col(p)), F.lit(0.0)).alias(p) for p in providers]
    return pivoted.select("bucket", *cols).orderBy("bucket")


def kind_series(usage: DataFrame, prices: DataFrame | None = None, grain: str = "day",
                measure: str = "tokens") -> DataFrame:
    """Per bucket: input (billable), output, cached, reasoning (with thoughts) and tool.

    In cost mode reasoning and tool are 0, since they are never priced.
    """
    u = usage.where(F.col("ts").isNotNull()).select("provider_id", "model_name", "ts", *TOKEN_KINDS, "total_tokens")
    priced = with_cost_units(u, prices) if measure == "cost" else u.withColumn(
        "billable_input_tokens",
        F.when(F.lower("provider_id") == "codex",
               F.greatest(F.col("input_tokens") - F.col("cached_tokens"), F.lit(0).cast("long"))
               ).otherwise(F.col("input_tokens")))
    g = priced.withColumn("bucket", bucket_column(grain)).groupBy("bucket")
    if measure == "tokens":
        out = g.agg(
            F.sum("billable_input_tokens").cast("long").alias("input"),
            F.sum("output_tokens").cast("long").alias("output"),
            F.sum("cached_tokens").cast("long").alias("cached"),
            F.sum(F.col("reasoning_tokens") + F.col("thoughts_tokens")).cast("long").alias("reasoning"),
            F.sum("tool_tokens").cast("long").alias("tool"),
        )
    elif measure == "cost":
        out = g.agg(
            dollars(F.sum("input_units")).alias("input"),
            dollars(F.sum("output_units")).alias("output"),
            dollars(F.sum("cached_units")).alias("cached"),
        ).withColumns({"reasoning": F.lit(0.0), "tool": F.lit(0.0)})
    else:
        raise ValueError("measure must be 'tokens' or 'cost'")
    return out.select("bucket", "input", "output", "cached", "reasoning", "tool").orderBy("bucket")


def kind_breakdown(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Tokens, cost and share of five kinds over all usage; kinds with no tokens are dropped.

    The share's denominator is the sum of the five kinds, not the reported totals.
    """
    u = usage.select("provider_id", "model_name", *TOKEN_KINDS, "total_tokens")
    totals = with_cost_units(u, prices).agg(
        F.sum("billable_input_tokens").cast("long").alias("Input"),
        F.sum("output_tokens").cast("long").alias("Output"),
        F.sum("cached_tokens").cast("long").alias("Cached"),
        F.sum(F.col("reasoning_tokens") + F.col("thoughts_tokens")).cast("long").alias("Reasoning"),
        F.sum("tool_tokens").cast("long").alias("Tool"),
        dollars(F.sum("input_units")).alias("c_in"),
        dollars(F.sum("output_units")).alias("c_out"),
        dollars(F.sum("cached_units")).alias("c_ca"),
    )
    def kind(name: str, tokens: str, cost) -> Column:
        return F.struct(F.lit(name).alias("kind"), F.col(tokens).cast("long").alias("tokens"),
                        (F.col(cost) if isinstance(cost, str) else cost).cast("double").alias("cost"))

    kinds = F.inline(F.array(
        kind("Input", "Input", "c_in"), kind("Output", "Output", "c_out"), kind("Cached", "Cached", "c_ca"),
        kind("Reasoning", "Reasoning", F.lit(0.0)), kind("Tool", "Tool", F.lit(0.0)),
    ))
    denom = F.coalesce(F.col("Input"), F.lit(0)) + F.coalesce(F.col("Output"), F.lit(0)) + F.coalesce(
        F.col("Cached"), F.lit(0)) + F.coalesce(F.col("Reasoning"), F.lit(0)) + F.coalesce(F.col("Tool"), F.lit(0))
    rows = totals.select(denom.alias("_all"), kinds)
    return rows.where(F.col("tokens") > 0).select(
        "kind", F.col("tokens").cast("long").alias("tokens"), F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("tokens") / F.col("_all")).alias("share"),
    )


def top_models(usage: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` (provider, model) pairs by tokens; a model name repeated among them gets its provider."""
    pairs = usage.groupBy("provider_id", "model_name").agg(F.sum("total_tokens").cast("long").alias("total_tokens"))
    order = [F.col("total_tokens").desc(), F.col("provider_id").asc(), F.col("model_name").asc()]
    top = pairs.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so ranking it in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    repeats = F.count("*").over(Window.partitionBy("model_name"))
    return ranked.select(
        "rank", "provider_id", "model_name", "total_tokens",
        F.when(repeats > 1, F.concat_ws(": ", "provider_id", "model_name")).otherwise(F.col("model_name")).alias("label"),
    ).orderBy("rank")


def usage_corrections(stored: DataFrame, offered: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored rows that the last offer of their id contradicts, with the change that a correction would bring."""
    compared = ("model_name", *TOKEN_KINDS, "total_tokens")
    last = offered.groupBy("id").agg(F.max_by(F.struct("provider_id", *compared), "offer_seq").alias("r")).select("id", "r.*")

    def priced(rows: DataFrame, side: str) -> DataFrame:
        units = F.col("input_units") + F.col("cached_units") + F.col("output_units")
        return with_cost_units(rows, prices).withColumns({side: F.struct(*compared), f"{side}_units": units}).drop(*compared)

    def change(*kinds: str) -> Column:
        total = lambda side: reduce(Column.__add__, [F.col(f"{side}.{k}") for k in kinds])
        return total("offered") - total("stored")

    before = priced(stored.select("id", "provider_id", "session_id", *compared), "stored")
    after = priced(last, "offered").select("id", "offered", "offered_units")
    both = before.join(after, "id").where(~F.col("stored").eqNullSafe(F.col("offered")))
    return both.select(
        "id", "provider_id", "session_id", F.col("stored.model_name").alias("stored_model"), F.col("offered.model_name").alias("offered_model"),
        change("input_tokens").alias("input_change"), change("output_tokens").alias("output_change"), change("cached_tokens").alias("cached_change"),
        change("reasoning_tokens", "thoughts_tokens", "tool_tokens").alias("other_change"), change("total_tokens").alias("total_change"),
        dollars(F.col("offered_units") - F.col("stored_units")).alias("cost_change"))


def session_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per session: estimated cost, token total and the first and last event time."""
    u = usage.select("session_id", "provider_id", "model_name", "ts", *TOKEN_KINDS, "total_tokens")
    return with_cost_units(u, prices).groupBy("session_id").agg(
        dollars(F.sum(F.col("input_units") + F.col("cached_units") + F.col("output_units"))).alias("estimated_cost"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_sessions_by_cost(usage: DataFrame, sessions: DataFrame, prices: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most expensive sessions with provider, project, model, tokens and active period."""
    order = [F.col("estimated_cost").desc(), F.col("session_id").asc()]
    top = session_costs(usage, prices).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    s = sessions.select(F.col("id").alias("session_id"), "provider_id", "project_name", "model_name")
    # The top-k side is at most k rows: the stored sessions are filtered against it by
    # a broadcast semi join before the attaching join.
    s = s.join(F.broadcast(ranked.select("session_id")), "session_id", "left_semi")
    out = ranked.join(s, "session_id", "left")
    return out.select("rank", "session_id", "provider_id", "project_name", "model_name", "total_tokens",
                      "estimated_cost", "first_ts", "last_ts").orderBy("rank")
