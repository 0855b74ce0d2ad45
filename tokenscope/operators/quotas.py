"""Quota history, latest samples, cards, status and alerts.

A quota series is (account, provider, quota name). "Newest per series" is an
aggregate (``min_by`` over an ordering key), not a window, so a hot account that
holds a large share of all samples is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.functions.columns import parse_json, severity, vget, vtype
from tokenscope.operators.usage import filter_scope

SERIES = ("account_id", "provider_id", "quota_name")
HISTORY_COLUMNS = ("id", "account_id", "provider_id", "quota_name", "source", "ts", "used_percent",
                   "remaining_percent", "window_minutes", "resets_at", "raw_data")
SAMPLE_VALUES = ("id", "source", "ts", "used_percent", "remaining_percent", "window_minutes",
                 "resets_at", "raw_data")

# Gemini quota families, matched in this order against the lower-cased quota name,
# and their display order and labels.
GEMINI_FAMILIES = ("flash-lite", "flash", "pro")
GEMINI_FAMILY_ORDER = {"pro": 1, "flash": 2, "flash-lite": 3}
GEMINI_FAMILY_LABEL = {"pro": "Pro", "flash": "Flash", "flash-lite": "Flash-Lite"}


def combined_quota_history(samples: DataFrame, archive: DataFrame) -> DataFrame:
    """All recent samples and all hourly archive rows as one history (``UNION ALL``)."""
    recent = samples.select(*HISTORY_COLUMNS)
    old = archive.select(
        "id", "account_id", "provider_id", "quota_name", F.lit("archive").alias("source"), "ts",
        "used_percent", "remaining_percent", "window_minutes",
        F.lit(None).cast("timestamp").alias("resets_at"), F.lit(None).cast("string").alias("raw_data"),
    )
    return recent.unionByName(old)


def readable_json(raw: Column) -> Column:
    """Stored JSON text as it is, or ``{}`` when it is null, empty or not JSON."""
    return F.when(parse_json(raw).isNotNull(), raw).otherwise(F.lit("{}"))


def quota_history(history: DataFrame, order: str = "desc", limit: int = 1000,
                  provider_id: str | None = None, quota_name: str | None = None,
                  start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The first ``limit`` history rows by time across all series, ranked; raw data made readable."""
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc' or 'desc'")
    h = filter_scope(history, "ts", start, end, provider_id=provider_id, quota_name=quota_name)
    keys = [F.col("ts").desc() if order == "desc" else F.col("ts").asc(), F.col("id").asc()]
    top = h.orderBy(*keys).limit(limit)
    # At most ``limit`` rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return ranked.select("rank", *[c for c in HISTORY_COLUMNS if c != "raw_data"],
                         readable_json(F.col("raw_data")).alias("raw_data")).orderBy("rank")


def downsample_quotas(history: DataFrame, n: int = 200) -> DataFrame:
    """Epoch-aligned buckets of width ``max(1, span // n)`` seconds per series.

    The span is measured once over all rows. Buckets keep the mean percents (each
    row counts once), the max window and reset, the smallest source and the row
    count. With a zero span or ``n <= 0`` rows pass through one by one.
    """
    secs = F.unix_seconds("ts")
    passthrough = history.select(
        *SERIES, "ts", "source", "used_percent", "remaining_percent", "window_minutes", "resets_at",
        F.lit(1).cast("long").alias("point_count"),
    )
    if n <= 0:
        return passthrough
    bounds = history.agg(F.min(secs).alias("lo"), F.max(secs).alias("hi")).first()
    if bounds is None or bounds["lo"] is None or bounds["hi"] == bounds["lo"]:
        return passthrough
    width = max(1, (bounds["hi"] - bounds["lo"]) // n)
    bucket = F.floor(secs / F.lit(width)).cast("long")
    g = history.withColumn("_b", bucket).groupBy(*SERIES, "_b").agg(
        F.min("source").alias("source"),
        F.avg("used_percent").alias("used_percent"),
        F.avg("remaining_percent").alias("remaining_percent"),
        F.max("window_minutes").alias("window_minutes"),
        F.max("resets_at").alias("resets_at"),
        F.count("*").cast("long").alias("point_count"),
    )
    return g.select(*SERIES, F.timestamp_seconds(F.col("_b") * F.lit(width)).alias("ts"), "source",
                    "used_percent", "remaining_percent", "window_minutes", "resets_at", "point_count")


def newest_key() -> Column:
    """Ordering key whose minimum is the newest sample, ties to the smallest id."""
    return F.struct((-F.unix_micros("ts")).alias("t"), F.col("id").alias("i"))


def latest_quotas(samples: DataFrame) -> DataFrame:
    """Newest sample of every series across all rows (ties to the smallest id)."""
    newest = samples.groupBy(*SERIES).agg(F.min_by(F.struct(*SAMPLE_VALUES), newest_key()).alias("s"))
    return newest.select(*SERIES, *[F.col(f"s.{c}").alias(c) for c in SAMPLE_VALUES])


def gemini_family(name: Column) -> Column:
    lower = F.lower(name)
    expr = None
    for fam in GEMINI_FAMILIES:
        expr = F.when(lower.contains(fam), F.lit(fam)) if expr is None else expr.when(lower.contains(fam), F.lit(fam))
    return expr


def family_order(family: Column) -> Column:
    order = F.lit(None).cast("int")
    for fam, pos in GEMINI_FAMILY_ORDER.items():
        order = F.when(family == fam, F.lit(pos)).otherwise(order)
    return order


def rollup_families(quotas: DataFrame) -> DataFrame:
    """Gemini rows collapsed into pro, flash and flash-lite, keeping each family's most used row.

    Rows with no family or no used percent are dropped; ties go to the smallest original quota name.
    """
    g = quotas.where((F.col("provider_id") == "gemini") & F.col("used_percent").isNotNull())
    g = g.withColumn("family", gemini_family(F.col("quota_name"))).where(F.col("family").isNotNull())
    most_used = F.struct((-F.col("used_percent")).alias("used"), "quota_name")
    best = g.groupBy("account_id", "family").agg(F.min_by(F.struct("quota_name", *SAMPLE_VALUES), most_used).alias("b"))
    return best.select(
        "account_id", F.lit("gemini").alias("provider_id"), F.col("family").alias("quota_name"),
        family_order(F.col("family")).alias("family_order"), F.col("b.quota_name").alias("source_quota"),
        *[F.col(f"b.{c}").alias(c) for c in SAMPLE_VALUES])


def visible_quotas(latest: DataFrame) -> DataFrame:
    """The quotas each provider card shows, from the newest samples.

    Gemini's quotas meet in their families, where the most used one shows; ties go to the smallest name.
    """
    provider, name = F.col("provider_id"), F.col("quota_name")
    monthly_or_weekly = name.contains("premium_interactions") | name.contains("premium-interactions") | name.contains("weekly")
    shown = (F.when(provider == "codex", name)
             .when((provider == "claude") & name.isin("weekly", "5h"), name)
             .when((provider == "copilot") & monthly_or_weekly, name)
             .when((provider == "gemini") & F.col("used_percent").isNotNull(), gemini_family(name)))
    values = ["ts", "used_percent", "remaining_percent", "window_minutes", "resets_at", "raw_data"]
    most_used = F.struct((-F.col("used_percent")).alias("used"), "quota_name")
    rows = latest.withColumn("_shown", shown).where(F.col("_shown").isNotNull())
    best = rows.groupBy("account_id", "provider_id", "_shown").agg(F.min_by(F.struct(*values), most_used).alias("best"))
    return best.select("account_id", "provider_id", F.col("_shown").alias("quota_name"), "best.*")


def display_label(provider: Column, name: Column) -> Column:
    """Human label of a quota per provider; unknown names keep their own name."""
    copilot = (F.when(name.contains("premium_interactions") | name.contains("premium-interactions"), "Monthly")
               .when(name.contains("monthly"), "Monthly").when(name.contains("weekly"), "Weekly"))
    codex = F.when(name == "primary", "5 hours").when(name == "secondary", "Weekly")
    gemini = F.lit(None).cast("string")
    for fam, text in GEMINI_FAMILY_LABEL.items():
        gemini = F.when(name == fam, F.lit(text)).otherwise(gemini)
    claude = F.when(name == "weekly", "Weekly").when(name == "5h", "5h")
    label = (F.when(provider == "copilot", copilot).when(provider == "codex", codex)
             .when(provider == "gemini", gemini).when(provider == "claude", claude))
    return F.coalesce(label, name)


def inferred_window(provider: Column, name: Column) -> Column:
    """Window length in minutes guessed from a quota name, null when nothing matches."""
    lower = F.lower(name)
    return (F.when((provider == "codex") & (lower == "secondary"), 10080)
            .when((provider == "codex") & (lower == "primary"), 300)
            .when((provider == "copilot") & (lower.contains("premium_interactions")
                                             | lower.contains("premium-interactions")), 43200)
            .when(lower.contains("month"), 43200)
            .when(lower.contains("week"), 10080)
            .when(lower.contains("day"), 1440)
            .when(lower.contains("hour") | lower.contains("hr"), 60)
            .when(lower.contains("session"), 0)).cast("long")


def quota_cards(visible: DataFrame) -> DataFrame:
    """Card rows: label, severity, display position and Copilot requests used."""
    provider, name = F.col("provider_id"), F.col("quota_name")
    raw = parse_json(F.col("raw_data"))
    limit_type = vtype(raw, "$.entitlement_requests")
    limit = F.when(limit_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                   | limit_type.startswith("DECIMAL"), vget(raw, "$.entitlement_requests", "double"))
    used = F.coalesce(F.col("used_percent"), F.lit(0.0))
    requests = F.when((provider == "copilot") & (limit > 0), F.round(limit * used / 100.0).cast("long"))
    win = F.coalesce(F.col("window_minutes"), inferred_window(provider, name))
    rank_key = (F.when(provider.isin("codex", "copilot"), -F.coalesce(win, F.lit(-1)))
                .when(provider == "claude", F.when(name == "weekly", 0).when(name == "5h", 1).otherwise(99))
                .when(provider == "gemini", family_order(name)))
    # Cards of one account and provider are a handful of rows, so this window is small.
    w = Window.partitionBy("account_id", "provider_id").orderBy(rank_key.asc_nulls_last(), name.asc())
    return visible.select(
        "account_id", "provider_id", "quota_name",
        F.row_number().over(w).cast("int").alias("position"),
        display_label(provider, name).alias("label"),
        "used_percent", severity(F.col("used_percent")).alias("severity"),
        requests.alias("requests_used"), "resets_at",
    )


def provider_status(quotas: DataFrame, providers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Worst used percent and severity per (account, provider), zero-filled, and per account."""
    worst = quotas.groupBy("account_id", "provider_id").agg(
        F.max(F.coalesce("used_percent", F.lit(0.0))).alias("_w"))
    # The configured providers are a handful of rows; their list is read once as a
    # scalar and exploded per account, so every account gets one row per provider.
    configured = providers.select(F.array_sort(F.collect_list(F.struct("provider_id", "enabled")))).scalar()
    grid = accounts.select("account_id").distinct().select(
        "account_id", F.inline(configured))
    rows = grid.join(worst, ["account_id", "provider_id"], "left").withColumn(
        "worst_used", F.coalesce("_w", F.lit(0.0)))
    # Per account there is one row per configured provider, so the window is small.
    acct = Window.partitionBy("account_id")
    rows = rows.withColumn("account_worst", F.max("worst_used").over(acct))
    return rows.select(
        "account_id", "provider_id", "enabled", "worst_used", severity(F.col("worst_used")).alias("severity"),
        "account_worst", severity(F.col("account_worst")).alias("account_severity"),
    )


def quota_alerts(visible: DataFrame, first_n: int = 3) -> DataFrame:
    """Per account: critical and warning counts and the first few items of the worst class."""
    used = F.coalesce(F.col("used_percent"), F.lit(0.0))
    v = visible.withColumn("_cls", F.when(used >= 95, "crit").when(used >= 70, "warn")).where(
        F.col("_cls").isNotNull())
    item = F.concat_ws(":", "provider_id", "quota_name")
    g = v.groupBy("account_id").agg(
        F.count_if(F.col("_cls") == "crit").alias("crit_count"),
        F.count_if(F.col("_cls") == "warn").alias("warn_count"),
        F.array_sort(F.collect_list(F.when(F.col("_cls") == "crit", F.struct("provider_id", "quota_name", item.alias("i"))))).alias("_c"),
        F.array_sort(F.collect_list(F.when(F.col("_cls") == "warn", F.struct("provider_id", "quota_name", item.alias("i"))))).alias("_wn"),
    )
    cls = F.when(F.col("crit_count") > 0, "crit").otherwise("warn")
    chosen = F.when(F.col("crit_count") > 0, F.col("_c")).otherwise(F.col("_wn"))
    return g.select(
        "account_id", F.col("crit_count").cast("long"), F.col("warn_count").cast("long"),
        cls.alias("alert_class"),
        F.transform(F.slice(chosen, 1, first_n), lambda s: s["i"]).alias("first_items"),
    )


def _labelled_series(history: DataFrame, order: str) -> DataFrame:
    """Used percent per label and timestamp; among rows that share both, the greatest ``order`` wins, for Gemini the highest value."""
    provider, name = F.col("provider_id"), F.col("quota_name")
    charted = (F.when((provider == "claude") & (name != "extra_usage"), name)
               .when((provider == "codex") & (F.col("source") == "active_probe"), name)
               .when(provider == "copilot", name)
               .when((provider == "gemini") & F.col("used_percent").isNotNull(), gemini_family(name)))
    rows = history.withColumn("_charted", charted).where(F.col("_charted").isNotNull())
    value = F.when(provider == "gemini", F.max("used_percent")).otherwise(F.max_by("used_percent", order))
    return rows.groupBy("account_id", "provider_id", "ts", display_label(provider, F.col("_charted")).alias("label")).agg(value.alias("value"))


def quota_series(history: DataFrame) -> DataFrame:
    """Chart series per provider: labelled used percent by timestamp, with each provider's filtering.

    Gemini is rolled up into families per timestamp, Claude drops ``extra_usage``,
    Codex keeps only probe samples. Among rows sharing a label the greatest id wins.
    """
    return _labelled_series(history, "id")


def quota_history_chart(history: DataFrame, n: int = 200) -> DataFrame:
    """Downsampled history shaped into labelled chart series."""
    return _labelled_series(downsample_quotas(history, n), "quota_name")


def _with_neighbours(samples: DataFrame) -> DataFrame:
    """Samples with a used percent (``s``), each with the one ``before`` and ``after`` it in its series, and its ``day``.

    Neighbours are found day by day and then joined over midnight, so a series with very many samples is spread over many tasks.
    """
    sample = F.struct("ts", "id", "used_percent", "resets_at")
    days = samples.where(F.col("used_percent").isNotNull()).select(*SERIES, F.to_date("ts").alias("day"), sample.alias("s"))
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    edges = days.groupBy(*SERIES, "day").agg(F.min("s").alias("first"), F.max("s").alias("last")).select(
        *SERIES, "day", F.lag("last").over(by_day).alias("before"), F.lead("first").over(by_day).alias("after"))
    inside = Window.partitionBy(*SERIES, "day").orderBy("s")
    return days.join(edges, [*SERIES, "day"]).withColumns({
        "before": F.coalesce(F.lag("s").over(inside), "before"), "after": F.coalesce(F.lead("s").over(inside), "after")})


def limit_episodes(samples: DataFrame, limit: float = 95.0) -> DataFrame:
    """When each quota sat at its limit: runs of consecutive samples with ``limit`` percent used or more.

    A run also ends at the quota's reset.
    """
    near = _with_neighbours(samples)
    inside = Window.partitionBy(*SERIES, "day").orderBy("s")
    goes_on = (F.col("before.used_percent") >= limit) & F.coalesce(F.col("s.ts") < F.col("before.resets_at"), F.lit(True))
    at_limit = near.where(F.col("s.used_percent") >= limit).withColumn("starts", 1 - F.coalesce(goes_on, F.lit(False)).cast("int"))
    # Part 0 of a day goes on with the last run of an earlier day.
    parts = at_limit.withColumn("part", F.sum("starts").over(inside)).groupBy(*SERIES, "day", "part").agg(
        F.min("s.ts").alias("started_at"), F.max(F.struct("s", "after")).alias("last"), F.count("*").alias("n"), F.max("s.used_percent").alias("peak"))
    number = F.sum(F.least("part", F.lit(1))).over(Window.partitionBy(*SERIES).orderBy("day", "part"))
    return parts.withColumn("episode_no", number.cast("int")).groupBy(*SERIES, "episode_no").agg(
        F.min("started_at").alias("started_at"), F.max("last").alias("last"), F.sum("n").alias("sample_count"), F.max("peak").alias("peak_used")
    ).select(*SERIES, "episode_no", "started_at", F.col("last.s.ts").alias("last_seen_at"),
             F.least("last.s.resets_at", "last.after.ts").alias("ended_at"), "sample_count", "peak_used")


def quota_forecast(samples: DataFrame) -> DataFrame:
    """Which quotas run out before they reset, if use goes on as it did since the last reset.

    One row per series: its last sample, the ``pace`` in percentage points per hour, the ``hours_left`` until all is used
    (null when use doesn't grow) and ``runs_out``. A reset lies before the first sample at or after the ``resets_at`` of the one before.
    """
    near = _with_neighbours(samples)
    series = near.groupBy(*SERIES).agg(F.max("s").alias("last"), F.coalesce(F.max(F.when(F.col("s.ts") >= F.col("before.resets_at"), F.col("s"))), F.min("s")).alias("start"))
    hours = (F.unix_micros("last.ts") - F.unix_micros("start.ts")) / 3.6e9
    left = F.when(F.col("used_percent") >= 100, F.lit(0.0)).when(F.col("pace") > 0, (100 - F.col("used_percent")) / F.col("pace"))
    until_reset = (F.unix_micros("resets_at") - F.unix_micros("ts")) / 3.6e9
    paced = series.select(*SERIES, "last.ts", "last.used_percent", "last.resets_at", F.when(hours > 0, (F.col("last.used_percent") - F.col("start.used_percent")) / hours).alias("pace"))
    return paced.withColumn("hours_left", left).withColumn("runs_out", F.col("hours_left").isNotNull() & F.coalesce(F.col("hours_left") < until_reset, F.lit(True)))
