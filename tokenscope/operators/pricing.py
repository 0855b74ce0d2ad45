"""Price map to rate rows, and per-row cost attribution.

Rates are USD per million tokens. Row costs are computed as exact decimals
(tokens x rate) and converted to dollars only at the end, so sums over billions
of rows do not accumulate floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATE_TYPE = "decimal(12,6)"
RATE_COLUMNS = ("input_1m", "cached_1m", "output_1m")


def price_table(price_list: DataFrame) -> DataFrame:
    """One rate row per (provider_id, model_name) of the configured price map.

    The key splits at its first colon and both halves are lower-cased; keys with no
    colon are skipped; for a repeated pair the lowest ``entry_no`` wins whole; a
    missing rate is 0.
    """
    key = F.col("price_key")
    parts = price_list.where(key.contains(":")).select(
        "entry_no",
        F.lower(F.substring_index(key, ":", 1)).alias("provider_id"),
        F.lower(F.expr("substr(price_key, instr(price_key, ':') + 1)")).alias("model_name"),
        *[F.coalesce(F.col(c).cast(RATE_TYPE), F.lit(0).cast(RATE_TYPE)).alias(c) for c in RATE_COLUMNS],
    )
    first = parts.groupBy("provider_id", "model_name").agg(
        F.min_by(F.struct(*RATE_COLUMNS), F.col("entry_no")).alias("r")
    )
    return first.select("provider_id", "model_name", *[F.col(f"r.{c}").alias(c) for c in RATE_COLUMNS])


def price_search(prices: DataFrame, search: str = "") -> DataFrame:
    """Rate rows whose ``provider:model`` key contains ``search`` (case ignored), ranked by key."""
    keyed = prices.withColumn("key", F.concat_ws(":", "provider_id", "model_name"))
    if search:
        keyed = keyed.where(F.lower("key").contains(search.lower()))
    # The price map is configuration, bounded in size, so one ordered window is fine.
    w = Window.orderBy("key")
    return keyed.select(
        F.row_number().over(w).cast("int").alias("position"), "key", "provider_id", "model_name",
        *RATE_COLUMNS,
    )


def billable_input(provider: Column, input_tokens: Column, cached_tokens: Column,
                   gross_input_providers: tuple[str, ...] = ("codex",)) -> Column:
    """Input tokens that are billed at the input rate.

    Providers in ``gross_input_providers`` report input that still includes the
    cached part, so it is netted out (never below 0).
    """
    if not gross_input_providers:
        return input_tokens
    return F.when(
        F.lower(provider).isin(*gross_input_providers),
        F.greatest(input_tokens - cached_tokens, F.lit(0).cast("long")),
    ).otherwise(input_tokens)


def with_rates(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach rates to usage rows by lower-cased provider and model; unpriced rows get 0.

    No broadcast hint is given on purpose: the planner broadcasts the rate table only
    while its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (and
    adaptive execution re-checks the real size at run time); a price map that ever
    grew past it would be joined by shuffle instead.
    """
    p = prices.select(
        F.col("provider_id").alias("_p_provider"), F.col("model_name").alias("_p_model"), *RATE_COLUMNS
    )
    joined = usage.join(
        p,
        (F.lower(usage["provider_id"]) == p["_p_provider"]) & (F.lower(usage["model_name"]) == p["_p_model"]),
        "left",
    ).drop("_p_provider", "_p_model")
    zero = F.lit(0).cast(RATE_TYPE)
    return joined.select(
        *[F.col(c) for c in usage.columns if c not in RATE_COLUMNS],
        *[F.coalesce(F.col(c), zero).alias(c) for c in RATE_COLUMNS],
    )


def with_cost_units(usage: DataFrame, prices: DataFrame,
                    gross_input_providers: tuple[str, ...] = ("codex",)) -> DataFrame:
    """Usage with ``billable_input_tokens`` and exact cost in micro-dollars per kind.

    ``*_units`` columns are tokens x rate as decimals; divide by 1e6 for dollars.
    """
    rated = with_rates(usage, prices)
    tok = "decimal(20,0)"
    billable = billable_input(F.col("provider_id"), F.col("input_tokens"), F.col("cached_tokens"),
                              gross_input_providers)
    rated = rated.withColumn("billable_input_tokens", billable)
    return rated.withColumns({
        "input_units": F.col("billable_input_tokens").cast(tok) * F.col("input_1m"),
        "cached_units": F.col("cached_tokens").cast(tok) * F.col("cached_1m"),
        "output_units": F.col("output_tokens").cast(tok) * F.col("output_1m"),
    }).drop(*RATE_COLUMNS)


def dollars(units: Column) -> Column:
    """Micro-dollar units (tokens x USD per million) as US dollars."""
    return units.cast("double") / F.lit(1_000_000.0)


def priced_usage(usage: DataFrame, prices: DataFrame,
                 gross_input_providers: tuple[str, ...] = ("codex",)) -> DataFrame:
    """Every usage row with its billable input and its input, cached, output and total cost."""
    u = with_cost_units(usage, prices, gross_input_providers)
    return u.select(
        "id", "provider_id", "model_name", "billable_input_tokens",
        dollars(F.col("input_units")).alias("input_cost"),
        dollars(F.col("cached_units")).alias("cached_cost"),
        dollars(F.col("output_units")).alias("output_cost"),
        dollars(F.col("input_units") + F.col("cached_units") + F.col("output_units")).alias("estimated_cost"),
    )
