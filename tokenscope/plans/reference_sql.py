"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state directly.

Each constant computes one query's result from the stored tables, registered as
views under their table names. The tests run both and compare; the SQL shares no
code with the DataFrame jobs. Costs are exact decimals (tokens x rate) turned into
dollars after summing, as the jobs do.
"""

from __future__ import annotations

PRICES_CTE = """
price_parts AS (
    SELECT entry_no,
           lower(substr(price_key, 1, strpos(price_key, ':') - 1)) AS provider_id,
           lower(substr(price_key, strpos(price_key, ':') + 1)) AS model_name,
           coalesce(CAST(input_1m AS DECIMAL(12,6)), 0) AS input_1m,
           coalesce(CAST(cached_1m AS DECIMAL(12,6)), 0) AS cached_1m,
           coalesce(CAST(output_1m AS DECIMAL(12,6)), 0) AS output_1m
    FROM price_list WHERE strpos(price_key, ':') > 0
),
prices AS (
    SELECT provider_id, model_name, input_1m, cached_1m, output_1m FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_id, model_name ORDER BY entry_no) AS rn
        FROM price_parts) WHERE rn = 1
)"""

PRICED_CTE = PRICES_CTE + """,
priced AS (
    SELECT u.*,
           CASE WHEN lower(u.provider_id) = 'codex' THEN greatest(u.input_tokens - u.cached_tokens, 0)
                ELSE u.input_tokens END AS billable_input_tokens,
           CAST(CASE WHEN lower(u.provider_id) = 'codex' THEN greatest(u.input_tokens - u.cached_tokens, 0)
                ELSE u.input_tokens END AS DECIMAL(20,0)) * coalesce(p.input_1m, 0) AS in_units,
           CAST(u.cached_tokens AS DECIMAL(20,0)) * coalesce(p.cached_1m, 0) AS ca_units,
           CAST(u.output_tokens AS DECIMAL(20,0)) * coalesce(p.output_1m, 0) AS out_units
    FROM token_usage u
    LEFT JOIN prices p ON lower(u.provider_id) = p.provider_id AND lower(u.model_name) = p.model_name
)"""


def _report(bucket: str, where: str = "") -> str:
    return f"""WITH {PRICED_CTE}
SELECT {bucket} AS bucket,
       CAST(sum(billable_input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       CAST(sum(cached_tokens) AS BIGINT) AS cached_tokens,
       CAST(sum(reasoning_tokens) AS BIGINT) AS reasoning_tokens,
       CAST(sum(thoughts_tokens) AS BIGINT) AS thoughts_tokens,
       CAST(sum(tool_tokens) AS BIGINT) AS tool_tokens,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(in_units + ca_units + out_units) AS DOUBLE) / 1e6 AS estimated_cost,
       CAST(sum(in_units) AS DOUBLE) / 1e6 AS input_cost,
       CAST(sum(out_units) AS DOUBLE) / 1e6 AS output_cost,
       CAST(sum(ca_units) AS DOUBLE) / 1e6 AS cached_cost
FROM priced {where}
GROUP BY 1 ORDER BY 1"""


UTC_DAY = "strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d')"
UTC_HOUR = "strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H')"

PRICE_TABLE_SQL = f"WITH {PRICES_CTE} SELECT * FROM prices ORDER BY provider_id, model_name"

PRICE_SEARCH_SQL = f"""WITH {PRICES_CTE}
SELECT CAST(row_number() OVER (ORDER BY provider_id || ':' || model_name) AS INTEGER) AS position,
       provider_id || ':' || model_name AS key, provider_id, model_name, input_1m, cached_1m, output_1m
FROM prices WHERE strpos(lower(provider_id || ':' || model_name), lower('GPT-6')) > 0
ORDER BY key"""

PRICED_USAGE_SQL = f"""WITH {PRICED_CTE}
SELECT id, provider_id, model_name, billable_input_tokens,
       CAST(in_units AS DOUBLE) / 1e6 AS input_cost,
       CAST(ca_units AS DOUBLE) / 1e6 AS cached_cost,
       CAST(out_units AS DOUBLE) / 1e6 AS output_cost,
       CAST(in_units + ca_units + out_units AS DOUBLE) / 1e6 AS estimated_cost
FROM priced"""

USAGE_BY_PROVIDER_SQL = _report("provider_id")
USAGE_BY_MODEL_SQL = _report("model_name")
USAGE_BY_SESSION_SQL = _report("session_id")
USAGE_BY_DAY_SQL = _report(UTC_DAY)
USAGE_BY_HOUR_SQL = _report(UTC_HOUR)
RECENT_USAGE_BY_HOUR_SQL = _report(
    UTC_HOUR,
    "WHERE ts >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-01 00:00:01+00'")

DAILY_COST_BY_MODEL_SQL = f"""WITH {PRICED_CTE}
SELECT {UTC_DAY} AS day, provider_id, model_name,
       CAST(sum(billable_input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       CAST(sum(cached_tokens) AS BIGINT) AS cached_tokens,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(in_units + ca_units + out_units) AS DOUBLE) / 1e6 AS estimated_cost
FROM priced GROUP BY 1, 2, 3"""

PROVIDER_SHARE_SQL = f"""WITH {PRICED_CTE},
per AS (SELECT provider_id, CAST(sum(total_tokens) AS BIGINT) AS tokens,
               CAST(sum(in_units + ca_units + out_units) AS DOUBLE) / 1e6 AS cost
        FROM priced GROUP BY 1),
base AS (SELECT unnest(['claude', 'codex', 'copilot', 'gemini']) AS provider_id),
rows AS (SELECT b.provider_id, coalesce(p.tokens, 0) AS tokens, coalesce(p.cost, 0.0) AS cost
         FROM base b LEFT JOIN per p USING (provider_id))
SELECT provider_id, tokens, cost,
       CASE WHEN sum(tokens) OVER () <> 0 THEN tokens * 100.0 / sum(tokens) OVER () END AS token_percent,
       CAST(sum(tokens) OVER () AS BIGINT) AS all_tokens, sum(cost) OVER () AS all_cost
FROM rows ORDER BY provider_id"""

PROVIDER_SERIES_SQL = f"""
SELECT {UTC_DAY} AS bucket,
       CAST(coalesce(sum(total_tokens) FILTER (WHERE provider_id = 'claude'), 0) AS BIGINT) AS claude,
       CAST(coalesce(sum(total_tokens) FILTER (WHERE provider_id = 'codex'), 0) AS BIGINT) AS codex,
       CAST(coalesce(sum(total_tokens) FILTER (WHERE provider_id = 'copilot'), 0) AS BIGINT) AS copilot,
       CAST(coalesce(sum(total_tokens) FILTER (WHERE provider_id = 'gemini'), 0) AS BIGINT) AS gemini
FROM token_usage WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

KIND_SERIES_SQL = f"""
SELECT {UTC_DAY} AS bucket,
       CAST(sum(CASE WHEN lower(provider_id) = 'codex' THEN greatest(input_tokens - cached_tokens, 0)
                     ELSE input_tokens END) AS BIGINT) AS input,
       CAST(sum(output_tokens) AS BIGINT) AS output,
       CAST(sum(cached_tokens) AS BIGINT) AS cached,
       CAST(sum(reasoning_tokens + thoughts_tokens) AS BIGINT) AS reasoning,
       CAST(sum(tool_tokens) AS BIGINT) AS tool
FROM token_usage WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

KIND_BREAKDOWN_SQL = f"""WITH {PRICED_CTE},
t AS (SELECT sum(billable_input_tokens) AS i, sum(output_tokens) AS o, sum(cached_tokens) AS c,
             sum(reasoning_tokens + thoughts_tokens) AS r, sum(tool_tokens) AS tl,
             CAST(sum(in_units) AS DOUBLE) / 1e6 AS ci, CAST(sum(out_units) AS DOUBLE) / 1e6 AS co,
             CAST(sum(ca_units) AS DOUBLE) / 1e6 AS cc FROM priced),
k AS (SELECT 'Input' AS kind, i AS tokens, ci AS cost FROM t UNION ALL
      SELECT 'Output', o, co FROM t UNION ALL SELECT 'Cached', c, cc FROM t UNION ALL
      SELECT 'Reasoning', r, 0.0 FROM t UNION ALL SELECT 'Tool', tl, 0.0 FROM t)
SELECT kind, CAST(tokens AS BIGINT) AS tokens, coalesce(cost, 0.0) AS cost,
       tokens / sum(tokens) OVER () AS share
FROM k WHERE tokens > 0"""

TOP_MODELS_SQL = """
WITH pairs AS (SELECT provider_id, model_name, CAST(sum(total_tokens) AS BIGINT) AS total_tokens
               FROM token_usage GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_tokens DESC, provider_id, model_name) AS INTEGER) AS rank
           FROM pairs),
top AS (SELECT * FROM ranked WHERE rank <= 15)
SELECT rank, provider_id, model_name, total_tokens,
       CASE WHEN count(*) OVER (PARTITION BY model_name) > 1 THEN provider_id || ': ' || model_name
            ELSE model_name END AS label
FROM top ORDER BY rank"""

TOP_SESSIONS_BY_COST_SQL = f"""WITH {PRICED_CTE},
per AS (SELECT session_id, CAST(sum(in_units + ca_units + out_units) AS DOUBLE) / 1e6 AS estimated_cost,
               CAST(sum(total_tokens) AS BIGINT) AS total_tokens, min(ts) AS first_ts, max(ts) AS last_ts
        FROM priced GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY estimated_cost DESC, session_id) AS INTEGER) AS rank FROM per)
SELECT r.rank, r.session_id, s.provider_id, s.project_name, s.model_name, r.total_tokens, r.estimated_cost,
       r.first_ts, r.last_ts
FROM ranked r LEFT JOIN agent_sessions s ON s.id = r.session_id
WHERE r.rank <= 20 ORDER BY r.rank"""

PROJECTS_CTE = """
proj AS (
    SELECT id AS session_id,
           (project_name = 'repo' OR lower(project_path) LIKE '%/repo') AS folded,
           project_path, project_name
    FROM agent_sessions WHERE project_path IS NOT NULL
),
uwp AS (
    SELECT u.id, u.session_id, u.provider_id, u.model_name, u.total_tokens,
           CASE WHEN p.folded THEN 'repo' ELSE p.project_path END AS project_key,
           CASE WHEN p.folded THEN 'Multiple Repos' ELSE p.project_path END AS project_path,
           CASE WHEN p.folded THEN 'repo' ELSE p.project_name END AS project_name
    FROM token_usage u JOIN proj p ON u.session_id = p.session_id
)"""

USAGE_WITH_PROJECT_SQL = f"""WITH {PROJECTS_CTE}
SELECT id, session_id, provider_id, project_key, project_path, project_name, total_tokens FROM uwp"""

PROJECT_USAGE_SQL = f"""WITH {PROJECTS_CTE},
g AS (SELECT project_key, any_value(project_path) AS project_path, min(project_name) AS project_name,
             CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(count(DISTINCT session_id) AS BIGINT) AS session_count
      FROM uwp GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_tokens DESC, project_key) AS INTEGER) AS rank,
             sum(total_tokens) OVER () AS all_tokens FROM g)
SELECT rank, project_key, project_path, project_name,
       coalesce(project_name,
                list_filter(string_split_regex(project_path, '[/\\\\]'), lambda x: x <> '')[-1], 'unknown') AS display_name,
       total_tokens, session_count,
       CASE WHEN all_tokens <> 0 THEN total_tokens / all_tokens END AS share
FROM r WHERE rank BETWEEN 1 AND 10 ORDER BY rank"""

PROJECT_TOTALS_SQL = f"""WITH {PROJECTS_CTE}
SELECT CAST(count(DISTINCT project_key) AS BIGINT) AS project_count,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens FROM uwp"""

PROJECT_MODEL_COST_SQL = f"""WITH {PRICED_CTE}, {PROJECTS_CTE}
SELECT w.project_key, w.provider_id, w.model_name, CAST(sum(w.total_tokens) AS BIGINT) AS total_tokens,
       CAST(sum(p.in_units + p.ca_units + p.out_units) AS DOUBLE) / 1e6 AS estimated_cost,
       CAST(count(DISTINCT w.session_id) AS BIGINT) AS session_count
FROM uwp w JOIN priced p ON p.id = w.id GROUP BY 1, 2, 3"""

LIST_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_seen_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, provider_id, external_session_id, model_name, project_path, project_name, created_at,
       last_seen_at, metadata
FROM agent_sessions ORDER BY rank"""

ACTIVITY_SUMMARY_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM agent_sessions) AS session_count,
       (SELECT CAST(count(DISTINCT model_name) AS BIGINT) FROM token_usage) AS model_count,
       (SELECT CAST(CASE WHEN count(*) FILTER (WHERE enabled) > 0 THEN count(*) FILTER (WHERE enabled)
                    ELSE count(*) END AS BIGINT) FROM provider_settings) AS enabled_providers,
       (SELECT created_at FROM agent_sessions WHERE last_seen_at IS NOT NULL
        ORDER BY last_seen_at, id LIMIT 1) AS active_from"""

COMBINED_QUOTA_HISTORY_SQL = """
SELECT id, account_id, provider_id, quota_name, source, ts, used_percent, remaining_percent,
       window_minutes, resets_at, raw_data FROM quota_samples
UNION ALL
SELECT id, account_id, provider_id, quota_name, 'archive', ts, used_percent, remaining_percent,
       window_minutes, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR) FROM quota_hourly"""

LATEST_QUOTAS_SQL = """
SELECT account_id, provider_id, quota_name, id, source, ts, used_percent, remaining_percent,
       window_minutes, resets_at, raw_data
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, provider_id, quota_name ORDER BY ts DESC, id) AS rn
      FROM quota_samples) WHERE rn = 1"""

DOWNSAMPLE_QUOTAS_SQL = f"""WITH h AS ({COMBINED_QUOTA_HISTORY_SQL}),
b AS (SELECT greatest(1, (max(epoch_us(ts) // 1000000) - min(epoch_us(ts) // 1000000)) // 200) AS width FROM h)
SELECT account_id, provider_id, quota_name,
       to_timestamp((epoch_us(ts) // 1000000 // width) * width) AS ts,
       min(source) AS source, avg(used_percent) AS used_percent, avg(remaining_percent) AS remaining_percent,
       max(window_minutes) AS window_minutes, max(resets_at) AS resets_at, CAST(count(*) AS BIGINT) AS point_count
FROM h, b GROUP BY account_id, provider_id, quota_name, epoch_us(ts) // 1000000 // width, width"""

ARCHIVE_QUOTAS_SQL = """
SELECT account_id || ':' || provider_id || ':' || quota_name || ':' || CAST(epoch_us(ts) // 3600000000 AS VARCHAR) AS id,
       account_id, provider_id, quota_name, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS ts,
       avg(used_percent) AS used_percent, avg(remaining_percent) AS remaining_percent,
       max(window_minutes) AS window_minutes, CAST(count(*) AS BIGINT) AS point_count
FROM quota_samples WHERE ts < TIMESTAMPTZ '2026-12-02 00:30:00+00'
GROUP BY account_id, provider_id, quota_name, epoch_us(ts) // 3600000000"""

EXPIRE_QUOTAS_SQL = "SELECT * FROM quota_samples WHERE ts >= TIMESTAMPTZ '2026-12-02 00:30:00+00'"

QUOTA_RETENTION_SQL = f"""WITH r AS ({ARCHIVE_QUOTAS_SQL})
SELECT coalesce(a.id, r.id) AS id, coalesce(a.account_id, r.account_id) AS account_id,
       coalesce(a.provider_id, r.provider_id) AS provider_id, coalesce(a.quota_name, r.quota_name) AS quota_name,
       coalesce(a.ts, r.ts) AS ts,
       CASE WHEN a.id IS NOT NULL AND r.id IS NOT NULL
            THEN (a.used_percent * a.point_count + r.used_percent * r.point_count) / (a.point_count + r.point_count)
            WHEN a.id IS NOT NULL THEN a.used_percent ELSE r.used_percent END AS used_percent,
       CASE WHEN a.id IS NOT NULL THEN a.remaining_percent ELSE r.remaining_percent END AS remaining_percent,
       CASE WHEN a.id IS NOT NULL THEN a.window_minutes ELSE r.window_minutes END AS window_minutes,
       CAST(coalesce(a.point_count, 0) + coalesce(r.point_count, 0) AS BIGINT) AS point_count
FROM quota_hourly a FULL OUTER JOIN r ON a.id = r.id"""

REPAIR_CACHED_INPUT_SQL = """
SELECT * REPLACE (CASE WHEN cached_tokens > 0 THEN greatest(input_tokens - cached_tokens, 0)
                       ELSE input_tokens END AS input_tokens) FROM token_usage"""

RECOMPUTE_TOTALS_SQL = """
SELECT * REPLACE (input_tokens + output_tokens + cached_tokens + reasoning_tokens + thoughts_tokens
                  + tool_tokens AS total_tokens) FROM token_usage"""

APPEND_USAGE_SQL = """
SELECT * FROM token_usage
UNION ALL
SELECT * EXCLUDE (offer_seq, rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.provider_id, b.session_id, b.external_event_id ORDER BY b.offer_seq) AS rn
    FROM usage_batch b
    WHERE NOT EXISTS (SELECT 1 FROM token_usage t WHERE t.provider_id = b.provider_id
                      AND t.session_id = b.session_id AND t.external_event_id = b.external_event_id)
) WHERE rn = 1"""

SOURCE_HEALTH_SQL = """
WITH g AS (
    SELECT account_id, provider_id,
           max(ts) FILTER (WHERE operation = 'sync' AND ok) AS last_sync_ok,
           arg_max(parse_failures, (ts, run_id)) FILTER (WHERE operation = 'sync' AND ok) AS sync_failures,
           max(ts) FILTER (WHERE operation = 'probe') AS last_probe_attempt,
           max(ts) FILTER (WHERE operation = 'probe' AND ok) AS last_probe_ok,
           arg_max(error, (ts, run_id)) FILTER (WHERE NOT ok) AS err,
           max((ts, run_id)) FILTER (WHERE NOT ok) AS last_fail,
           max((ts, run_id)) FILTER (WHERE ok) AS last_ok
    FROM sync_runs GROUP BY 1, 2)
SELECT g.account_id, g.provider_id, p.enabled, g.last_sync_ok, CAST(g.sync_failures AS BIGINT) AS sync_failures,
       g.last_probe_attempt, g.last_probe_ok,
       CASE WHEN g.last_fail IS NOT NULL AND (g.last_ok IS NULL OR g.last_fail > g.last_ok) THEN g.err END AS last_error,
       coalesce(p.enabled, false) AND (g.last_sync_ok IS NULL
           OR TIMESTAMPTZ '2027-01-01 00:00:00+00' - g.last_sync_ok >= to_minutes(p.scan_interval_minutes)) AS sync_due,
       coalesce(p.enabled, false) AND (g.last_probe_ok IS NULL
           OR TIMESTAMPTZ '2027-01-01 00:00:00+00' - g.last_probe_ok >= to_minutes(p.probe_interval_minutes)) AS probe_due
FROM g LEFT JOIN provider_settings p USING (provider_id)"""


def _raw_counter(field: str) -> str:
    """A counter re-read from raw JSON like a SQL integer cast; null when missing or not JSON."""
    path = f"'$.{field}'"
    t = f"(CASE WHEN json_valid(raw_data) THEN json_type(raw_data, {path}) END)"
    text = f"json_extract_string(raw_data, {path})"
    return f"""(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(trunc(CAST({text} AS DOUBLE)) AS BIGINT)
             WHEN {t} = 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN 1 ELSE 0 END
             WHEN {t} = 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract({text}, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0)
             WHEN {t} IN ('OBJECT', 'ARRAY') THEN 0 END)"""


def _restore(source: str) -> str:
    return f"""WITH s AS ({source}),
r AS (SELECT * REPLACE (
        CASE WHEN provider_id = 'claude' THEN coalesce({_raw_counter('input_tokens')}, input_tokens)
             ELSE input_tokens END AS input_tokens,
        CASE WHEN provider_id = 'claude' THEN coalesce({_raw_counter('reasoning_tokens')}, 0)
             ELSE reasoning_tokens END AS reasoning_tokens,
        CASE WHEN provider_id = 'claude' THEN coalesce({_raw_counter('thoughts_tokens')}, 0)
             ELSE thoughts_tokens END AS thoughts_tokens) FROM s)
SELECT * REPLACE (CASE WHEN provider_id = 'claude' THEN input_tokens + output_tokens + cached_tokens
                       + reasoning_tokens + thoughts_tokens + tool_tokens ELSE total_tokens END AS total_tokens)
FROM r"""


RESTORE_FROM_RAW_SQL = _restore("SELECT * FROM token_usage")
USAGE_BACKFILL_SQL = _restore(
    "SELECT * REPLACE (input_tokens + output_tokens + cached_tokens + reasoning_tokens + thoughts_tokens"
    " + tool_tokens AS total_tokens) FROM (" + REPAIR_CACHED_INPUT_SQL + ")")


ROLLUP_FAMILIES_SQL = f"""WITH latest AS ({LATEST_QUOTAS_SQL}),
g AS (SELECT *, CASE WHEN contains(lower(quota_name), 'flash-lite') THEN 'flash-lite'
                     WHEN contains(lower(quota_name), 'flash') THEN 'flash'
                     WHEN contains(lower(quota_name), 'pro') THEN 'pro' END AS family
      FROM latest WHERE provider_id = 'gemini' AND used_percent IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id, family ORDER BY used_percent DESC, quota_name) AS rn
      FROM g WHERE family IS NOT NULL)
SELECT account_id, family AS quota_name,
       CAST(CASE family WHEN 'pro' THEN 1 WHEN 'flash' THEN 2 ELSE 3 END AS INTEGER) AS family_order,
       quota_name AS source_quota, ts, used_percent, remaining_percent, window_minutes, resets_at
FROM r WHERE rn = 1"""

_VISIBLE_CTE = f"""latest AS ({LATEST_QUOTAS_SQL}),
fam AS (SELECT *, CASE WHEN contains(lower(quota_name), 'flash-lite') THEN 'flash-lite'
                       WHEN contains(lower(quota_name), 'flash') THEN 'flash'
                       WHEN contains(lower(quota_name), 'pro') THEN 'pro' END AS family
        FROM latest WHERE provider_id = 'gemini' AND used_percent IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY account_id, family ORDER BY used_percent DESC, quota_name) AS rn
         FROM fam WHERE family IS NOT NULL),
visible AS (
    SELECT account_id, provider_id, quota_name, ts, used_percent, remaining_percent, window_minutes, resets_at, raw_data
    FROM latest
    WHERE (provider_id = 'copilot' AND (contains(quota_name, 'premium_interactions')
               OR contains(quota_name, 'premium-interactions') OR contains(quota_name, 'weekly')))
       OR (provider_id = 'claude' AND quota_name IN ('weekly', '5h'))
       OR provider_id = 'codex'
    UNION ALL
    SELECT account_id, 'gemini', family, ts, used_percent, remaining_percent, window_minutes, resets_at, raw_data
    FROM best WHERE rn = 1)"""

VISIBLE_QUOTAS_SQL = f"WITH {_VISIBLE_CTE} SELECT * FROM visible"

QUOTA_ALERTS_SQL = f"""WITH {_VISIBLE_CTE},
k AS (SELECT *, CASE WHEN coalesce(used_percent, 0) >= 95 THEN 'crit'
                     WHEN coalesce(used_percent, 0) >= 70 THEN 'warn' END AS cls FROM visible),
a AS (SELECT account_id, CAST(count(*) FILTER (WHERE cls = 'crit') AS BIGINT) AS crit_count,
             CAST(count(*) FILTER (WHERE cls = 'warn') AS BIGINT) AS warn_count
      FROM k WHERE cls IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.crit_count, a.warn_count,
       CASE WHEN a.crit_count > 0 THEN 'crit' ELSE 'warn' END AS alert_class,
       list_slice(list(k.provider_id || ':' || k.quota_name ORDER BY k.provider_id, k.quota_name), 1, 3) AS first_items
FROM a JOIN k ON k.account_id = a.account_id AND k.cls = CASE WHEN a.crit_count > 0 THEN 'crit' ELSE 'warn' END
GROUP BY a.account_id, a.crit_count, a.warn_count"""

PROVIDER_STATUS_SQL = f"""WITH {_VISIBLE_CTE},
w AS (SELECT account_id, provider_id, max(coalesce(used_percent, 0.0)) AS w FROM visible GROUP BY 1, 2),
grid AS (SELECT a.account_id, p.provider_id, p.enabled
         FROM (SELECT DISTINCT account_id FROM quota_samples) a CROSS JOIN provider_settings p),
r AS (SELECT g.account_id, g.provider_id, g.enabled, coalesce(w.w, 0.0) AS worst_used
      FROM grid g LEFT JOIN w ON w.account_id = g.account_id AND w.provider_id = g.provider_id),
m AS (SELECT *, max(worst_used) OVER (PARTITION BY account_id) AS account_worst FROM r)
SELECT account_id, provider_id, enabled, worst_used,
       CASE WHEN worst_used >= 95 THEN 'crit' WHEN worst_used >= 70 THEN 'warn' ELSE 'ok' END AS severity,
       account_worst,
       CASE WHEN account_worst >= 95 THEN 'crit' WHEN account_worst >= 70 THEN 'warn' ELSE 'ok' END AS account_severity
FROM m"""


QUOTA_CARDS_SQL = f"""WITH {_VISIBLE_CTE},
c AS (SELECT *, lower(quota_name) AS lq,
             CASE WHEN json_valid(raw_data) AND json_type(raw_data, '$.entitlement_requests')
                       IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                  THEN CAST(json_extract_string(raw_data, '$.entitlement_requests') AS DOUBLE) END AS lim
      FROM visible),
w AS (SELECT *, coalesce(window_minutes,
             CASE WHEN provider_id = 'codex' AND lq = 'secondary' THEN 10080
                  WHEN provider_id = 'codex' AND lq = 'primary' THEN 300
                  WHEN provider_id = 'copilot' AND (contains(lq, 'premium_interactions')
                       OR contains(lq, 'premium-interactions')) THEN 43200
                  WHEN contains(lq, 'month') THEN 43200 WHEN contains(lq, 'week') THEN 10080
                  WHEN contains(lq, 'day') THEN 1440 WHEN contains(lq, 'hour') OR contains(lq, 'hr') THEN 60
                  WHEN contains(lq, 'session') THEN 0 END) AS win FROM c)
SELECT account_id, provider_id, quota_name,
       CAST(row_number() OVER (PARTITION BY account_id, provider_id ORDER BY
            CASE WHEN provider_id IN ('codex', 'copilot') THEN -coalesce(win, -1)
                 WHEN provider_id = 'claude' THEN CASE quota_name WHEN 'weekly' THEN 0 WHEN '5h' THEN 1 ELSE 99 END
                 WHEN provider_id = 'gemini' THEN CASE quota_name WHEN 'pro' THEN 1 WHEN 'flash' THEN 2
                                                                  WHEN 'flash-lite' THEN 3 END END NULLS LAST,
            quota_name) AS INTEGER) AS position,
       CASE WHEN provider_id = 'copilot' AND (contains(quota_name, 'premium_interactions')
                 OR contains(quota_name, 'premium-interactions') OR contains(quota_name, 'monthly')) THEN 'Monthly'
            WHEN provider_id = 'copilot' AND contains(quota_name, 'weekly') THEN 'Weekly'
            WHEN provider_id = 'codex' AND quota_name = 'primary' THEN '5 hours'
            WHEN provider_id = 'codex' AND quota_name = 'secondary' THEN 'Weekly'
            WHEN provider_id = 'gemini' AND quota_name = 'pro' THEN 'Pro'
            WHEN provider_id = 'gemini' AND quota_name = 'flash' THEN 'Flash'
            WHEN provider_id = 'gemini' AND quota_name = 'flash-lite' THEN 'Flash-Lite'
            WHEN provider_id = 'claude' AND quota_name = 'weekly' THEN 'Weekly'
            WHEN provider_id = 'claude' AND quota_name = '5h' THEN '5h'
            ELSE quota_name END AS label,
       used_percent,
       CASE WHEN coalesce(used_percent, 0) >= 95 THEN 'crit' WHEN coalesce(used_percent, 0) >= 70 THEN 'warn'
            ELSE 'ok' END AS severity,
       CASE WHEN provider_id = 'copilot' AND lim > 0
            THEN CAST(round(lim * coalesce(used_percent, 0) / 100.0) AS BIGINT) END AS requests_used,
       resets_at
FROM w"""


_LABEL = """CASE WHEN provider_id = 'copilot' AND (contains(quota_name, 'premium_interactions')
                 OR contains(quota_name, 'premium-interactions') OR contains(quota_name, 'monthly')) THEN 'Monthly'
            WHEN provider_id = 'copilot' AND contains(quota_name, 'weekly') THEN 'Weekly'
            WHEN provider_id = 'codex' AND quota_name = 'primary' THEN '5 hours'
            WHEN provider_id = 'codex' AND quota_name = 'secondary' THEN 'Weekly'
            WHEN provider_id = 'gemini' AND quota_name = 'pro' THEN 'Pro'
            WHEN provider_id = 'gemini' AND quota_name = 'flash' THEN 'Flash'
            WHEN provider_id = 'gemini' AND quota_name = 'flash-lite' THEN 'Flash-Lite'
            WHEN provider_id = 'claude' AND quota_name = 'weekly' THEN 'Weekly'
            WHEN provider_id = 'claude' AND quota_name = '5h' THEN '5h'
            ELSE quota_name END"""


def _series(history: str, tie: str) -> str:
    """Chart series over a history: Gemini families per timestamp, per-provider filters, labels."""
    return f"""WITH h AS ({history}),
gf AS (SELECT *, CASE WHEN contains(lower(quota_name), 'flash-lite') THEN 'flash-lite'
                      WHEN contains(lower(quota_name), 'flash') THEN 'flash'
                      WHEN contains(lower(quota_name), 'pro') THEN 'pro' END AS family
       FROM h WHERE provider_id = 'gemini' AND used_percent IS NOT NULL),
gb AS (SELECT *, row_number() OVER (PARTITION BY account_id, ts, family ORDER BY used_percent DESC, quota_name) AS rn
       FROM gf WHERE family IS NOT NULL),
r AS (SELECT account_id, 'gemini' AS provider_id, ts, family AS quota_name, used_percent, {tie} AS tie
      FROM gb WHERE rn = 1
      UNION ALL
      SELECT account_id, provider_id, ts, quota_name, used_percent, {tie} AS tie FROM h
      WHERE (provider_id = 'claude' AND quota_name <> 'extra_usage')
         OR (provider_id = 'codex' AND source = 'active_probe') OR provider_id = 'copilot'),
l AS (SELECT *, {_LABEL} AS label FROM r)
SELECT account_id, provider_id, ts, label, arg_max_null(used_percent, tie) AS value FROM l GROUP BY 1, 2, 3, 4"""


QUOTA_SERIES_SQL = _series(COMBINED_QUOTA_HISTORY_SQL, "id")
QUOTA_HISTORY_CHART_SQL = _series(DOWNSAMPLE_QUOTAS_SQL, "quota_name")


_SESSION_LOG = """((provider_id = 'claude' AND regexp_matches(source_file, '/\\.claude/projects/(?:[^/]+/)*[^/]*\\.jsonl$'))
  OR (provider_id = 'codex' AND (regexp_matches(source_file, '/\\.codex/sessions/(?:[^/]+/)*[^/]*\\.jsonl$')
                                 OR regexp_matches(source_file, '/\\.codex/archived_sessions/[^/]*\\.jsonl$')))
  OR (provider_id = 'copilot' AND regexp_matches(source_file, '/\\.copilot/session-state/(?:[^/]+/)*events\\.jsonl$'))
  OR (provider_id = 'gemini'
      AND regexp_matches(source_file, '/\\.gemini/tmp/(?:[^/]+/)*chats/(?:[^/]+/)?[^/]*\\.jsonl?$')))"""

CHANGED_FILES_SQL = f"""WITH l AS (SELECT DISTINCT provider_id, source_file, size_bytes, mtime FROM log_files WHERE {_SESSION_LOG}),
m AS (SELECT DISTINCT source_file, size_bytes, mtime, parser_version FROM file_marks),
r AS (SELECT l.*, CASE WHEN m.source_file IS NULL THEN 'new'
                       WHEN l.size_bytes IS DISTINCT FROM m.size_bytes OR l.mtime IS DISTINCT FROM m.mtime THEN 'changed'
                       WHEN l.provider_id IN ('copilot', 'gemini')
                            AND (m.parser_version IS NULL OR m.parser_version <> 2) THEN 'parser' END AS reason
      FROM l LEFT JOIN m ON m.source_file = l.source_file)
SELECT provider_id, source_file, size_bytes, mtime, reason FROM r WHERE reason IS NOT NULL"""


QUOTA_HISTORY_SQL = f"""WITH h AS ({COMBINED_QUOTA_HISTORY_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY ts DESC, id) AS rn FROM h)
SELECT CAST(rn AS INTEGER) AS rank, id, account_id, provider_id, quota_name, source, ts, used_percent,
       remaining_percent, window_minutes, resets_at,
       CASE WHEN raw_data IS NULL OR raw_data = '' OR NOT json_valid(raw_data) THEN '{{}}' ELSE raw_data END AS raw_data
FROM r WHERE rn <= 1000 ORDER BY rn"""


NEXT_MANIFEST_SQL = f"""WITH changed AS ({CHANGED_FILES_SQL}),
l AS (SELECT DISTINCT provider_id, source_file, size_bytes, mtime FROM log_files WHERE {_SESSION_LOG}),
objs AS (SELECT source_file, line_no, json_extract_string(line, '$.timestamp') AS t
         FROM file_lines
         WHERE source_file IN (SELECT source_file FROM changed) AND NOT ends_with(source_file, '.json')
           AND json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.timestamp') = 'VARCHAR'),
line_last AS (SELECT source_file, arg_max(t, line_no) AS t FROM objs WHERE t <> '' GROUP BY 1),
docs AS (SELECT source_file, string_agg(line, chr(10) ORDER BY line_no) AS doc FROM file_lines
         WHERE source_file IN (SELECT source_file FROM changed) AND ends_with(source_file, '.json') GROUP BY 1),
msgs AS (SELECT source_file, m.generate_subscripts AS pos, m.msg FROM (
           SELECT source_file, unnest(CAST(json_extract(doc, '$.messages') AS JSON[])) AS msg,
                  generate_subscripts(CAST(json_extract(doc, '$.messages') AS JSON[]), 1) AS generate_subscripts
           FROM docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.messages') = 'ARRAY') m),
doc_last AS (SELECT source_file, arg_max(json_extract_string(msg, '$.timestamp'), pos) AS t FROM msgs
             WHERE json_type(msg, '$.timestamp') = 'VARCHAR' AND json_extract_string(msg, '$.timestamp') <> ''
             GROUP BY 1),
times AS (SELECT * FROM line_last UNION ALL SELECT * FROM doc_last),
marks AS (SELECT DISTINCT source_file, last_event_ts FROM file_marks)
SELECT l.provider_id, l.source_file, l.size_bytes, l.mtime,
       CAST(CASE WHEN l.provider_id IN ('copilot', 'gemini') THEN 2 END AS INTEGER) AS parser_version,
       CASE WHEN c.source_file IS NOT NULL THEN TRY_CAST(t.t AS TIMESTAMPTZ) ELSE m.last_event_ts END AS last_event_ts
FROM l LEFT JOIN changed c ON c.source_file = l.source_file
LEFT JOIN times t ON t.source_file = l.source_file
LEFT JOIN marks m ON m.source_file = l.source_file"""


_RANGES = """ranges AS (SELECT * FROM (VALUES
    ('24h', TIMESTAMPTZ '2026-12-31 00:00:00+00', 13), ('7d', TIMESTAMPTZ '2026-12-25 00:00:00+00', 13),
    ('30d', TIMESTAMPTZ '2026-12-02 00:00:00+00', 10), ('all', NULL, 10)) r(range_name, since, width))"""

USAGE_BY_RANGE_SQL = f"""WITH {PRICED_CTE}, {PROJECTS_CTE}, {_RANGES},
items AS (SELECT 'provider' AS report, provider_id AS item, * FROM priced
          UNION ALL SELECT 'model', model_name, * FROM priced
          UNION ALL SELECT 'project', w.project_key, p.* FROM priced p JOIN uwp w ON w.id = p.id)
SELECT range_name, report, left({UTC_HOUR}, width) AS bucket, provider_id, item,
       CAST(sum(billable_input_tokens) AS BIGINT) AS input_tokens, CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       CAST(sum(cached_tokens) AS BIGINT) AS cached_tokens, CAST(sum(reasoning_tokens) AS BIGINT) AS reasoning_tokens,
       CAST(sum(thoughts_tokens) AS BIGINT) AS thoughts_tokens, CAST(sum(tool_tokens) AS BIGINT) AS tool_tokens,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens, count(DISTINCT session_id) AS session_count,
       CAST(sum(in_units + ca_units + out_units) AS DOUBLE) / 1e6 AS estimated_cost
FROM items JOIN ranges ON since IS NULL OR (ts >= since AND ts < TIMESTAMPTZ '2027-01-01 00:00:01+00')
GROUP BY ALL"""

LIST_SESSIONS_PAGE_SQL = """WITH named AS (
    SELECT unnest(list_filter(['recent', 'provider', 'project', 'combined'], lambda f: CASE f
               WHEN 'project' THEN coalesce(project_name = 'scheduler', false)
               WHEN 'combined' THEN coalesce(provider_id = 'copilot' AND project_name = 'scheduler' AND model_name = 'gpt-6-mini', false)
               ELSE coalesce(last_seen_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND last_seen_at < TIMESTAMPTZ '2027-01-01 00:00:01+00', false)
                    AND (f = 'recent' OR provider_id = 'claude') END)) AS filter_name, * FROM agent_sessions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY last_seen_at DESC NULLS LAST, id) AS rank,
                  count(*) OVER (PARTITION BY filter_name) AS session_count FROM named)
SELECT filter_name, CAST((rank + 4) // 5 AS INTEGER) AS page, CAST(rank AS INTEGER) AS rank, session_count,
       (session_count + 4) // 5 AS page_count, id, provider_id, external_session_id, model_name, project_path, project_name,
       created_at, last_seen_at, metadata
FROM ranked"""

QUOTA_LIMIT_EPISODES_SQL = """WITH near AS (
    SELECT *, lead(ts) OVER s AS next_ts, used_percent >= 95 AS at_limit,
           coalesce(lag(used_percent) OVER s >= 95 AND coalesce(ts < lag(resets_at) OVER s, true), false) AS goes_on
    FROM quota_samples WHERE used_percent IS NOT NULL
    WINDOW s AS (PARTITION BY account_id, provider_id, quota_name ORDER BY ts, id)),
numbered AS (
    SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY account_id, provider_id, quota_name ORDER BY ts, id) AS episode
    FROM near WHERE at_limit)
SELECT account_id, provider_id, quota_name, CAST(episode AS INTEGER) AS episode_no, min(ts) AS started_at, max(ts) AS last_seen_at,
       least(arg_max(struct_pack(v := resets_at), (ts, id)).v, arg_max(struct_pack(v := next_ts), (ts, id)).v) AS ended_at,
       count(*) AS sample_count, max(used_percent) AS peak_used
FROM numbered GROUP BY account_id, provider_id, quota_name, episode"""

USAGE_CORRECTIONS_SQL = f"""WITH {PRICES_CTE},
offers AS (SELECT * FROM usage_batch QUALIFY row_number() OVER (PARTITION BY id ORDER BY offer_seq DESC) = 1),
sides AS (SELECT 'stored' AS side, * EXCLUDE (created_at) FROM token_usage
          UNION ALL BY NAME SELECT 'offered' AS side, * EXCLUDE (offer_seq, created_at) FROM offers),
costs AS (
    SELECT u.*, (CASE WHEN lower(u.provider_id) = 'codex' THEN greatest(u.input_tokens - u.cached_tokens, 0) ELSE u.input_tokens END
                 * coalesce(p.input_1m, 0) + u.cached_tokens * coalesce(p.cached_1m, 0) + u.output_tokens * coalesce(p.output_1m, 0)) AS units
    FROM sides u LEFT JOIN prices p ON lower(u.provider_id) = p.provider_id AND lower(u.model_name) = p.model_name)
SELECT s.id, s.provider_id, s.session_id, s.model_name AS stored_model, o.model_name AS offered_model,
       o.input_tokens - s.input_tokens AS input_change, o.output_tokens - s.output_tokens AS output_change,
       o.cached_tokens - s.cached_tokens AS cached_change,
       o.reasoning_tokens + o.thoughts_tokens + o.tool_tokens - s.reasoning_tokens - s.thoughts_tokens - s.tool_tokens AS other_change,
       o.total_tokens - s.total_tokens AS total_change, CAST(o.units - s.units AS DOUBLE) / 1e6 AS cost_change
FROM costs s JOIN costs o ON o.id = s.id AND s.side = 'stored' AND o.side = 'offered'
WHERE (s.model_name, s.input_tokens, s.output_tokens, s.cached_tokens, s.reasoning_tokens, s.thoughts_tokens, s.tool_tokens, s.total_tokens)
   IS DISTINCT FROM
      (o.model_name, o.input_tokens, o.output_tokens, o.cached_tokens, o.reasoning_tokens, o.thoughts_tokens, o.tool_tokens, o.total_tokens)"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "price_table": PRICE_TABLE_SQL,
        "price_search": PRICE_SEARCH_SQL,
        "priced_usage": PRICED_USAGE_SQL,
        "usage_by_provider": USAGE_BY_PROVIDER_SQL,
        "usage_by_model": USAGE_BY_MODEL_SQL,
        "usage_by_session": USAGE_BY_SESSION_SQL,
        "usage_by_day": USAGE_BY_DAY_SQL,
        "usage_by_hour": USAGE_BY_HOUR_SQL,
        "recent_usage_by_hour": RECENT_USAGE_BY_HOUR_SQL,
        "daily_cost_by_model": DAILY_COST_BY_MODEL_SQL,
        "provider_share": PROVIDER_SHARE_SQL,
        "provider_series": PROVIDER_SERIES_SQL,
        "kind_series": KIND_SERIES_SQL,
        "kind_breakdown": KIND_BREAKDOWN_SQL,
        "top_models": TOP_MODELS_SQL,
        "top_sessions_by_cost": TOP_SESSIONS_BY_COST_SQL,
        "usage_with_project": USAGE_WITH_PROJECT_SQL,
        "project_usage": PROJECT_USAGE_SQL,
        "project_totals": PROJECT_TOTALS_SQL,
        "project_model_cost": PROJECT_MODEL_COST_SQL,
        "list_sessions": LIST_SESSIONS_SQL,
        "activity_summary": ACTIVITY_SUMMARY_SQL,
        "combined_quota_history": COMBINED_QUOTA_HISTORY_SQL,
        "quota_history": QUOTA_HISTORY_SQL,
        "latest_quotas": LATEST_QUOTAS_SQL,
        "rollup_families": ROLLUP_FAMILIES_SQL,
        "visible_quotas": VISIBLE_QUOTAS_SQL,
        "quota_alerts": QUOTA_ALERTS_SQL,
        "provider_status": PROVIDER_STATUS_SQL,
        "quota_cards": QUOTA_CARDS_SQL,
        "quota_series": QUOTA_SERIES_SQL,
        "quota_history_chart": QUOTA_HISTORY_CHART_SQL,
        "downsample_quotas": DOWNSAMPLE_QUOTAS_SQL,
        "archive_quotas": ARCHIVE_QUOTAS_SQL,
        "expire_quotas": EXPIRE_QUOTAS_SQL,
        "quota_retention": QUOTA_RETENTION_SQL,
        "repair_cached_input": REPAIR_CACHED_INPUT_SQL,
        "recompute_totals": RECOMPUTE_TOTALS_SQL,
        "restore_from_raw": RESTORE_FROM_RAW_SQL,
        "usage_backfill": USAGE_BACKFILL_SQL,
        "append_usage": APPEND_USAGE_SQL,
        "source_health": SOURCE_HEALTH_SQL,
        "changed_files": CHANGED_FILES_SQL,
        "next_manifest": NEXT_MANIFEST_SQL,
        "usage_by_range": USAGE_BY_RANGE_SQL,
        "usage_corrections": USAGE_CORRECTIONS_SQL,
        "list_sessions_page": LIST_SESSIONS_PAGE_SQL,
        "quota_limit_episodes": QUOTA_LIMIT_EPISODES_SQL,
    }
