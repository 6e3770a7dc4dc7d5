"""DuckDB SQL for the expected state of the serving table after each job."""

from matinee.plans.daily_sql import DAILY_METRICS, EVENTS, daily_metrics_sql
from matinee.plans.ingestion_sql import (
    ACCEPTED_ELEMENTS,
    APPENDED_STORE,
    NORMALIZED_EVENTS,
)

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_VALID_STORED_METRICS = f"""(
SELECT * FROM stored_metrics WHERE CASE
    WHEN metric_name IN ('dau', 'avg_watch_time_seconds', 'view_conversion')
        THEN json_type(metric_value) IN {_NUMERIC_JSON_TYPES}
    WHEN metric_name = 'retention'
        THEN len(json_keys(metric_value)) = 2
        AND json_type(metric_value, '$.d1') IN {_NUMERIC_JSON_TYPES} AND json_type(metric_value, '$.d7') IN {_NUMERIC_JSON_TYPES}
    WHEN metric_name = 'top_movies'
        THEN json_type(metric_value) = 'ARRAY' AND json_array_length(metric_value) = len([
            item FOR item IN json_extract(metric_value, '$[*]')
            IF len(json_keys(item)) = 2 AND json_type(item, '$.movie_id') = 'VARCHAR'
               AND json_type(item, '$.views') IN ('BIGINT', 'UBIGINT')]) END)"""

STORED_NUMBERS = f"""
WITH shaped AS {_VALID_STORED_METRICS}
SELECT metric_date, metric_name, 1 AS place, CAST(NULL AS varchar) AS entry,
       try_cast(metric_value ->> '$' AS double) AS amount
FROM shaped WHERE metric_name NOT IN ('retention', 'top_movies')
UNION ALL
SELECT metric_date, metric_name, unnest([1, 2]), unnest(['d1', 'd7']),
       CAST(unnest(metric_value ->> ['$.d1', '$.d7']) AS double)
FROM shaped WHERE metric_name = 'retention'
UNION ALL
SELECT metric_date, metric_name, CAST(generate_subscripts(metric_value ->> '$[*].views', 1) AS int),
       unnest(metric_value ->> '$[*].movie_id'), CAST(unnest(metric_value ->> '$[*].views') AS double)
FROM shaped WHERE metric_name = 'top_movies'"""

_STORED_BY_DATE = f"""(
SELECT metric_date, CAST(NULL AS bigint) AS processed,
       max(amount) FILTER (metric_name = 'dau') AS dau,
       max(amount) FILTER (metric_name = 'avg_watch_time_seconds') AS avg_watch_time_seconds,
       max(amount) FILTER (metric_name = 'view_conversion') AS view_conversion,
       string_agg(coalesce(entry || ':' || CAST(amount AS bigint), ''), ' ' ORDER BY place)
           FILTER (metric_name = 'top_movies' AND shaped.metric_value IS NOT NULL) AS top_movies,
       max(amount) FILTER (metric_name = 'retention' AND entry = 'd1') AS d1,
       max(amount) FILTER (metric_name = 'retention' AND entry = 'd7') AS d7
FROM stored_metrics LEFT JOIN {_VALID_STORED_METRICS} shaped USING (metric_date, metric_name)
LEFT JOIN ({STORED_NUMBERS}) USING (metric_date, metric_name) GROUP BY metric_date)"""


def _after_recompute_sql(condition: str, metrics_sql: str = DAILY_METRICS) -> str:
    return f"""
    WITH fresh AS (SELECT * REPLACE (CAST(dau AS double) AS dau) FROM ({metrics_sql}) WHERE {condition})
    SELECT * FROM fresh UNION ALL SELECT * FROM {_STORED_BY_DATE} ANTI JOIN fresh USING (metric_date)"""


def _after_refresh_sql(changed_dates_sql: str, metrics_sql: str = DAILY_METRICS) -> str:
    return f"""
    WITH corrected AS (
        SELECT metric_date, d1 AS new_d1, d7 AS new_d7 FROM ({metrics_sql})
        WHERE processed > 0 AND (metric_date + 1 IN {changed_dates_sql} OR metric_date + 7 IN {changed_dates_sql}))
    SELECT * EXCLUDE (new_d1, new_d7) REPLACE (coalesce(new_d1, d1) AS d1, coalesce(new_d7, d7) AS d7)
    FROM ({_after_recompute_sql(f"metric_date IN {changed_dates_sql}", metrics_sql)}) FULL JOIN corrected USING (metric_date)"""


AFTER_ONE_DATE = f"""
SELECT * FROM {_STORED_BY_DATE} WHERE metric_date != DATE '2025-03-27'
UNION ALL
SELECT metric_date, coalesce(processed, 0), coalesce(dau, 0), coalesce(avg_watch_time_seconds, 0),
       coalesce(view_conversion, 0), coalesce(top_movies, ''), coalesce(d1, 0), coalesce(d7, 0)
FROM (SELECT DATE '2025-03-27' AS metric_date) LEFT JOIN ({DAILY_METRICS}) USING (metric_date)"""

AFTER_BACKFILL = _after_recompute_sql("true")

AFTER_EXPORT = _after_recompute_sql("processed > 0")

_CHANGED_DATES = f"(SELECT event_date FROM {EVENTS} WHERE ingested_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00')"

AFTER_REFRESH = _after_refresh_sql(_CHANGED_DATES)

_QUEUED_DATES = (
    f"(SELECT event_date FROM ({NORMALIZED_EVENTS}) WHERE event_date IS NOT NULL)"
)

AFTER_QUEUE = f"""
SELECT * EXCLUDE (processed) FROM ({_after_refresh_sql(_QUEUED_DATES, daily_metrics_sql(f"({APPENDED_STORE})"))})"""

_IS_ERASED = "user_id IN ('guest', 'kiosk-lobby', 'uptime-probe', '')"

AFTER_ERASURE = f"""
SELECT metric_date, erased_rows, coalesce(processed, 0) AS processed, coalesce(dau, 0) AS dau,
       coalesce(avg_watch_time_seconds, 0) AS avg_watch_time_seconds, coalesce(view_conversion, 0) AS view_conversion,
       coalesce(top_movies, '') AS top_movies, coalesce(d1, 0) AS d1, coalesce(d7, 0) AS d7
FROM (SELECT event_date AS metric_date, count(*) FILTER ({_IS_ERASED}) AS erased_rows FROM {EVENTS} GROUP BY 1)
LEFT JOIN ({daily_metrics_sql(f"(SELECT * FROM {EVENTS} WHERE NOT {_IS_ERASED})")}) USING (metric_date)"""

AFTER_WRITES = """
SELECT metric_date, metric_name, metric_value, computed_at
FROM (SELECT * FROM metric_writes UNION ALL BY NAME SELECT * FROM stored_metrics)
QUALIFY row_number() OVER (PARTITION BY metric_date, metric_name ORDER BY write_id DESC NULLS LAST) = 1"""

METRICS_OF_REQUESTS = daily_metrics_sql(ACCEPTED_ELEMENTS)

_MEASURES = """metric_date, unnest(['dau', 'avg_watch_time_seconds', 'view_conversion', 'd1', 'd7']) AS measure,
    unnest([dau, avg_watch_time_seconds, view_conversion, d1, d7])"""

DRIFT = f"""
SELECT *, CASE WHEN stored_value IS NULL THEN 'missing'
               WHEN abs(stored_value - fresh_value) <= 1e-6 THEN 'current' ELSE 'stale' END AS verdict
FROM (SELECT {_MEASURES} AS fresh_value FROM ({DAILY_METRICS}))
LEFT JOIN (SELECT {_MEASURES} AS stored_value FROM {_STORED_BY_DATE}) USING (metric_date, measure)"""
