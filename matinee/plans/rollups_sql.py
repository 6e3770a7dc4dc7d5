"""The rollups in DuckDB SQL. Where a query estimates users, the SQL gives the exact count."""

from matinee.plans.daily_sql import (
    AVG_WATCH,
    CONVERSION,
    EVENTS,
    STARTS,
    daily_metrics_sql,
)
from matinee.plans.ingestion_sql import APPENDED_STORE

_FINISHES_WITH_PROGRESS = f"(SELECT * FROM {EVENTS} WHERE event_type = 'VIEW_FINISHED' AND progress_seconds IS NOT NULL)"

WATCH_TIME_STATES = f"""
SELECT event_date, CAST(ingested_at AS date) AS block_date, CAST(sum(progress_seconds) AS bigint) AS watch_sum,
       count(*) AS watch_count
FROM {_FINISHES_WITH_PROGRESS} GROUP BY ALL"""

MOVIE_VIEW_STATES = f"""
SELECT event_date, movie_id, CAST(ingested_at AS date) AS block_date, count(*) AS views FROM {STARTS} GROUP BY ALL"""

EVENT_COUNT_STATES = f"""
SELECT event_date, event_type, CAST(ingested_at AS date) AS block_date, count(*) AS event_count
FROM {EVENTS} GROUP BY ALL"""

USER_STATES = f"""
SELECT event_date, count(DISTINCT CAST(ingested_at AS date)) AS state_count, count(DISTINCT user_id) AS dau_estimate
FROM {EVENTS} GROUP BY event_date"""

COMPACTED_STATES = f"""
SELECT rollup_name, event_date, group_key, count(DISTINCT date_trunc('hour', ingested_at)) AS states_before,
       if(rollup_name = 'users', NULL, count(*)) AS row_count,
       if(rollup_name = 'watch_time', CAST(sum(progress_seconds) AS bigint), NULL) AS progress_sum,
       if(rollup_name = 'users', count(DISTINCT user_id), NULL) AS users_estimate
FROM (
    SELECT 'users' AS rollup_name, '' AS group_key, * FROM {EVENTS}
    UNION ALL SELECT 'watch_time', '', * FROM {_FINISHES_WITH_PROGRESS}
    UNION ALL SELECT 'movie_views', movie_id, * FROM {STARTS}
    UNION ALL SELECT 'event_counts', event_type, * FROM {EVENTS})
GROUP BY rollup_name, event_date, group_key"""

PERIOD_METRICS = f"""
WITH periods AS (
    SELECT *, CAST(date_trunc(grain, event_date) AS date) AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {EVENTS})),
leaders AS (
    SELECT grain, period_start, movie_id, count(*) AS views FROM periods WHERE event_type = 'VIEW_STARTED'
    GROUP BY grain, period_start, movie_id
    QUALIFY row_number() OVER (PARTITION BY grain, period_start ORDER BY views DESC, movie_id) <= 10),
charts AS (
    SELECT grain, period_start, string_agg(movie_id || ':' || views, ' ' ORDER BY views DESC, movie_id) AS chart
    FROM leaders GROUP BY ALL)
SELECT grain, period_start, count(*) AS processed, count(DISTINCT user_id) AS active_users,
       {AVG_WATCH} AS avg_watch_time_seconds, {CONVERSION} AS view_conversion,
       coalesce(min(chart), '') AS top_movies
FROM periods LEFT JOIN charts USING (grain, period_start) GROUP BY grain, period_start"""

METRICS_OF_STORE_AND_QUEUE = (
    f"SELECT * FROM ({daily_metrics_sql(f'({APPENDED_STORE})')}) WHERE processed > 0"
)
