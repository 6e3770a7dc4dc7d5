"""DuckDB SQL for each streaming job's expected output after processing all input. User counts are exact here."""

from matinee.plans.behaviour_sql import EVENTS_IN_VISITS
from matinee.plans.daily_sql import DAILY_METRICS, EVENTS, STARTS, daily_metrics_sql
from matinee.plans.ingestion_sql import (
    EVENT_COLUMNS,
    VALID_MESSAGES,
    REQUEST_VALIDATION_RESULTS,
    NORMALIZED_MESSAGES,
)
from matinee.plans.rollups_sql import COMPACTED_STATES

REQUEST_OUTCOMES = f"""
SELECT request_id, if(accepted, 'published', 'rejected') AS outcome,
       CAST(if(accepted, element_count, 0) AS bigint) AS message_count, message_count AS receipt_count
FROM ({REQUEST_VALIDATION_RESULTS})"""

INGESTED_EVENTS = f"SELECT {EVENT_COLUMNS}, event_date FROM {VALID_MESSAGES}"

EARLIEST_COPIES = f"""{INGESTED_EVENTS}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, log_partition, log_offset) = 1"""

METRICS_OF_MESSAGES = (
    f"SELECT * FROM ({daily_metrics_sql(VALID_MESSAGES)}) WHERE processed > 0"
)

METRICS_OF_EVENT_DATES = (
    f"SELECT * EXCLUDE (processed) FROM ({DAILY_METRICS}) WHERE processed > 0"
)

MERGED_STATES = f"SELECT * EXCLUDE (states_before) FROM ({COMPACTED_STATES})"

DAILY_TOTALS = f"""
SELECT event_date, count(*) AS processed, count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes,
       count(*) FILTER (CAST(ingested_at AS date) > event_date) AS late_rows,
       CAST(greatest(max(CAST(ingested_at AS date) - event_date), 0) AS int) AS max_days_late
FROM {EVENTS} GROUP BY event_date"""

LOG_HEALTH = f"""
SELECT date_trunc('hour', appended_at) AS hour_start, log_partition, count(*) AS messages,
       count(*) FILTER (outcome = 'not_object') AS not_object, count(*) FILTER (outcome = 'bad_field') AS bad_field,
       count(*) FILTER (outcome = 'ok' AND event_time IS NULL) AS bad_time, max(log_offset) AS last_offset,
       max(date_diff('second', event_time, appended_at)) FILTER (outcome = 'ok') AS max_delay_seconds
FROM {NORMALIZED_MESSAGES} GROUP BY ALL"""

HOURLY_ACTIVE_USERS = """
SELECT date_trunc('hour', event_time) AS hour_start, device_type, count(*) AS event_count,
       count(DISTINCT user_id) AS users_estimate
FROM movie_events GROUP BY ALL"""

TRENDING_MOVIES = f"""
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id) AS int) AS place,
       movie_id, count(*) AS views
FROM (
    SELECT movie_id, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {STARTS})
GROUP BY window_start, movie_id QUALIFY place <= 10"""

VISITS = f"""
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
       count(*) FILTER (event_type = 'VIEW_STARTED') AS starts
FROM {EVENTS_IN_VISITS} GROUP BY user_id, visit_number"""

START_FINISH_MATCHES = f"""
SELECT *, CASE WHEN finish_time IS NOT NULL THEN 'finished'
               WHEN (SELECT max(event_time) FROM movie_events) > start_time + INTERVAL 6 HOUR THEN 'abandoned'
               ELSE 'open' END AS outcome
FROM (
    SELECT s.user_id, s.session_id, s.movie_id, s.event_time AS start_time, min(f.event_time) AS finish_time
    FROM {STARTS} s LEFT JOIN movie_events f
      ON f.user_id = s.user_id AND f.session_id = s.session_id AND f.movie_id = s.movie_id
     AND f.event_type = 'VIEW_FINISHED' AND f.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 6 HOUR
    GROUP BY ALL)"""

RESUME_POSITIONS = """
SELECT user_id, movie_id, max(event_time) AS last_time, arg_max(event_type, step) AS last_type,
       arg_max(progress_seconds, step) FILTER (progress_seconds >= 0) AS position_seconds,
       last_type != 'VIEW_FINISHED' AS resumable
FROM (
    SELECT *, list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type) AS stage,
           row_number() OVER (ORDER BY event_time, stage, progress_seconds NULLS FIRST) AS step
    FROM movie_events)
WHERE stage > 0 GROUP BY user_id, movie_id"""
