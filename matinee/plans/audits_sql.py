"""DuckDB SQL reference queries for the data quality reports."""

from matinee.plans.daily_sql import AVG_WATCH, CONVERSION, EVENTS
from matinee.plans.ingestion_sql import VALIDATED_MESSAGES, ELEMENTS, VALID_MESSAGES

RECEIPT_RECONCILIATION = """
SELECT event_id, receipt_rows, count(ingested_at) AS stored_rows,
       CASE stored_rows WHEN 0 THEN 'lost' WHEN 1 THEN 'stored' ELSE 'duplicated' END AS outcome,
       min(ingested_at) AS first_ingested_at
FROM (SELECT event_id, count(*) AS receipt_rows FROM publish_receipts GROUP BY event_id)
LEFT JOIN movie_events USING (event_id) GROUP BY event_id, receipt_rows"""

DUPLICATE_EVENT_IDS = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (user_id, movie_id, event_type, event_time, device_type, session_id, progress_seconds))
           AS variants,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM movie_events GROUP BY event_id HAVING copies > 1"""

RESENT_EVENTS = """
SELECT event_id, lag(event_id) OVER sends AS previous_event_id, user_id, event_type, event_time,
       date_diff('second', lag(event_time) OVER sends, event_time) AS gap_seconds
FROM (SELECT * EXCLUDE (event_time, ingested_at), min(event_time) AS event_time FROM movie_events GROUP BY ALL)
WINDOW sends AS (
    PARTITION BY user_id, movie_id, event_type, device_type, session_id, progress_seconds
    ORDER BY event_time, event_id)
QUALIFY gap_seconds <= 60"""

LATE_ARRIVAL_IMPACT = f"""
SELECT event_date, count(*) AS processed, count(*) FILTER (delay > 60) AS slow_rows, max(delay) AS max_lag_seconds,
       count(*) FILTER (missed) AS missed_rows, count(DISTINCT user_id) AS dau,
       dau - count(DISTINCT user_id) FILTER (NOT missed) AS missed_users
FROM (
    SELECT *, CAST(floor((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6) AS bigint) AS delay,
           CAST(ingested_at AS date) >= event_date + 2 AS missed
    FROM {EVENTS})
GROUP BY event_date"""

LOG_OFFSET_AUDIT = """
WITH offsets AS (SELECT log_partition, log_offset, count(*) AS reads FROM event_messages GROUP BY ALL),
missing AS (
    SELECT log_partition, lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) + 1 AS first_offset,
           log_offset - 1 AS last_offset, 'missing' AS finding
    FROM offsets QUALIFY first_offset <= last_offset),
repeated AS (
    SELECT log_partition, min(log_offset), max(log_offset), 'repeated'
    FROM (
        SELECT *, log_offset - row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS run
        FROM offsets WHERE reads > 1)
    GROUP BY log_partition, run)
SELECT *, last_offset - first_offset + 1 AS offset_count FROM (FROM missing UNION ALL FROM repeated)"""

PLAYBACK_ORDER_AUDIT = """
WITH playback AS (
    SELECT DISTINCT user_id, session_id, movie_id, event_time, event_type, event_id,
           list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type) AS stage
    FROM movie_events WHERE stage > 0),
steps AS (
    SELECT *, lag(event_type) OVER (
        PARTITION BY user_id, session_id, movie_id ORDER BY event_time, stage, event_id) AS before
    FROM playback)
SELECT user_id, session_id, movie_id, CASE
           WHEN before IS NULL THEN if(event_type = 'VIEW_STARTED', NULL, 'no_start')
           WHEN event_type = 'VIEW_STARTED' THEN 'restart'
           WHEN before = 'VIEW_FINISHED' THEN 'after_finish'
           WHEN event_type = 'VIEW_PAUSED' AND before = 'VIEW_PAUSED' THEN 'double_pause'
           WHEN event_type = 'VIEW_RESUMED' AND before != 'VIEW_PAUSED' THEN 'resume_without_pause' END AS fault,
       count(*) AS occurrences, min(event_time) AS first_time
FROM steps WHERE fault IS NOT NULL GROUP BY ALL"""

HOURLY_START_ANOMALIES = """
WITH hours AS (
    SELECT hour_start, count(*) FILTER (event_type = 'VIEW_STARTED') AS starts
    FROM (
        SELECT unnest(generate_series(date_trunc('hour', min(event_time)), max(event_time), INTERVAL 1 HOUR))
               AS hour_start
        FROM movie_events)
    LEFT JOIN movie_events ON date_trunc('hour', event_time) = hour_start GROUP BY hour_start)
SELECT *, CASE WHEN baseline IS NULL OR baseline < 5 THEN 'unknown' WHEN starts < baseline / 2 THEN 'low'
               WHEN starts > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM (
    SELECT now.*, if(count(past.starts) = 7, CAST(median(past.starts) AS bigint), NULL) AS baseline
    FROM hours now LEFT JOIN hours past
      ON hour(past.hour_start) = hour(now.hour_start)
     AND date_diff('day', past.hour_start, now.hour_start) BETWEEN 1 AND 7
    GROUP BY ALL)"""

REQUEST_REJECTIONS = f"""
SELECT request_date, fault, count(*) AS requests, CAST(sum(invalid) AS bigint) AS invalid_elements,
       CAST(sum(valid) AS bigint) AS valid_elements_lost
FROM (
    SELECT request_id, CAST(received_at AS date) AS request_date,
           arg_min(errors, element_index) FILTER (errors != '') AS fault,
           count(*) FILTER (errors NOT IN ('', 'body')) AS invalid, count(*) FILTER (errors = '') AS valid
    FROM {ELEMENTS} GROUP BY ALL)
WHERE fault IS NOT NULL GROUP BY ALL"""

LOG_KEY_AUDIT = f"""
SELECT user_id, count(*) AS messages, count(*) - count(message_key) AS unkeyed,
       count(*) FILTER (message_key != user_id) AS miskeyed, count(DISTINCT log_partition) AS partitions
FROM {VALIDATED_MESSAGES} WHERE outcome = 'ok' GROUP BY user_id HAVING unkeyed + miskeyed > 0 OR partitions > 1"""

LOG_PARTITION_LOAD = """
SELECT hour_start, log_partition, count(*) AS messages,
       CAST(coalesce(sum(strlen(message_value)), 0) AS bigint) AS value_bytes,
       first(message_key ORDER BY key_messages DESC, message_key) AS busiest_key,
       max(key_messages) AS busiest_key_messages, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT *, date_trunc('hour', appended_at) AS hour_start,
           count(message_key) OVER (PARTITION BY hour_start, log_partition, message_key) AS key_messages
    FROM event_messages)
GROUP BY hour_start, log_partition"""

STALE_METRIC_WRITES = """
SELECT metric_date, metric_name, count(write_id) AS writes, max(write_id) AS winning_write_id,
       last(computed_at ORDER BY write_id NULLS FIRST) AS winning_computed_at,
       last(write_id ORDER BY computed_at, write_id NULLS FIRST) AS freshest_write_id,
       max(computed_at) AS freshest_computed_at
FROM (FROM metric_writes UNION ALL BY NAME FROM stored_metrics) GROUP BY metric_date, metric_name
HAVING last(metric_value ORDER BY write_id NULLS FIRST)
    != last(metric_value ORDER BY computed_at, write_id NULLS FIRST)"""

LOG_ORDER_AUDIT = f"""
SELECT user_id, log_partition, count(*) AS messages, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_seconds_behind, min(log_offset) FILTER (behind > 0) AS first_offset
FROM (
    SELECT *, date_diff('second', event_time, max(event_time) OVER earlier) AS behind
    FROM (SELECT DISTINCT user_id, log_partition, log_offset, event_time FROM {VALID_MESSAGES})
    WINDOW earlier AS (PARTITION BY user_id, log_partition ORDER BY log_offset))
GROUP BY user_id, log_partition HAVING out_of_order > 0"""

_DAILY_AGGREGATES = f"""event_date, count(*) AS events, count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
    {AVG_WATCH} AS watch_time, {CONVERSION} AS conversion"""

DUPLICATE_IMPACT = f"""
WITH originals AS (
    SELECT * FROM {EVENTS} QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingested_at, event_date, event_type, progress_seconds NULLS FIRST) = 1)
SELECT event_date, a.events AS processed, a.events - coalesce(u.events, 0) AS surplus_rows,
       a.starts - coalesce(u.starts, 0) AS surplus_starts,
       a.watch_time AS avg_watch_time_seconds, coalesce(u.watch_time, 0) AS unique_watch_time_seconds,
       a.conversion AS view_conversion, coalesce(u.conversion, 0) AS unique_view_conversion
FROM (SELECT {_DAILY_AGGREGATES} FROM {EVENTS} GROUP BY event_date) a
LEFT JOIN (SELECT {_DAILY_AGGREGATES} FROM originals GROUP BY event_date) u USING (event_date)"""

METRIC_REVISIONS = f"""
WITH known AS (
    SELECT as_of_date, event_date, user_id, movie_id, event_type, progress_seconds
    FROM (SELECT DISTINCT CAST(ingested_at AS date) AS as_of_date FROM movie_events)
    JOIN {EVENTS} ON CAST(ingested_at AS date) <= as_of_date),
cohorts AS (SELECT DISTINCT as_of_date, event_date, user_id FROM known WHERE event_type = 'VIEW_STARTED'),
returns AS (
    SELECT c.as_of_date, c.event_date, count(*) FILTER (r.event_date = c.event_date) AS size,
           count(*) FILTER (r.event_date = c.event_date + 1) AS r1,
           count(*) FILTER (r.event_date = c.event_date + 7) AS r7
    FROM cohorts c JOIN cohorts r ON r.as_of_date = c.as_of_date AND r.user_id = c.user_id GROUP BY ALL),
charts AS (
    SELECT event_date, as_of_date,
           array_to_string(list(movie_id || ':' || views ORDER BY views DESC, movie_id)[:10], ' ') AS chart
    FROM (SELECT event_date, as_of_date, movie_id, count(*) AS views
          FROM known WHERE event_type = 'VIEW_STARTED' GROUP BY ALL)
    GROUP BY event_date, as_of_date),
states AS (
    SELECT event_date, as_of_date, count(*) AS processed, count(DISTINCT user_id) AS dau,
           {AVG_WATCH} AS avg_watch_time_seconds, {CONVERSION} AS view_conversion
    FROM known GROUP BY event_date, as_of_date)
SELECT event_date AS metric_date, as_of_date, processed, dau, avg_watch_time_seconds, view_conversion,
       coalesce(chart, '') AS top_movies, coalesce(r1 / size, 0) AS d1, coalesce(r7 / size, 0) AS d7
FROM states LEFT JOIN returns USING (event_date, as_of_date) LEFT JOIN charts USING (event_date, as_of_date)
QUALIFY row_number() OVER (PARTITION BY event_date, processed, r1, r7 ORDER BY as_of_date) = 1"""

IMPLAUSIBLE_WATCH_TIMES = f"""
SELECT event_date, count(*) AS watch_count, count(*) FILTER (progress_seconds <= 0) AS not_positive,
       count(*) FILTER (progress_seconds > 3 * usual) AS too_long, avg(progress_seconds) AS avg_watch_time_seconds,
       coalesce(avg(progress_seconds) FILTER (progress_seconds BETWEEN 1 AND 3 * usual), 0)
           AS plausible_watch_time_seconds
FROM {EVENTS} LEFT JOIN (
    SELECT movie_id, median(CAST(progress_seconds AS double)) AS usual
    FROM movie_events WHERE event_type = 'VIEW_FINISHED' AND progress_seconds > 0 GROUP BY movie_id) USING (movie_id)
WHERE event_type = 'VIEW_FINISHED' AND progress_seconds IS NOT NULL GROUP BY event_date"""
