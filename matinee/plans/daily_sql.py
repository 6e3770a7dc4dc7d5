"""DuckDB SQL for daily metrics and retention. All SQL modules assume the session time zone is UTC."""

EVENTS = "(SELECT *, CAST(event_time AS date) AS event_date FROM movie_events)"
STARTS = f"(SELECT * FROM {EVENTS} WHERE event_type = 'VIEW_STARTED')"

AVG_WATCH = "coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0)"
CONVERSION = """coalesce(count(*) FILTER (event_type = 'VIEW_FINISHED')
    / nullif(count(*) FILTER (event_type = 'VIEW_STARTED'), 0), 0)"""


def date_range_sql(events: str) -> str:
    """Return SQL that generates every date from a relation's earliest ``event_date`` to its latest."""
    return f"""(
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS date) AS event_date
    FROM {events})"""


def movie_ranks_sql(events: str) -> str:
    """Return SQL that ranks all movies started on each date by view count."""
    return f"""(
    SELECT event_date,
           CAST(row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, movie_id) AS int) AS place,
           movie_id, count(*) AS views
    FROM {events} WHERE event_type = 'VIEW_STARTED' GROUP BY event_date, movie_id)"""


def retention_sql(events: str) -> str:
    """Return SQL that computes day-1 and day-7 retention for each date in a relation."""
    return f"""
    WITH cohorts AS (SELECT DISTINCT event_date, user_id FROM {events} WHERE event_type = 'VIEW_STARTED')
    SELECT d.event_date AS cohort_date, count(c.user_id) AS cohort_size,
           count(r1.user_id) AS retained_d1, count(r7.user_id) AS retained_d7,
           coalesce(retained_d1 / nullif(cohort_size, 0), 0) AS d1,
           coalesce(retained_d7 / nullif(cohort_size, 0), 0) AS d7
    FROM (SELECT DISTINCT event_date FROM {events}) d
    LEFT JOIN cohorts c ON c.event_date = d.event_date
    LEFT JOIN cohorts r1 ON r1.user_id = c.user_id AND r1.event_date = c.event_date + 1
    LEFT JOIN cohorts r7 ON r7.user_id = c.user_id AND r7.event_date = c.event_date + 7
    GROUP BY d.event_date"""


def daily_metrics_sql(events: str) -> str:
    """Return SQL that builds the daily metrics report from any event relation with an ``event_date`` column."""
    return f"""
    WITH dated AS (SELECT * FROM {events}),
    counted AS (
        SELECT event_date, count(user_id) AS processed, count(DISTINCT user_id) AS dau,
               {AVG_WATCH} AS avg_watch_time_seconds, {CONVERSION} AS view_conversion
        FROM {date_range_sql("dated")} LEFT JOIN dated USING (event_date) GROUP BY event_date),
    charts AS (
        SELECT event_date, string_agg(movie_id || ':' || views, ' ' ORDER BY place) AS chart
        FROM {movie_ranks_sql("dated")} WHERE place <= 10 GROUP BY event_date)
    SELECT event_date AS metric_date, processed, dau, avg_watch_time_seconds, view_conversion,
           coalesce(chart, '') AS top_movies, coalesce(d1, 0) AS d1, coalesce(d7, 0) AS d7
    FROM counted LEFT JOIN charts USING (event_date)
    LEFT JOIN ({retention_sql("dated")}) ON cohort_date = event_date"""


DAILY_METRICS = daily_metrics_sql(EVENTS)

RETENTION = retention_sql(EVENTS)

TOP_MOVIES = f"SELECT * FROM {movie_ranks_sql(EVENTS)} WHERE place <= 10"

DAILY_ACTIVE_USERS = f"""
SELECT event_date, count(DISTINCT user_id) AS dau, count(*) AS processed FROM {EVENTS} GROUP BY event_date"""

AVG_WATCH_TIME = f"""
SELECT event_date, count(progress_seconds) FILTER (event_type = 'VIEW_FINISHED') AS watch_count,
       CAST(coalesce(sum(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS bigint) AS watch_sum,
       {AVG_WATCH} AS avg_watch_time_seconds
FROM {EVENTS} GROUP BY event_date"""

VIEW_CONVERSION = f"""
SELECT event_date, count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes, {CONVERSION} AS view_conversion
FROM {EVENTS} GROUP BY event_date"""

DEVICE_METRICS_CUBE = f"""
SELECT CASE grouping(event_date, device_type)
           WHEN 0 THEN 'date_device' WHEN 1 THEN 'date' WHEN 2 THEN 'device' ELSE 'all' END AS grain,
       event_date, device_type, count(*) AS processed, count(DISTINCT user_id) AS active_users,
       {AVG_WATCH} AS avg_watch_time_seconds, {CONVERSION} AS view_conversion
FROM {EVENTS} GROUP BY CUBE (event_date, device_type) HAVING count(*) > 0"""

VIEWER_COHORT = f"""
SELECT event_date AS cohort_date, user_id, count(*) OVER (PARTITION BY event_date) AS cohort_size
FROM {STARTS} GROUP BY event_date, user_id"""

RETAINED_USERS = f"""
SELECT cohort_date AS base_date, CAST(event_date - cohort_date AS int) AS day_offset, user_id,
       count(*) AS return_starts
FROM ({VIEWER_COHORT}) JOIN {STARTS} USING (user_id)
WHERE event_date - cohort_date IN (1, 7) GROUP BY ALL"""

RETENTION_MATRIX = f"""
WITH cohorts AS ({VIEWER_COHORT})
SELECT base.cohort_date AS base_date, event_date AS check_date,
       CAST(event_date - base.cohort_date AS int) AS day_offset, count(*) AS cohort_size,
       count(later.user_id) AS retained, count(later.user_id) / count(*) AS retention_rate
FROM cohorts base JOIN {date_range_sql(EVENTS)} ON event_date > base.cohort_date
LEFT JOIN cohorts later ON later.user_id = base.user_id AND later.cohort_date = event_date
GROUP BY base.cohort_date, event_date"""

FIRST_VIEW_COHORTS = f"""
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS date) AS week FROM {STARTS}),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
wanted AS (
    SELECT *, CAST(unnest(generate_series(0, ((SELECT max(event_date) FROM {EVENTS}) - cohort_week) // 7)) AS int)
           AS week_offset
    FROM firsts)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(week) AS active_users,
       count(week) / count(*) AS retention_rate
FROM wanted LEFT JOIN weeks ON weeks.user_id = wanted.user_id AND week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset"""

MOVIE_RETENTION = f"""
WITH cohorts AS (SELECT DISTINCT event_date, user_id FROM {STARTS})
SELECT movie_id, count(*) AS viewer_days, count(r1.user_id) AS retained_d1, count(r7.user_id) AS retained_d7,
       retained_d1 / viewer_days AS d1, retained_d7 / viewer_days AS d7
FROM (SELECT DISTINCT movie_id, event_date, user_id FROM {STARTS}) v
LEFT JOIN cohorts r1 ON r1.user_id = v.user_id AND r1.event_date = v.event_date + 1
LEFT JOIN cohorts r7 ON r7.user_id = v.user_id AND r7.event_date = v.event_date + 7
GROUP BY movie_id"""

TIME_TO_RETURN = f"""
WITH cohorts AS (SELECT DISTINCT event_date, user_id FROM {STARTS}),
waits AS (
    SELECT c.event_date = min(o.event_date) AS is_first_day,
           min(o.event_date) FILTER (o.event_date > c.event_date) - c.event_date AS gap,
           coalesce(gap, (SELECT max(event_date) FROM {EVENTS}) - c.event_date) AS observed
    FROM cohorts c JOIN cohorts o USING (user_id) GROUP BY user_id, c.event_date),
lengths AS (SELECT DISTINCT is_first_day, CAST(gap AS int) AS days FROM waits WHERE gap IS NOT NULL)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY is_first_day ORDER BY days) AS share_back
FROM (
    SELECT is_first_day, days, count(*) FILTER (observed >= days) AS waiting, count(*) FILTER (gap = days) AS returned
    FROM lengths JOIN waits USING (is_first_day) GROUP BY is_first_day, days)"""
