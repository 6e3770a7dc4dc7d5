"""DuckDB SQL for the viewing, user journey, user and movie reports."""

from matinee.plans.daily_sql import (
    AVG_WATCH,
    CONVERSION,
    EVENTS,
    STARTS,
    date_range_sql,
    movie_ranks_sql,
)

_VIEWING_KEY = "user_id, session_id, movie_id"

USER_TIMELINE = """
SELECT user_id, row_number() OVER timeline AS step, event_time, event_id, event_type, movie_id, session_id,
       date_diff('second', lag(event_time) OVER timeline, event_time) AS gap_seconds
FROM movie_events
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, event_id, event_type, movie_id, session_id)"""

JOURNEY_TRANSITIONS = """
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) AS mean_gap_seconds
FROM (
    SELECT lag(event_type) OVER timeline AS from_type, event_type AS to_type,
           date_diff('second', lag(event_time) OVER timeline, event_time) AS gap
    FROM (SELECT DISTINCT user_id, event_time, event_id, event_type FROM movie_events)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, event_id, event_type))
WHERE from_type IS NOT NULL GROUP BY from_type, to_type"""

TOP_VIEWING_PATHS = f"""
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT {_VIEWING_KEY}, event_time, event_id, event_type FROM movie_events)
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY {_VIEWING_KEY} ORDER BY event_time, event_id, event_type)),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, event_id, event_type) AS path
    FROM changes GROUP BY {_VIEWING_KEY} HAVING bool_or(event_type = 'VIEW_STARTED'))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS int) AS place, path, count(*) AS viewings,
       count(*) / sum(count(*)) OVER () AS share
FROM paths GROUP BY path QUALIFY place <= 50"""

SEARCH_TO_VIEW = f"""
SELECT s.event_id, s.user_id, s.movie_id, s.event_time AS search_time, min(v.event_time) AS start_time,
       date_diff('second', search_time, start_time) AS seconds_to_view
FROM movie_events s LEFT JOIN {STARTS} v
  ON v.user_id = s.user_id AND v.movie_id = s.movie_id
 AND v.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 1800 SECOND
WHERE s.event_type = 'SEARCHED' GROUP BY s.event_id, s.user_id, s.movie_id, s.event_time"""

EVENTS_IN_VISITS = """(
SELECT *, count(*) FILTER (gap IS NULL OR gap > 10800) OVER (PARTITION BY user_id ORDER BY event_time) AS visit_number
FROM (
    SELECT *, date_diff('second', lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time), event_time) AS gap
    FROM movie_events))"""

USER_VISITS = f"""
SELECT user_id, visit_number, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
       count(DISTINCT session_id) AS session_count,
       count(DISTINCT movie_id) FILTER (event_type = 'VIEW_STARTED') AS movies_started
FROM {EVENTS_IN_VISITS} GROUP BY user_id, visit_number"""

VIEWING_SUMMARY = f"""
SELECT {_VIEWING_KEY}, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
       count(*) FILTER (event_type = 'VIEW_PAUSED') AS pause_count, bool_or(event_type = 'VIEW_STARTED') AS started,
       bool_or(event_type = 'VIEW_FINISHED') AS finished, bool_or(event_type = 'LIKED') AS liked,
       max(progress_seconds) AS max_progress, count(DISTINCT device_type) AS device_count
FROM movie_events WHERE event_type IN ('VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED', 'LIKED')
GROUP BY ALL"""

_STARTED_VIEWINGS = f"""(
SELECT {_VIEWING_KEY}, min(event_time) FILTER (event_type = 'VIEW_STARTED') AS start_time, max(event_time) AS end_time,
       greatest(max(progress_seconds), 0) AS reach
FROM movie_events GROUP BY ALL HAVING start_time IS NOT NULL)"""

VIEWING_FUNNEL = f"""
SELECT CAST(start_time AS date) AS start_date, count(*) AS started, count(*) FILTER (has_finish) AS finished,
       count(*) FILTER (has_finish AND has_like) AS finished_and_liked, finished / started AS completion_rate
FROM (
    SELECT start_time, bool_or(event_type = 'VIEW_FINISHED') AS has_finish, bool_or(event_type = 'LIKED') AS has_like
    FROM {_STARTED_VIEWINGS} JOIN movie_events USING ({_VIEWING_KEY})
    WHERE event_time >= start_time GROUP BY {_VIEWING_KEY}, start_time)
GROUP BY start_date"""

PAUSE_DURATIONS = f"""
SELECT CAST(event_time AS date) AS pause_date, device_type, count(*) AS pauses, count(seconds) AS resumed,
       CAST(coalesce(sum(seconds), 0) AS bigint) AS total_pause_seconds, median(seconds) AS median_pause_seconds
FROM (
    SELECT *, CASE WHEN lead(event_type) OVER viewing = 'VIEW_RESUMED'
                   THEN date_diff('second', event_time, lead(event_time) OVER viewing) END AS seconds
    FROM (
        SELECT DISTINCT {_VIEWING_KEY}, event_time, event_type, event_id, device_type
        FROM movie_events WHERE event_type IN ('VIEW_PAUSED', 'VIEW_RESUMED'))
    WINDOW viewing AS (PARTITION BY {_VIEWING_KEY} ORDER BY event_time, event_type, event_id, device_type))
WHERE event_type = 'VIEW_PAUSED' GROUP BY ALL"""

PLAYED_SECONDS = f"""
SELECT event_date, movie_id, CAST(sum(greatest(least(rise, gap), 0)) AS bigint) AS played_seconds,
       count(DISTINCT user_id) AS viewers
FROM (
    SELECT *, progress_seconds - lag(progress_seconds) OVER viewing AS rise,
           date_diff('second', lag(event_time) OVER viewing, event_time) AS gap
    FROM {EVENTS}
    WHERE event_type IN ('VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED') AND progress_seconds >= 0
    WINDOW viewing AS (PARTITION BY {_VIEWING_KEY} ORDER BY event_time, progress_seconds))
GROUP BY ALL"""

MOVIE_DROPOFF = f"""
SELECT movie_id, mark_seconds, count(*) FILTER (reach >= mark_seconds) AS reached, reached / count(*) AS share
FROM (SELECT *, CAST(unnest(generate_series(0, 9000, 600)) AS int) AS mark_seconds FROM {_STARTED_VIEWINGS})
GROUP BY movie_id, mark_seconds"""

PEAK_CONCURRENT_VIEWINGS = f"""
WITH viewings AS {_STARTED_VIEWINGS},
moments AS (
    SELECT start_time AS moment FROM viewings
    UNION SELECT unnest(generate_series(date_trunc('hour', min(start_time)), max(end_time), INTERVAL 1 HOUR))
    FROM viewings)
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS peak_viewings, moment AS peak_time
FROM moments JOIN viewings ON moment BETWEEN start_time AND end_time GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_viewings DESC, moment) = 1"""

ROLLING_ACTIVE_USERS = f"""
SELECT d.event_date, count(DISTINCT user_id) FILTER (a.event_date = d.event_date) AS dau,
       count(DISTINCT user_id) FILTER (a.event_date > d.event_date - 7) AS wau, count(DISTINCT user_id) AS mau,
       coalesce(dau / nullif(mau, 0), 0) AS stickiness
FROM {date_range_sql(EVENTS)} d
LEFT JOIN (SELECT DISTINCT event_date, user_id FROM {EVENTS}) a
  ON a.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date"""

USER_LIFECYCLE = f"""
WITH users AS (
    SELECT list(DISTINCT CAST(date_trunc('week', event_date) AS date)) AS weeks FROM {EVENTS} GROUP BY user_id),
states AS (
    SELECT week_start, list_min(weeks) = week_start AS is_first, list_contains(weeks, week_start) AS now,
           list_contains(weeks, week_start - 7) AS before
    FROM (SELECT DISTINCT CAST(date_trunc('week', event_date) AS date) AS week_start FROM {date_range_sql(EVENTS)})
    JOIN users ON list_min(weeks) <= week_start)
SELECT week_start, count(*) FILTER (now) AS active_users, count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (now AND before) AS kept_users,
       count(*) FILTER (now AND NOT before AND NOT is_first) AS returned_users,
       count(*) FILTER (before AND NOT now) AS lapsed_users
FROM states GROUP BY week_start"""

USER_PROFILES = f"""
WITH streaks AS (
    SELECT user_id, count(DISTINCT event_date) AS days
    FROM (
        SELECT *, event_date - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY event_date) AS int) AS streak
        FROM {EVENTS})
    GROUP BY user_id, streak)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT event_date) AS active_days,
       (SELECT max(days) FROM streaks s WHERE s.user_id = e.user_id) AS longest_streak,
       count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes,
       count(*) FILTER (event_type = 'LIKED') AS likes, count(*) FILTER (event_type = 'SEARCHED') AS searches,
       count(DISTINCT movie_id) FILTER (event_type = 'VIEW_STARTED') AS movies_started,
       first(device_type ORDER BY device_rows DESC, device_type) AS main_device
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, device_type) AS device_rows FROM {EVENTS}) e GROUP BY user_id"""

MOVIE_SCORECARD = f"""
SELECT movie_id, count(*) FILTER (event_type = 'VIEW_STARTED') AS views,
       count(DISTINCT user_id) FILTER (sessions >= 1) AS viewers,
       count(DISTINCT user_id) FILTER (sessions >= 2) AS rewatchers,
       count(DISTINCT user_id) FILTER (event_type = 'LIKED') AS likers,
       {CONVERSION} AS view_conversion, {AVG_WATCH} AS avg_watch_time_seconds,
       coalesce(median(CAST(progress_seconds AS double)) FILTER (event_type = 'VIEW_FINISHED'), 0)
           AS median_watch_time_seconds
FROM movie_events
LEFT JOIN (SELECT movie_id, user_id, count(DISTINCT session_id) AS sessions FROM {STARTS} GROUP BY ALL)
    USING (movie_id, user_id)
GROUP BY movie_id"""

TOP_MOVIE_MOVERS = f"""
WITH places AS {movie_ranks_sql(EVENTS)}
SELECT today.*, before.place AS previous_place, coalesce(before.views, 0) AS previous_views,
       count(*) OVER (PARTITION BY today.movie_id ORDER BY today.event_date) AS days_in_top
FROM places today
LEFT JOIN places before ON before.movie_id = today.movie_id AND before.event_date = today.event_date - 1
WHERE today.place <= 10"""

CO_VIEWED_MOVIES = f"""
WITH watched AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS viewers
    FROM {STARTS} GROUP BY user_id, movie_id)
SELECT a.movie_id,
       CAST(row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id) AS int) AS place,
       b.movie_id AS other_movie_id, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
GROUP BY a.movie_id, b.movie_id, a.viewers, b.viewers QUALIFY place <= 10"""

LINKED_ACCOUNTS = """
WITH RECURSIVE members AS (SELECT DISTINCT session_id, user_id FROM movie_events WHERE session_id != ''),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM members a JOIN members b USING (session_id)),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM movie_events
    UNION SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id"""

DEVICE_HANDOFFS = """
WITH playback AS (
    SELECT *, list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type) AS rank
    FROM movie_events WHERE rank IS NOT NULL),
steps AS (
    SELECT *, lag(device_type) OVER line AS from_device, lag(event_type) OVER line AS type_before,
           lag(progress_seconds) OVER line AS progress_before, lag(event_time) OVER line AS time_before
    FROM playback
    WINDOW line AS (
        PARTITION BY user_id, movie_id ORDER BY event_time, rank, device_type, progress_seconds NULLS FIRST))
SELECT from_device, device_type AS to_device, count(*) AS handoffs, count(DISTINCT user_id) AS users,
       count(*) FILTER (progress_before > 0 AND progress_seconds = 0) AS places_lost,
       avg(date_diff('second', time_before, event_time)) AS mean_gap_seconds
FROM steps WHERE device_type != from_device AND type_before != 'VIEW_FINISHED' GROUP BY ALL"""
