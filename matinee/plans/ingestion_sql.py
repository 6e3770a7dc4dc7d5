"""DuckDB SQL for validation, decoding and event store queries."""

EVENT_COLUMNS = "event_id, user_id, movie_id, event_type, event_time, device_type, session_id, progress_seconds"

_EVENT_TYPES = "('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'LIKED', 'SEARCHED')"
_DEVICE_TYPES = "('MOBILE', 'DESKTOP', 'TV', 'TABLET')"


def _json_string_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


_FIELDS = f"""
    {_json_string_sql("user_id")} AS user_id, {_json_string_sql("movie_id")} AS movie_id, {_json_string_sql("event_type")} AS event_type,
    {_json_string_sql("device_type")} AS device_type, {_json_string_sql("session_id")} AS session_id,
    coalesce(json_type(doc, '$.progress_seconds'), 'NULL') AS progress_type,
    doc ->> '$.progress_seconds' AS progress_text"""

ELEMENTS = f"""(
WITH bodies AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS json) END AS whole FROM event_requests),
lists AS (
    SELECT *, CASE WHEN json_type(whole) = 'ARRAY' THEN json_extract(whole, '$[*]') ELSE [whole] END AS docs
    FROM bodies),
split AS (
    SELECT request_id, received_at, whole IS NULL AS unreadable, unnest(docs) AS doc,
           CAST(generate_subscripts(docs, 1) - 1 AS int) AS element_index
    FROM lists),
typed AS (
    SELECT *, CASE WHEN progress_type = 'DOUBLE' AND try_cast(progress_text AS double) % 1 = 0
                     OR regexp_full_match(progress_text, '-?[0-9]+')
                   THEN try_cast(progress_text AS int) END AS progress_seconds
    FROM (SELECT *, {_FIELDS} FROM split))
SELECT *, CASE
    WHEN unreadable THEN 'body'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'element'
    ELSE concat_ws(',',
        if(user_id IS NULL, 'user_id', NULL),
        if(movie_id IS NULL, 'movie_id', NULL),
        if(event_type IN {_EVENT_TYPES}, NULL, 'event_type'),
        if(device_type IN {_DEVICE_TYPES}, NULL, 'device_type'),
        if(session_id IS NULL, 'session_id', NULL),
        if(progress_seconds IS NULL AND progress_type != 'NULL', 'progress_seconds', NULL)) END AS errors
FROM typed)"""

ELEMENT_VALIDATION_RESULTS = (
    f"SELECT request_id, element_index, errors = '' AS is_valid, errors FROM {ELEMENTS}"
)

REQUEST_VALIDATION_RESULTS = f"""
SELECT request_id,
       CAST(if(bool_or(unreadable), NULL, count(errors)) AS int) AS element_count,
       CAST(if(bool_or(unreadable), NULL, count(*) FILTER (errors != '')) AS int) AS invalid_count,
       min(element_index) FILTER (errors NOT IN ('', 'body')) AS first_invalid_index,
       coalesce(invalid_count = 0, false) AS accepted
FROM event_requests LEFT JOIN {ELEMENTS} USING (request_id) GROUP BY request_id"""

ACCEPTED_ELEMENTS = f"""(
SELECT *, CAST(received_at AS date) AS event_date
FROM {ELEMENTS} QUALIFY bool_and(errors = '') OVER (PARTITION BY request_id))"""

PUBLISHED_EVENTS_WITHOUT_IDS = f"""
SELECT request_id, element_index, user_id AS message_key, user_id, movie_id, event_type,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS time_text, device_type, session_id, progress_seconds
FROM {ACCEPTED_ELEMENTS}"""

VALIDATED_MESSAGES = f"""(
WITH docs AS (
    SELECT *, CASE WHEN json_valid(message_value) THEN CAST(message_value AS json) END AS doc
    FROM event_messages),
typed AS (
    SELECT *, if(progress_type IN ('BIGINT', 'UBIGINT'), try_cast(progress_text AS int), NULL) AS progress_seconds
    FROM (SELECT *, {_json_string_sql("event_id")} AS event_id, {_json_string_sql("timestamp")} AS time_text, {_FIELDS} FROM docs))
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN (event_id || user_id || movie_id || event_type || time_text || device_type || session_id) IS NULL
      OR progress_seconds IS NULL AND progress_type != 'NULL' THEN 'bad_field'
    ELSE 'ok' END AS outcome
FROM typed)"""

DECODED_MESSAGES = f"""
SELECT log_partition, log_offset, outcome,
       if(outcome = 'ok', COLUMNS(['event_id', 'user_id', 'movie_id', 'event_type']), NULL) AS "\\0",
       if(outcome = 'ok', COLUMNS(['time_text', 'device_type', 'session_id', 'progress_seconds']), NULL) AS "\\0"
FROM {VALIDATED_MESSAGES}"""

_ISO_TIME_PATTERN = (
    r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d{1,9})?"
    r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?"
)


def _normalize_sql(events: str) -> str:
    return rf"""(
    SELECT *, CASE WHEN regexp_full_match(time_text, '{_ISO_TIME_PATTERN}')
                   THEN try_cast(regexp_replace(time_text, '{_ISO_TIME_PATTERN}', '\1\2') AS timestamptz) END AS event_time,
           CAST(event_time AS date) AS event_date
    FROM {events})"""


NORMALIZED_EVENTS = f"SELECT * FROM {_normalize_sql('queued_events')}"

NORMALIZED_MESSAGES = _normalize_sql(VALIDATED_MESSAGES)

VALID_MESSAGES = f"(SELECT * FROM {NORMALIZED_MESSAGES} WHERE outcome = 'ok' AND event_time IS NOT NULL)"

ROUTED_MESSAGES = """
SELECT log_partition, log_offset, route, schema_id,
       CASE route WHEN 'avro' THEN size - 5 WHEN 'json' THEN size END AS payload_bytes
FROM (SELECT *, hex(encode(message_value)) AS digits, strlen(message_value) AS size,
             CASE WHEN digits LIKE '00%' AND size > 5 THEN CAST('0x' || digits[3:10] AS bigint) END AS schema_id,
             CASE WHEN schema_id = 1 THEN 'avro' WHEN schema_id IS NOT NULL THEN 'foreign_schema'
                  WHEN digits LIKE '00%' THEN 'cut_off'
                  WHEN regexp_matches(digits, '^(20|09|0A|0D)*7B') THEN 'json' ELSE 'unknown' END AS route
      FROM event_messages)"""

AVRO_EVENTS = f"SELECT * FROM queued_events WHERE event_type IN {_EVENT_TYPES} AND device_type IN {_DEVICE_TYPES}"

_VALID_QUEUED_EVENTS = f"SELECT {EVENT_COLUMNS}, event_date FROM ({NORMALIZED_EVENTS}) WHERE event_time IS NOT NULL"

APPENDED_STORE = f"""
SELECT {EVENT_COLUMNS}, CAST(event_time AS date) AS event_date FROM movie_events UNION ALL {_VALID_QUEUED_EVENTS}"""

_DEDUP_CONDITION = """row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time, user_id, movie_id, event_type, device_type, session_id, progress_seconds NULLS FIRST) = 1"""

NEWLY_MERGED_EVENTS = f"SELECT * FROM ({_VALID_QUEUED_EVENTS}) ANTI JOIN movie_events USING (event_id) QUALIFY {_DEDUP_CONDITION}"

RECOVERED_EVENTS = f"""
WITH sent AS (
    SELECT {EVENT_COLUMNS}, time_text FROM {NORMALIZED_MESSAGES} WHERE outcome = 'ok'
    UNION ALL SELECT {EVENT_COLUMNS}, time_text FROM ({NORMALIZED_EVENTS})),
reread AS (
    SELECT * REPLACE (CASE
        WHEN regexp_full_match(time_text, '[0-9]{{9,10}}|[0-9]{{13}}')
        THEN to_timestamp(CAST(left(time_text, 10) AS bigint))
        ELSE CAST(try_strptime(time_text, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
                                           '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S', '%Y%m%d%H%M%S']) AS timestamptz)
        END AS event_time)
    FROM sent ANTI JOIN (SELECT event_id FROM sent WHERE event_time IS NOT NULL) USING (event_id))
SELECT {EVENT_COLUMNS}, CAST(event_time AS date) AS event_date
FROM reread WHERE event_time IS NOT NULL QUALIFY {_DEDUP_CONDITION}"""

STORE_CONTENTS = """
SELECT CAST(event_time AS date) AS event_date, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
       CAST(coalesce(sum(progress_seconds), 0) AS bigint) AS progress_sum
FROM movie_events GROUP BY event_date"""

EVENTS_ON_DATE = f"SELECT {EVENT_COLUMNS} FROM movie_events WHERE CAST(event_time AS date) = DATE '2025-03-30'"

EVENT_WITH_SMALLEST_ID = """
SELECT event_id, user_id, movie_id, event_type, device_type, session_id, progress_seconds
FROM movie_events WHERE event_id = (SELECT min(event_id) FROM movie_events)"""

EVENTS_WITH_RECEIPTS = f"SELECT {EVENT_COLUMNS} FROM movie_events SEMI JOIN publish_receipts USING (event_id)"
