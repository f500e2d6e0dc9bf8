"""DuckDB statements stating what some queries return, over the tables as views.

Each statement reads the workload's tables (registered as DuckDB views under
their own names) and gives the rows the query of the same name must return.
They are written with DuckDB's JSON, regex and time-zone functions,
independently of the Spark plans, and the tests compare both. Instants are
returned as TIMESTAMPTZ; queries whose rows carry random stamps (ids, clock
readings, colours) have no statement.
"""

from __future__ import annotations

# Every event line with its typed fields and the first rejection reason that
# applies (users not checked yet).
LINE_CHECKS_CTE = r"""
lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM event_lines
),
typed AS (
  SELECT file_name, line_no, value, j,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.user_id') END AS t_user,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.color') END AS t_color,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.source') END AS t_source,
         CASE WHEN j IS NOT NULL THEN json_type(j, '$.created') END AS t_created,
         CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.user_id') END AS s_user,
         CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.color') END AS s_color,
         CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.source') END AS s_source,
         CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.created') END AS s_created
  FROM lines
),
split AS (
  SELECT *,
    coalesce(regexp_full_match(s_created,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}(:?\d{2})?)?( [A-Za-z][A-Za-z0-9_/+-]*)?'), false) AS shape_ok,
    regexp_extract(s_created, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})', 1) AS local_part,
    regexp_extract(s_created, '^.{19}\.(\d{1,3})', 1) AS frac,
    regexp_extract(s_created, '^.{19}(\.\d{1,3})?(Z|[+-]\d{2}(:?\d{2})?)', 2) AS off,
    regexp_extract(s_created, '^[^ ]+ (.+)$', 1) AS zone
  FROM typed
),
local AS (
  SELECT *,
    try_strptime(local_part, '%Y-%m-%dT%H:%M:%S')
      + to_milliseconds(CAST(CASE WHEN frac = '' THEN '0' ELSE rpad(frac, 3, '0') END AS BIGINT)) AS local_ts,
    CASE WHEN off IN ('', 'Z') THEN 0
         ELSE (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(off, 2, 2) AS INTEGER) * 60
                 + CASE WHEN length(replace(off, ':', '')) = 5 THEN CAST(substr(replace(off, ':', ''), 4, 2) AS INTEGER) ELSE 0 END)
    END AS off_minutes,
    zone = '' OR zone IN (SELECT name FROM pg_timezone_names()) AS zone_ok
  FROM split
),
instants AS (
  SELECT *,
    CASE WHEN NOT shape_ok OR local_ts IS NULL OR NOT zone_ok THEN NULL
         WHEN off <> '' THEN timezone('UTC', local_ts - to_minutes(off_minutes))
         WHEN zone <> '' THEN timezone(CASE WHEN zone_ok AND zone <> '' THEN zone ELSE 'UTC' END, local_ts)
         ELSE timezone('UTC', local_ts)
    END AS created
  FROM local
),
checked AS (
  SELECT file_name, line_no, value, s_created AS created_text,
    CASE WHEN regexp_full_match(value, '\s*') THEN 'blank'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN t_user IS NULL OR t_user = 'NULL' OR t_color IS NULL OR t_color = 'NULL'
              OR t_source IS NULL OR t_source = 'NULL' OR t_created IS NULL OR t_created = 'NULL' THEN 'missing_field'
         WHEN NOT (t_user IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_user AS BIGINT) IS NOT NULL)
              OR t_color <> 'VARCHAR' OR t_source <> 'VARCHAR' OR t_created <> 'VARCHAR' THEN 'bad_type'
         WHEN created IS NULL THEN 'bad_timestamp'
    END AS reason,
    TRY_CAST(s_user AS BIGINT) AS user_id, s_color AS color, s_source AS source, created,
    t_created
  FROM instants
),
valid_events AS (
  SELECT file_name, line_no, user_id, color, source, created, created_text
  FROM checked WHERE reason IS NULL
),
complete_users AS (
  SELECT id, name, email, country FROM color_users
  WHERE name IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL
),
enriched AS (
  SELECT DISTINCT e.user_id, e.color, e.source, e.created, u.name, u.email, u.country
  FROM valid_events e JOIN complete_users u ON u.id = e.user_id
),
final_reasons AS (
  SELECT c.file_name, c.line_no, c.value,
    CASE WHEN c.reason IS NOT NULL THEN c.reason
         WHEN u.id IS NULL THEN 'unknown_user'
         WHEN u.name IS NULL OR u.email IS NULL OR u.country IS NULL THEN 'incomplete_user'
    END AS reason
  FROM checked c LEFT JOIN color_users u ON c.reason IS NULL AND u.id = c.user_id
)
"""


def _with(body: str) -> str:
    return "WITH " + LINE_CHECKS_CTE.strip() + "\n" + body.strip() + "\n"


PROJECT_EVENTS_SQL = _with("SELECT file_name, line_no, user_id, color, source, created FROM valid_events")

NORMALIZE_TIMESTAMPS_SQL = _with(
    "SELECT file_name, line_no, s_created AS created_text, created FROM instants WHERE t_created = 'VARCHAR'"
)

FORMAT_TIMESTAMPS_SQL = _with(
    """SELECT file_name, line_no, created,
              strftime(timezone('UTC', created), '%Y-%m-%dT%H:%M:%S.%gZ') AS created_iso
       FROM instants WHERE t_created = 'VARCHAR' AND created IS NOT NULL"""
)

LOOKUP_KEYS_SQL = _with("SELECT file_name, line_no, CAST(user_id AS VARCHAR) AS lookup_key FROM valid_events")

FILTER_CREATED_RANGE_SQL = _with(
    """SELECT file_name, line_no, user_id, color, source, created FROM valid_events
       WHERE created BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-19 23:59:59.999+00'"""
)

VALIDATE_EVENT_LINES_SQL = _with("SELECT file_name, line_no, value, reason FROM final_reasons WHERE reason IS NOT NULL")

REJECT_REPORT_SQL = _with(
    """SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS lines,
              count(*) * 1.0 / (SELECT count(*) FROM event_lines) AS share
       FROM final_reasons GROUP BY 1"""
)

DISTINCT_EVENTS_SQL = _with("SELECT DISTINCT user_id, color, source, created FROM valid_events")

ENRICH_DISTINCT_SQL = _with("SELECT user_id, color, source, created, name, email, country FROM enriched")

ENRICH_SQL_SQL = _with(
    """SELECT u.id, u.name, u.email, u.country, e.color, e.source, e.created
       FROM complete_users u JOIN valid_events e ON u.id = e.user_id"""
)

COLOR_BY_COUNTRY_SQL = _with(
    "SELECT country, color, count(*) AS events, count(DISTINCT user_id) AS users FROM enriched GROUP BY 1, 2"
)

DAILY_COLOR_COUNTS_SQL = _with(
    """SELECT CAST(timezone('UTC', created) AS DATE) AS day, color, source, count(*) AS events
       FROM enriched GROUP BY 1, 2, 3"""
)

TOP_ACTIVE_USERS_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, name, events
       FROM (SELECT user_id, min(name) AS name, count(*) AS events FROM enriched GROUP BY user_id)
       QUALIFY rank <= 10"""
)

KEY_SKEW_REPORT_SQL = _with(
    """SELECT user_id, count(*) AS lines, count(*) * 1.0 / (SELECT count(*) FROM valid_events) AS share
       FROM valid_events GROUP BY user_id
       HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid_events)"""
)

DUPLICATE_EVENT_REPORT_SQL = _with(
    """SELECT user_id, color, source, created, count(*) AS copies,
              count(DISTINCT created_text) AS spellings, count(DISTINCT file_name) AS files
       FROM valid_events GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""
)

UNKNOWN_USER_EVENTS_SQL = _with(
    """SELECT file_name, line_no, user_id FROM valid_events e
       WHERE NOT EXISTS (SELECT 1 FROM color_users u WHERE u.id = e.user_id)"""
)

USERS_WITHOUT_EVENTS_SQL = _with(
    """SELECT id, name FROM color_users u
       WHERE NOT EXISTS (SELECT 1 FROM valid_events e WHERE e.user_id = u.id)"""
)

USER_BY_ID_SQL = _with(
    """SELECT id, name, create_date, email, country FROM color_users
       WHERE id IN (SELECT user_id FROM valid_events)"""
)

APPROX_DISTINCT_USERS_ROWS_SQL = _with("SELECT DISTINCT color FROM valid_events")

VALIDATE_USERS_SQL = """
SELECT id, CASE WHEN name IS NULL THEN 'missing_name'
                WHEN email IS NULL THEN 'missing_email'
                ELSE 'missing_country' END AS reason
FROM color_users WHERE name IS NULL OR email IS NULL OR country IS NULL
"""

SCAN_USERS_SQL = "SELECT id, name, create_date, email, country FROM color_users"

SCAN_LINES_SQL = "SELECT value FROM event_lines"

SCAN_STREAM_SQL = "SELECT value, publish_time FROM event_messages"

SCAN_INDEX_SQL = "SELECT body FROM indexed_events WHERE index_name = 'color'"

SINK_STREAM_APPEND_SQL = "SELECT message_id, publish_time, received_at, event_type, value FROM event_messages"

# Ordered validation rules of an ingest request.
REQUEST_RULES_CTE = """
judged AS (
  SELECT r.request_id, r.received_at, r.source, r.id,
         CASE WHEN r.source IS NULL OR r.source = '' OR r.id IS NULL OR r.id = '' THEN 'source or user id error'
              WHEN r.source NOT IN ('mobile', 'site') THEN 'source error'
              WHEN NOT regexp_full_match(r.id, '[0-9]+')
                   OR NOT EXISTS (SELECT 1 FROM color_users u WHERE u.id = TRY_CAST(r.id AS BIGINT)) THEN 'user not found'
         END AS reject_reason,
         TRY_CAST(r.id AS BIGINT) AS user_id
  FROM color_requests r
)
"""

VALIDATE_REQUESTS_SQL = """
SELECT request_id, source, id,
       CASE WHEN source IS NULL OR source = '' OR id IS NULL OR id = '' THEN 'source or user id error'
            WHEN source NOT IN ('mobile', 'site') THEN 'source error' END AS reject_reason
FROM color_requests
"""

KNOWN_USER_REQUESTS_SQL = "WITH " + REQUEST_RULES_CTE.strip() + """
SELECT request_id, source, id, user_id FROM judged WHERE reject_reason IS NULL
"""

UNKNOWN_USER_REQUESTS_SQL = "WITH " + REQUEST_RULES_CTE.strip() + """
SELECT request_id, source, id, reject_reason FROM judged WHERE reject_reason = 'user not found'
"""

REQUEST_OUTCOMES_DAILY_SQL = "WITH " + REQUEST_RULES_CTE.strip() + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, coalesce(reject_reason, 'accepted') AS outcome,
       count(*) AS requests
FROM judged GROUP BY 1, 2
"""

LOOKUP_ERROR_REPORT_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, status, count(*) AS calls,
       count(DISTINCT lookup_key) AS distinct_keys, count(*) FILTER (WHERE body = '') AS empty_bodies
FROM user_lookups GROUP BY 1, 2
"""

STREAM_REDELIVERY_DEDUPE_SQL = """
SELECT message_id, publish_time, received_at, event_type, value
FROM event_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, publish_time, event_type, value) = 1
"""

ASSIGN_WINDOWS_SQL = """
SELECT message_id, publish_time,
       make_timestamptz(epoch_us(publish_time) - epoch_us(publish_time) % 1000000) AS window_start,
       make_timestamptz(epoch_us(publish_time) - epoch_us(publish_time) % 1000000 + 1000000) AS window_end
FROM event_messages
"""

# Micro-batches of one minute of arrival; a batch's watermark is the largest
# publish time of all earlier batches minus two seconds.
def stream_batches_cte(window_us: int = 1_000_000) -> str:
    return f"""
batched AS (
  SELECT *, epoch_us(received_at) // 60000000 AS batch,
         epoch_us(publish_time) - epoch_us(publish_time) % {window_us} AS w_start_us
  FROM event_messages
),
marks AS (
  SELECT batch, max(max_pub) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000000 AS mark_us
  FROM (SELECT batch, max(epoch_us(publish_time)) AS max_pub FROM batched GROUP BY batch)
),
judged_messages AS (
  SELECT b.*, m.mark_us, coalesce(b.w_start_us + {window_us} <= m.mark_us, false) AS late
  FROM batched b JOIN marks m USING (batch)
)
"""


STREAM_BATCHES_CTE = stream_batches_cte()


def _stream_with(body: str, window_us: int = 1_000_000) -> str:
    """On-time delivery rows checked like event lines (one numbered row each), then ``body``."""
    checks = LINE_CHECKS_CTE.strip().replace(
        "FROM event_lines", "FROM (SELECT 'message' AS file_name, rid AS line_no, value FROM ontime)"
    )
    return (
        "WITH " + stream_batches_cte(window_us).strip() + ",\n"
        "ontime AS (SELECT row_number() OVER (ORDER BY message_id, publish_time, received_at, event_type, value) AS rid, *"
        " FROM judged_messages WHERE NOT late),\n"
        + checks + ",\n"
        "windowed AS (\n"
        "  SELECT make_timestamptz(o.w_start_us) AS window_start, make_timestamptz(o.w_start_us + " + str(window_us) + ") AS window_end,\n"
        "         v.user_id, u.name, u.email, u.country, v.color, v.source, v.created\n"
        "  FROM valid_events v JOIN ontime o ON o.rid = v.line_no JOIN complete_users u ON u.id = v.user_id\n"
        ")\n" + body.strip() + "\n"
    )


STREAM_ENRICH_DISTINCT_SQL = _stream_with("SELECT DISTINCT * FROM windowed")

STREAM_ENRICH_SQL_SQL = _stream_with("SELECT * FROM windowed")

STREAM_ENRICH_SQL_FANOUT_SQL = _stream_with("""
SELECT w.window_start, w.window_end, w.user_id, w.name, w.email, w.country, w.color, w.source, w.created
FROM windowed w
JOIN (SELECT window_start, user_id, count(*) AS n FROM windowed GROUP BY 1, 2) c USING (window_start, user_id),
     range(c.n)
""")

STREAM_WINDOW_COUNTS_SQL = (
    "WITH " + stream_batches_cte(60_000_000).strip() + ",\n"
    "ontime AS (SELECT row_number() OVER (ORDER BY message_id, publish_time, received_at, event_type, value) AS rid, *"
    " FROM judged_messages WHERE NOT late),\n"
    + LINE_CHECKS_CTE.strip().replace(
        "FROM event_lines", "FROM (SELECT 'message' AS file_name, rid AS line_no, value FROM ontime)"
    )
    + """
SELECT make_timestamptz(o.w_start_us) AS window_start, make_timestamptz(o.w_start_us + 60000000) AS window_end,
       count(*) AS messages, count(c.user_id) FILTER (WHERE c.reason IS NULL) AS valid_events,
       count(DISTINCT c.user_id) FILTER (WHERE c.reason IS NULL) AS distinct_users
FROM ontime o JOIN checked c ON c.line_no = o.rid
GROUP BY o.w_start_us
"""
)

STREAM_LATE_DATA_SQL = "WITH " + STREAM_BATCHES_CTE.strip() + """
SELECT message_id, publish_time, received_at, make_timestamptz(w_start_us) AS window_start,
       make_timestamptz(mark_us) AS watermark
FROM judged_messages WHERE late
"""

INDEX_DUPLICATE_DOCS_SQL = """
SELECT doc_id, list_sort(list(DISTINCT index_name)) AS indices, min(body) = max(body) AS same_body
FROM indexed_events GROUP BY doc_id HAVING count(DISTINCT index_name) >= 2
"""

LOOKUP_USERS_SQL = _with("""
SELECT k.lookup_key, r.status,
       CASE WHEN r.status = 200 AND r.body <> '' THEN r.body END AS body
FROM (SELECT DISTINCT CAST(user_id AS VARCHAR) AS lookup_key FROM valid_events) k
LEFT JOIN (
  SELECT lookup_key, status, body FROM user_lookups
  QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, body) = 1
) r USING (lookup_key)
""")

LOOKUP_WITH_RETRIES_SQL = """
WITH attempts AS (
  SELECT lookup_key, status, body,
         row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at, body) AS n,
         CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
  FROM user_lookups
),
used AS (SELECT * FROM attempts WHERE n <= 3),
ends AS (
  SELECT lookup_key, coalesce(min(n) FILTER (WHERE good), max(n)) AS end_n FROM used GROUP BY lookup_key
)
SELECT u.lookup_key, CAST(u.n AS INTEGER) AS attempts, u.status, u.good AS resolved,
       CASE WHEN u.good THEN u.body END AS body
FROM used u JOIN ends e ON u.lookup_key = e.lookup_key AND u.n = e.end_n
"""

PROJECT_USERS_SQL = """
SELECT lookup_key, fetched_at, CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
       json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.email') AS email,
       json_extract_string(j, '$.country') AS country
FROM (
  SELECT lookup_key, fetched_at,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body END AS j
  FROM user_lookups
)
WHERE j IS NOT NULL
  AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) IS NOT NULL
  AND json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.email') = 'VARCHAR'
  AND json_type(j, '$.country') = 'VARCHAR'
"""

ONE_USER_PER_KEY_SQL = "WITH projected AS (" + PROJECT_USERS_SQL.strip() + """)
SELECT id, name, email, country FROM projected
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, email, country) = 1
"""

USER_DIMENSION_UPSERT_SQL = """
WITH replies AS (
  SELECT lookup_key, fetched_at, body,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body END AS j
  FROM user_lookups
),
usable AS (
  SELECT TRY_CAST(lookup_key AS BIGINT) AS id, fetched_at, body, j FROM replies
  WHERE j IS NOT NULL
    AND regexp_full_match(lookup_key, '-?[0-9]+')
    AND (json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
         OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')))
    AND TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) = TRY_CAST(lookup_key AS BIGINT)
),
latest AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC) = 1
)
SELECT coalesce(u.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN json_extract_string(l.j, '$.name') ELSE u.name END AS name,
       CASE WHEN l.id IS NOT NULL THEN json_extract_string(l.j, '$.create_date') ELSE u.create_date END AS create_date,
       CASE WHEN l.id IS NOT NULL THEN json_extract_string(l.j, '$.email') ELSE u.email END AS email,
       CASE WHEN l.id IS NOT NULL THEN json_extract_string(l.j, '$.country') ELSE u.country END AS country
FROM color_users u FULL OUTER JOIN latest l ON u.id = l.id
"""

ORACLE_SQL: dict[str, str] = {
    "user_dimension_upsert": USER_DIMENSION_UPSERT_SQL,
    "project_events": PROJECT_EVENTS_SQL,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS_SQL,
    "format_timestamps": FORMAT_TIMESTAMPS_SQL,
    "lookup_keys": LOOKUP_KEYS_SQL,
    "filter_created_range": FILTER_CREATED_RANGE_SQL,
    "validate_event_lines": VALIDATE_EVENT_LINES_SQL,
    "reject_report": REJECT_REPORT_SQL,
    "distinct_events": DISTINCT_EVENTS_SQL,
    "enrich_distinct": ENRICH_DISTINCT_SQL,
    "enrich_sql": ENRICH_SQL_SQL,
    "color_by_country": COLOR_BY_COUNTRY_SQL,
    "daily_color_counts": DAILY_COLOR_COUNTS_SQL,
    "top_active_users": TOP_ACTIVE_USERS_SQL,
    "key_skew_report": KEY_SKEW_REPORT_SQL,
    "duplicate_event_report": DUPLICATE_EVENT_REPORT_SQL,
    "unknown_user_events": UNKNOWN_USER_EVENTS_SQL,
    "users_without_events": USERS_WITHOUT_EVENTS_SQL,
    "user_by_id": USER_BY_ID_SQL,
    "validate_users": VALIDATE_USERS_SQL,
    "scan_users": SCAN_USERS_SQL,
    "scan_lines": SCAN_LINES_SQL,
    "scan_stream": SCAN_STREAM_SQL,
    "scan_index": SCAN_INDEX_SQL,
    "sink_stream_append": SINK_STREAM_APPEND_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "known_user_requests": KNOWN_USER_REQUESTS_SQL,
    "unknown_user_requests": UNKNOWN_USER_REQUESTS_SQL,
    "request_outcomes_daily": REQUEST_OUTCOMES_DAILY_SQL,
    "lookup_error_report": LOOKUP_ERROR_REPORT_SQL,
    "stream_redelivery_dedupe": STREAM_REDELIVERY_DEDUPE_SQL,
    "assign_windows": ASSIGN_WINDOWS_SQL,
    "stream_late_data": STREAM_LATE_DATA_SQL,
    "stream_enrich_distinct": STREAM_ENRICH_DISTINCT_SQL,
    "stream_enrich_sql": STREAM_ENRICH_SQL_SQL,
    "stream_enrich_sql_fanout": STREAM_ENRICH_SQL_FANOUT_SQL,
    "stream_window_counts": STREAM_WINDOW_COUNTS_SQL,
    "index_duplicate_docs": INDEX_DUPLICATE_DOCS_SQL,
    "lookup_users": LOOKUP_USERS_SQL,
    "lookup_with_retries": LOOKUP_WITH_RETRIES_SQL,
    "project_users": PROJECT_USERS_SQL,
    "one_user_per_key": ONE_USER_PER_KEY_SQL,
}
