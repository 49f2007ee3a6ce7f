"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

The statements read the same tables as the Spark jobs, registered as views
named ``access_lines``, ``log_files`` and ``requests``. They are an
independent statement of each result, used by the tests to check the Spark
plans: the line grammar is restated with RE2 patterns (no look-ahead) and the
wall clock with ``try_strptime``.
"""

from __future__ import annotations

# The six ASCII whitespace characters and their complement, as RE2 classes.
_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

_FIELDS = rf"""
    regexp_extract(line, '^({_NWS}+){_WS}', 1) AS host,
    regexp_extract(line, '\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) [+-][0-9]{{4}}\]', 1) AS stamp,
    regexp_extract(line, '(?s)^[^"]*"([A-Z]+{_WS}.*?){_WS}+HTTP[^ \t\n\x0B\f\r"]*"', 1) AS path,
    regexp_extract(line, '(?s)^[^"]*".*?"{_WS}+([0-9]{{3}})(?:{_WS}|$)', 1) AS status_text,
    regexp_extract(line, '(?s)^[^"]*".*?"{_WS}+[0-9]{{3}}(?:{_WS}+({_NWS}*)|$)', 1) AS size_text,
    NOT regexp_matches(line, '{_NWS}') AS blank
"""

# Every access_lines row with its parsed fields (blank lines included).
ALL_PARSED = f"""(
  SELECT log_file, line_no, line, shipped_at, blank, host,
    try_strptime(
      substr(stamp, 8, 4) || '-'
      || lpad(CAST(list_position({_MONTHS}, lower(substr(stamp, 4, 3))) AS VARCHAR), 2, '0')
      || '-' || substr(stamp, 1, 2) || ' ' || substr(stamp, 13, 8),
      '%Y-%m-%d %H:%M:%S') AS "timestamp",
    path,
    TRY_CAST(nullif(status_text, '') AS INTEGER) AS status,
    CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS content_size
  FROM (SELECT log_file, line_no, coalesce(line, '') AS line, shipped_at, {_FIELDS} FROM access_lines)
)"""

# The non-blank lines, parsed: the input of every line report.
PARSED = f"(SELECT * FROM {ALL_PARSED} WHERE NOT blank)"

NON_BLANK_LINE_VALUES = f"SELECT line AS value FROM {PARSED}"
NON_BLANK_LINE_COUNT = f"SELECT count(*) AS lines FROM {PARSED}"
PARSED_ROW_COUNT = f"SELECT count(*) AS parsed FROM {PARSED}"

ALL_LINES_PARSED = f"""
SELECT log_file, line_no, host, "timestamp", path, status, content_size FROM {ALL_PARSED}"""
LINE_HOSTS = f"SELECT log_file, line_no, host FROM {ALL_PARSED}"
LINE_TIMESTAMPS = f'SELECT log_file, line_no, "timestamp" FROM {ALL_PARSED}'
LINE_PATHS = f"SELECT log_file, line_no, path FROM {ALL_PARSED}"
LINE_STATUSES = f"SELECT log_file, line_no, status FROM {ALL_PARSED}"
LINE_CONTENT_SIZES = f"SELECT log_file, line_no, content_size FROM {ALL_PARSED}"

PARSED_LINES_WITH_FILE = f"""
SELECT log_file, host, "timestamp", path, status, content_size FROM {PARSED}"""
PARSED_LINES_WITH_POSITION = f"""
SELECT log_file, line_no, host, "timestamp", path, status, content_size FROM {PARSED}"""

MALFORMED_LINES = f"""
SELECT log_file, line_no, line,
  concat_ws(',',
    CASE WHEN host = '' THEN 'host' END,
    CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
    CASE WHEN path = '' THEN 'path' END,
    CASE WHEN status IS NULL THEN 'status' END) AS bad_fields
FROM {PARSED}
WHERE host = '' OR "timestamp" IS NULL OR path = '' OR status IS NULL"""

PARSE_FAILURE_COUNTS = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE host = '') AS h,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS t,
         count(*) FILTER (WHERE path = '') AS p,
         count(*) FILTER (WHERE status IS NULL) AS s,
         count(*) FILTER (WHERE content_size IS NULL) AS z,
         count(*) AS n
  FROM {PARSED})
SELECT 'host' AS field, h AS unread, n AS lines FROM c
UNION ALL SELECT 'timestamp', t, n FROM c
UNION ALL SELECT 'path', p, n FROM c
UNION ALL SELECT 'status', s, n FROM c
UNION ALL SELECT 'content_size', z, n FROM c"""


def _status_counts(source: str) -> str:
    return f'SELECT status, count(*) AS "count" FROM {source} GROUP BY status'


def _frequent(source: str, key: str, threshold: int) -> str:
    return f'SELECT {key}, count(*) AS "count" FROM {source} GROUP BY {key} HAVING count(*) >= {threshold}'


def _summary(source: str) -> str:
    return f"""
SELECT CAST(avg(content_size) AS DOUBLE) AS "Average", max(content_size) AS "Max",
       min(content_size) AS "Min", count(DISTINCT host) AS unique_host
FROM {source}"""


def _report_row_counts(source: str) -> str:
    return f"""
SELECT 'stats' AS report, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'httpStatusStats', count(*) FROM ({_status_counts(source)})
UNION ALL SELECT 'frequentHosts', count(*) FROM ({_frequent(source, 'host', 5)})
UNION ALL SELECT 'frequentPath', count(*) FROM ({_frequent(source, 'path', 100)})"""


_ERRORS = "(SELECT * FROM requests WHERE status IS NOT NULL AND status <> 200)"
_LINE_ERRORS = f"(SELECT * FROM {PARSED} WHERE status IS NOT NULL AND status <> 200)"

LINE_STATUS_COUNTS = _status_counts(PARSED)
LINE_TRAFFIC_SUMMARY = _summary(PARSED)
LINE_FREQUENT_HOSTS = _frequent(PARSED, "host", 5)
LINE_FREQUENT_PATHS = _frequent(PARSED, "path", 100)
LINE_FREQUENT_ERROR_PATHS = _frequent(_LINE_ERRORS, "path", 100)
LINE_NOT_FOUND_ROWS = f"""
SELECT log_file, line_no, host, "timestamp", path, status, content_size FROM {ALL_PARSED}
WHERE status = 404"""
LINE_REPORT_ROW_COUNTS = _report_row_counts(PARSED)
LINE_HOURLY_STATUS_COUNTS = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, status, count(*) AS "count"
FROM {PARSED} WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""

PER_FILE_LINE_COUNTS = f"""
SELECT f.log_file, f.server,
       count(p.line_no) FILTER (WHERE NOT p.blank) AS lines,
       count(p.line_no) FILTER (WHERE p.blank) AS blank_lines
FROM log_files f LEFT JOIN {ALL_PARSED} p ON p.log_file = f.log_file
GROUP BY f.log_file, f.server"""

_PARSED_WITH_SERVER = f"""(
  SELECT p.*, f.server FROM {PARSED} p LEFT JOIN log_files f ON p.log_file = f.log_file)"""

PER_SERVER_STATUS_COUNTS = f"""
SELECT server, status, count(*) AS "count" FROM {_PARSED_WITH_SERVER} GROUP BY server, status"""

PER_SERVER_TRAFFIC_SUMMARY = f"""
SELECT server, count(*) AS lines, CAST(avg(content_size) AS DOUBLE) AS "Average",
       max(content_size) AS "Max", min(content_size) AS "Min", count(DISTINCT host) AS unique_host
FROM {_PARSED_WITH_SERVER} GROUP BY server"""

CONTENT_SIZE_STATS = """
SELECT CAST(avg(content_size) AS DOUBLE) AS "Average", max(content_size) AS "Max",
       min(content_size) AS "Min"
FROM requests"""

CONTENT_SIZE_STATS_BY_STATUS = """
SELECT status, count(*) AS requests, CAST(avg(content_size) AS DOUBLE) AS "Average",
       max(content_size) AS "Max", min(content_size) AS "Min"
FROM requests GROUP BY status"""

STATUS_COUNTS = _status_counts("requests")
FREQUENT_HOSTS = _frequent("requests", "host", 5)
FREQUENT_PATHS = _frequent("requests", "path", 100)
FREQUENT_ERROR_PATHS = _frequent(_ERRORS, "path", 100)
FREQUENT_ERROR_HOSTS = _frequent(_ERRORS, "host", 5)
NOT_FOUND_PATHS = 'SELECT path, count(*) AS "count" FROM requests WHERE status = 404 GROUP BY path'
UNIQUE_HOSTS = "SELECT count(DISTINCT host) AS unique_host FROM requests"
DISTINCT_PATH_COUNT = "SELECT count(DISTINCT path) AS paths FROM requests"
TRAFFIC_SUMMARY = _summary("requests")
SUMMARY_LABELLED = f"""
SELECT "Average" AS "Average_content_size", "Max" AS "Max_package_size",
       "Min" AS "Min_package_size", unique_host AS num_unique_hosts
FROM ({TRAFFIC_SUMMARY})"""
NOT_FOUND_REQUESTS = """
SELECT host, "timestamp", path, status, content_size FROM requests WHERE status = 404"""
NON_200_REQUESTS = """
SELECT host, "timestamp", path, status, content_size FROM requests
WHERE status IS NOT NULL AND status <> 200"""


def _ranked(source: str, key: str, limit: int | None) -> str:
    keep = f"WHERE position <= {limit}" if limit else ""
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "count" DESC, {key} ASC NULLS FIRST) AS INTEGER) AS position,
         {key}, "count"
  FROM ({source})) {keep}"""


TOP_HOSTS = _ranked(FREQUENT_HOSTS, "host", 5)
TOP_PATHS = _ranked(FREQUENT_PATHS, "path", 5)
STATUS_BY_FREQUENCY = _ranked(STATUS_COUNTS, "status", None)

HOURLY_STATUS_COUNTS = """
SELECT date_trunc('hour', "timestamp") AS hour, status, count(*) AS "count"
FROM requests GROUP BY 1, 2"""
HOURLY_UNIQUE_HOSTS = """
SELECT date_trunc('hour', "timestamp") AS hour, count(DISTINCT host) AS unique_host,
       count(*) AS requests
FROM requests GROUP BY 1"""
DAILY_TRAFFIC_SUMMARY = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS requests,
       CAST(avg(content_size) AS DOUBLE) AS "Average", max(content_size) AS "Max",
       min(content_size) AS "Min", count(DISTINCT host) AS unique_host
FROM requests GROUP BY 1"""

REQUEST_REPORT_ROW_COUNTS = _report_row_counts("requests")

REQUEST_BUNDLE_CONTENTS = f"""
SELECT 'stats' AS report, CAST(1 AS BIGINT) AS row_count,
       CAST((SELECT count(DISTINCT host) FROM requests) AS BIGINT) AS count_sum
UNION ALL SELECT 'httpStatusStats', count(*), CAST(sum("count") AS BIGINT) FROM ({STATUS_COUNTS})
UNION ALL SELECT 'frequentHosts', count(*), CAST(sum("count") AS BIGINT) FROM ({FREQUENT_HOSTS})
UNION ALL SELECT 'frequentPath', count(*), CAST(sum("count") AS BIGINT) FROM ({FREQUENT_PATHS})"""

REQUEST_DASHBOARD = f"""
SELECT 'top_hosts' AS panel, position, host AS label, CAST("count" AS DOUBLE) AS value
FROM ({TOP_HOSTS})
UNION ALL
SELECT 'top_paths', position, path, CAST("count" AS DOUBLE) FROM ({TOP_PATHS})
UNION ALL
SELECT 'status_by_frequency', position, CAST(status AS VARCHAR), CAST("count" AS DOUBLE)
FROM ({STATUS_BY_FREQUENCY})
UNION ALL
SELECT 'summary', 1, 'Average_content_size', "Average" FROM ({TRAFFIC_SUMMARY})
UNION ALL
SELECT 'summary', 2, 'Max_package_size', CAST("Max" AS DOUBLE) FROM ({TRAFFIC_SUMMARY})
UNION ALL
SELECT 'summary', 3, 'Min_package_size', CAST("Min" AS DOUBLE) FROM ({TRAFFIC_SUMMARY})
UNION ALL
SELECT 'summary', 4, 'num_unique_hosts', CAST(unique_host AS DOUBLE) FROM ({TRAFFIC_SUMMARY})"""

REQUEST_METHOD_COUNTS = r"""
SELECT regexp_extract(path, '^([A-Z]+)[ \t\n\x0B\f\r]', 1) AS method, count(*) AS "count"
FROM requests GROUP BY 1"""

STATUS_SHARE_BY_HOUR = """
SELECT hour, status, "count", "count" / sum("count") OVER (PARTITION BY hour) AS share
FROM (SELECT date_trunc('hour', "timestamp") AS hour, status, count(*) AS "count"
      FROM requests GROUP BY 1, 2)"""

LATE_LINES_PER_FILE = f"""
WITH s AS (SELECT log_file, line_no, "timestamp" AS ts FROM {PARSED}),
prev AS (SELECT log_file, line_no + 1 AS line_no, max(ts) AS prev_ts FROM s
         WHERE ts IS NOT NULL GROUP BY 1, 2),
g AS (SELECT s.log_file,
             CASE WHEN s.ts < prev.prev_ts THEN date_diff('second', s.ts, prev.prev_ts) END AS late
      FROM s LEFT JOIN prev ON s.log_file = prev.log_file AND s.line_no = prev.line_no)
SELECT f.log_file, f.server, coalesce(count(g.log_file), 0) AS lines,
       coalesce(count(g.late), 0) AS late_lines, max(g.late) AS max_late_seconds
FROM log_files f LEFT JOIN g ON g.log_file = f.log_file
GROUP BY f.log_file, f.server"""

REDELIVERED_LINES_PER_FILE = """
WITH c AS (SELECT log_file, line_no, line, count(*) AS n FROM access_lines GROUP BY 1, 2, 3)
SELECT f.log_file, f.server, coalesce(sum(c.n), 0) AS rows, count(c.log_file) AS distinct_lines,
       coalesce(sum(c.n), 0) - count(c.log_file) AS redelivered
FROM log_files f LEFT JOIN c ON c.log_file = f.log_file
GROUP BY f.log_file, f.server"""

TOP_ERROR_PATHS_BY_SERVER = f"""
SELECT server, position, path, "count" FROM (
  SELECT server, path, "count",
         CAST(row_number() OVER (PARTITION BY server ORDER BY "count" DESC, path ASC) AS INTEGER) AS position
  FROM (SELECT f.server, p.path, count(*) AS "count"
        FROM {_LINE_ERRORS} p LEFT JOIN log_files f ON p.log_file = f.log_file
        GROUP BY 1, 2))
WHERE position <= 5"""

STATUS_CLASS_COUNTS = """
SELECT CAST(floor(status / 100) AS BIGINT) || 'xx' AS status_class, count(*) AS "count"
FROM requests GROUP BY 1"""

HOURLY_BYTES = """
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS requests,
       CAST(coalesce(sum(content_size), 0) AS DECIMAL(38,0)) AS bytes
FROM requests GROUP BY 1"""

TOP_BANDWIDTH_PATHS = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY bytes DESC, path ASC) AS INTEGER) AS position,
         path, bytes, requests
  FROM (SELECT path, CAST(coalesce(sum(content_size), 0) AS DECIMAL(38,0)) AS bytes, count(*) AS requests
        FROM requests GROUP BY path))
WHERE position <= 5"""

DAILY_SESSIONS = """
WITH r AS (SELECT host, "timestamp" AS ts FROM requests WHERE "timestamp" IS NOT NULL),
g AS (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS prev FROM r)
SELECT CAST(ts AS DATE) AS day, count(*) AS sessions, count(DISTINCT host) AS hosts
FROM g WHERE prev IS NULL OR date_diff('second', prev, ts) > 1800
GROUP BY 1"""

# A row per day and path with requests on that day, against the day before.
SLOW_GROWTH_PATHS = """
WITH d AS (SELECT CAST("timestamp" AS DATE) AS day, path, count(*) AS n FROM requests WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT a.day, a.path, coalesce(b.n, 0) AS previous_count, a.n AS count, a.n - coalesce(b.n, 0) AS rise
      FROM d a LEFT JOIN d b ON b.path = a.path AND b.day = a.day - 1 WHERE a.day > (SELECT min(day) FROM d)),
p AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, path) AS position, path, previous_count, count, rise FROM r WHERE rise > 0)
SELECT * FROM p WHERE position <= 5"""

HOST_RETENTION = """
WITH d AS (SELECT DISTINCT host, CAST("timestamp" AS DATE) AS day FROM requests WHERE "timestamp" IS NOT NULL),
f AS (SELECT host, min(day) AS first_day FROM d GROUP BY 1)
SELECT first_day, day - first_day AS days_later, count(*) AS hosts FROM d JOIN f USING (host) GROUP BY 1, 2"""


# What follows the status, then the size and the quoted fields (group 1: referrer, group 2: agent, with quotes).
_TAIL = rf"""regexp_extract(line, '(?s)^[^"]*".*?"{_WS}+[0-9]{{3}}({_WS}.*|$)', 1)"""
_QUOTED = r'"(?:[^"\\]|\\+[^\\])*"'
_SIZE = f"(?s)^{_WS}+(?:[0-9]+|-){_WS}+"
_REFERRER = f"regexp_extract({_TAIL}, '{_SIZE}({_QUOTED})', 1)"
_AGENT = f"regexp_extract({_TAIL}, '{_SIZE}{_QUOTED}{_WS}+({_QUOTED})', 1)"

BROKEN_LINK_SOURCES = f"""
SELECT referrer[2:-2] AS referrer, path, count(*) AS count
FROM (SELECT {_REFERRER} AS referrer, path FROM {PARSED} WHERE status = 404)
WHERE referrer NOT IN ('', '""', '"-"') GROUP BY ALL"""

AGENT_TRAFFIC = f"""
SELECT CASE WHEN agent <> '' THEN agent[2:-2] END AS agent, count(*) AS requests, count(DISTINCT host) AS unique_host,
       coalesce(sum(content_size), 0)::DECIMAL(38,0) AS bytes
FROM (SELECT *, {_AGENT} AS agent FROM {PARSED}) GROUP BY agent"""

LINE_DAILY_TRAFFIC_SUMMARY = f"""
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS requests,
       CAST(avg(content_size) AS DOUBLE) AS "Average", max(content_size) AS "Max",
       min(content_size) AS "Min", count(DISTINCT host) AS unique_host
FROM {PARSED} GROUP BY 1"""

LINE_FREQUENCIES = f"""
SELECT 'frequentHosts' AS report, host AS label, count(*) AS count FROM {PARSED} GROUP BY host
UNION ALL SELECT 'frequentPath', path, count(*) FROM {PARSED} GROUP BY path"""

# The instant that a line's stamp and its offset name.
_WITH_INSTANTS = f"""(
SELECT *, "timestamp" - to_minutes((o[1:1] || '1')::INT * (o[2:3]::INT * 60 + o[4:5]::INT)) AS requested_at
FROM (SELECT *, nullif(regexp_extract(line, '\\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9:]{{8}} ([+-][0-9]{{4}})\\]', 1), '') AS o FROM {PARSED}))"""

UNIFIED_REQUEST_LOG = f"""
SELECT log_file, line_no, server, requested_at, host, path, status, content_size
FROM (SELECT DISTINCT * EXCLUDE (shipped_at) FROM {_WITH_INSTANTS}) LEFT JOIN log_files USING (log_file)"""

# Every minute of each server, with its level as a running sum less the lowest one so far.
ERROR_BURSTS = f"""
WITH m AS (SELECT server, date_trunc('minute', requested_at) AS minute, count(*) FILTER (status <> 200) AS errors, count(*) AS requests
  FROM ({UNIFIED_REQUEST_LOG}) WHERE server IS NOT NULL AND requested_at IS NOT NULL AND status IS NOT NULL GROUP BY ALL),
every AS (SELECT server, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM m GROUP BY server),
s AS (SELECT server, minute, coalesce(errors, 0) AS errors, coalesce(requests, 0) AS requests,
  sum(coalesce(2 * errors - requests, 0) - 1) OVER (PARTITION BY server ORDER BY minute) AS total FROM every LEFT JOIN m USING (server, minute)),
l AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY server ORDER BY minute)) AS level FROM s),
g AS (SELECT *, count(*) FILTER (level = 0) OVER (PARTITION BY server ORDER BY minute) AS spell FROM l),
p AS (SELECT server, spell, min(minute) AS burst_start, arg_max(minute, (level, -epoch(minute))) AS burst_end, max(level) AS peak_level
  FROM g WHERE level > 0 GROUP BY ALL HAVING max(level) >= 5)
SELECT p.server, burst_start, burst_end, peak_level::BIGINT, sum(errors)::BIGINT AS errors, sum(requests)::BIGINT AS requests
FROM p JOIN g ON g.server = p.server AND minute BETWEEN burst_start AND burst_end GROUP BY ALL"""

STREAMING_VISITS = f"""
WITH r AS (SELECT host, requested_at AS t FROM {_WITH_INSTANTS}
  WHERE requested_at IS NOT NULL AND shipped_at::TIMESTAMP <= requested_at + INTERVAL 1 HOUR),
f AS (SELECT host, t, coalesce(t - lag(t) OVER (PARTITION BY host ORDER BY t) >= INTERVAL 30 MINUTE, true) AS begins FROM r),
v AS (SELECT host, t, count(*) FILTER (begins) OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM f)
SELECT host, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests FROM v GROUP BY host, visit"""

UNDATED_LINES = f"""
WITH d AS (SELECT log_file, line_no, "timestamp" AS t FROM {PARSED} WHERE "timestamp" IS NOT NULL),
u AS (SELECT row_number() OVER () AS n, log_file, line_no, line FROM {PARSED} WHERE "timestamp" IS NULL),
a AS (SELECT u.*, max(t) AS written_after FROM u LEFT JOIN d ON d.log_file = u.log_file AND d.line_no < u.line_no GROUP BY ALL)
SELECT a.log_file, a.line_no, line, written_after, arg_min(t, (d.line_no, t)) AS written_before
FROM a LEFT JOIN d ON d.log_file = a.log_file AND d.line_no > a.line_no AND (written_after IS NULL OR t >= written_after)
GROUP BY a.n, a.log_file, a.line_no, line, written_after"""

HOST_PEAK_RATE = """
WITH c AS (SELECT host, "timestamp" AS t, count(*) OVER (
  PARTITION BY host ORDER BY "timestamp" RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS n
  FROM requests WHERE "timestamp" IS NOT NULL)
SELECT host, max(n) AS peak_requests, arg_max(t, (n, -epoch_us(t))) AS peak_start FROM c GROUP BY host"""

# A request is answered if at most as many paths as the cache has places were used since its path was, itself included.
CACHE_HIT_CURVE = """
WITH played AS (
    SELECT path, row_number() OVER (ORDER BY timestamp, path) AS place FROM requests
    WHERE timestamp IS NOT NULL AND status = 200 AND starts_with(path, 'GET ')
), uses AS (
    SELECT place, lag(place) OVER (PARTITION BY path ORDER BY place) AS earlier FROM played
), again AS (
    SELECT a.place - a.earlier - count(b.place) AS paths
    FROM uses a LEFT JOIN uses b ON b.place < a.place AND b.earlier > a.earlier
    WHERE a.earlier IS NOT NULL GROUP BY a.place, a.earlier
), totals AS (SELECT count(*) AS requests, count(DISTINCT path) AS paths FROM played),
sizes AS (SELECT 1::BIGINT << k::BIGINT AS cache_size FROM range(62) t(k))
SELECT cache_size, requests, (SELECT count(*) FROM again WHERE again.paths <= cache_size) AS hits
FROM sizes, totals WHERE requests > 0 AND (cache_size = 1 OR cache_size < 2 * totals.paths)
"""
