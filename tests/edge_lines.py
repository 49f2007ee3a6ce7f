"""Hand-written access-log lines covering the parser's edge cases.

All lines are made up for the tests. Each entry is (line, host, timestamp,
path, status, content_size); timestamps are 'YYYY-MM-DD HH:MM:SS' text.
"""

EDGE_LINES = [
    ('192.0.2.1 - - [05/Mar/2024:10:00:01 +0330] "GET /a HTTP/1.1" 200 100 "-" "probe/1.0" "-"',
     "192.0.2.1", "2024-03-05 10:00:01", "GET /a", 200, 100),
    ('192.0.2.1 - - [05/Mar/2024:10:00:02 -0800] "POST /a HTTP/1.1" 302 0 "-" "probe/1.0" "-"',
     "192.0.2.1", "2024-03-05 10:00:02", "POST /a", 302, 0),
    ('192.0.2.1 - - [05/Mar/2024:10:00:03 +0000] "GET /a?x=1,2^3 HTTP/2.0" 404 50 "-" "probe/1.0" "-"',
     "192.0.2.1", "2024-03-05 10:00:03", "GET /a?x=1,2^3", 404, 50),
    ('2001:db8::1 - - [05/Mar/2024:10:00:04 +0000] "GET /a HTTP/1.1" 304 - "-" "probe/1.0" "-"',
     "2001:db8::1", "2024-03-05 10:00:04", "GET /a", 304, None),
    ('192.0.2.2 - - [05/Mar/2024:10:00:05 +0000] "-" 400 10 "-" "-" "-"',
     "192.0.2.2", "2024-03-05 10:00:05", "", 400, 10),
    ('192.0.2.2 - - [31/Feb/2024:10:00:06 +0000] "GET /b HTTP/1.1" 500 40 "-" "probe/1.0" "-"',
     "192.0.2.2", None, "GET /b", 500, 40),
    ('192.0.2.3 - - [05/Mar/2024:10:00:07 +0000] "GET /b HTTP/1.0" 200 700',
     "192.0.2.3", "2024-03-05 10:00:07", "GET /b", 200, 700),
    ('192.0.2.3 - - [05/Mar/2024:10:00:08 +0000] "GET /big HTTP/1.1" 200 3000000000 "-" "probe/1.0" "-"',
     "192.0.2.3", "2024-03-05 10:00:08", "GET /big", 200, 3000000000),
    ('192.0.2.4 - - [05/Mar/2024:10:00:09 +0000] "GET /a HTTP/1.1" 200 20 "-" "Tiny HTTPClient/2" "-"',
     "192.0.2.4", "2024-03-05 10:00:09", "GET /a", 200, 20),
    ('192.0.2.4 - OPS [05/Mar/2024:10:00:10 +0000] "GET /a HTTP/1.1" 200 30 "-" "probe/1.0" "-"',
     "192.0.2.4", "2024-03-05 10:00:10", "GET /a", 200, 30),
    ('192.0.2.5 - - [05/Foo/2024:10:00:11 +0000] "GET /b HTTP/1.1" 404 25 "-" "probe/1.0" "-"',
     "192.0.2.5", None, "GET /b", 404, 25),
    ('192.0.2.5 - - [31/Mar/2024:02:30:00 +0000] "GET /a HTTP/1.1" 200 25 "-" "probe/1.0" "-"',
     "192.0.2.5", "2024-03-31 02:30:00", "GET /a", 200, 25),
    ('192.0.2.6 - - [05/Mar/2024:10:00:13 +0000] "GET /b HTTP/1.1" 2000 5 "-" "probe/1.0" "-"',
     "192.0.2.6", "2024-03-05 10:00:13", "GET /b", None, None),
    ("not a log line", "not", None, "", None, None),
    ("garbage", "", None, "", None, None),
    # Escaped quotes in the target must neither end the path nor fake a status.
    ('192.0.2.7 - - [05/mar/2024:10:00:14 +0000] "GET /q?note=say+\\"hi\\"+OK HTTP/2.0" 302 50 "-" "x" "-"',
     "192.0.2.7", "2024-03-05 10:00:14", 'GET /q?note=say+\\"hi\\"+OK', 302, 50),
    # Cut off in the stamp: only the host survives.
    ('192.0.2.8 - - [27/', "192.0.2.8", None, "", None, None),
    # Cut off in the request: no path, no status.
    ('192.0.2.8 - - [05/Mar/2024:10:00:15 +0000] "GET /catalog/lam', "192.0.2.8",
     "2024-03-05 10:00:15", "", None, None),
    # Plain line cut after the status.
    ('192.0.2.9 - - [05/Mar/2024:10:00:16 +0000] "HEAD / HTTP/1.1" 200', "192.0.2.9",
     "2024-03-05 10:00:16", "HEAD /", 200, None),
    # Leading blanks: no host, the rest still parses.
    ('   192.0.2.9 - - [05/Mar/2024:10:00:17 +0000] "GET / HTTP/1.1" 200 1 "-" "x" "-"', "",
     "2024-03-05 10:00:17", "GET /", 200, 1),
    # Non-ASCII whitespace is text, not a separator.
    ("﻿broken\xa0line", "", None, "", None, None),
    # Upper-case user name and an agent with ' HTTP' on a line without protocol quote.
    ('192.0.2.10 - ADMIN [05/MAR/2024:10:00:18 +0100] "DELETE /api/x HTTP/1.1" 204 - "-" "Tiny HTTPClient/2.0" "-"',
     "192.0.2.10", "2024-03-05 10:00:18", "DELETE /api/x", 204, None),
    # Size beyond 64 bits.
    ('192.0.2.11 - - [05/Mar/2024:10:00:19 +0000] "GET /z HTTP/1.1" 200 99999999999999999999 "-" "x" "-"',
     "192.0.2.11", "2024-03-05 10:00:19", "GET /z", 200, None),
    # Raw UTF-8 in the target; impossible hour.
    ('192.0.2.12 - - [05/Mar/2024:24:00:00 +0000] "GET /поиск?q=日本 HTTP/1.1" 200 7 "-" "x" "-"',
     "192.0.2.12", None, "GET /поиск?q=日本", 200, 7),
    # Tab as the separator after the host.
    ("192.0.2.13\t- - [05/Mar/2024:10:00:20 +0000] \"GET /t HTTP/1.1\" 200 3", "192.0.2.13",
     "2024-03-05 10:00:20", "GET /t", 200, 3),
    ("", "", None, "", None, None),
    ("   \t", "", None, "", None, None),
]
