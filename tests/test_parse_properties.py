"""Property tests: the Spark parser against a character-scanning parser.

The generated lines are made up: fragments of log lines, quotes, stamps,
digits, whitespace and non-ASCII text glued together at random.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators import reports as rep
from logsift.operators.parse import parse_access_log, parse_lines
from tests.conftest import table_folder
from tests.scan_parser import parse

FRAGMENTS = [
    "192.0.2.1", "2001:db8::1", "bot.example.net", " ", "  ", "\t", "\x0b", "\xa0", "-", '"', '\\"',
    "[05/Mar/2024:10:00:01 +0100]", "[31/Feb/2024:10:00:01 -0500]", "[05/mar/2024:23:59:59 +0000]",
    "[05/Mrz/2024:10:00:01 +0100]", "[27/", "]", "GET", "POST", "HEAD", "get", "/a", "/a?x=1,2^3",
    "/поиск", "HTTP/1.1", "HTTP/2.0", "HTTPClient/2", "Tiny", "200", "404", "2000", "304", "0",
    "1696", "3000000000", "99999999999999999999", "OPS", "ж", "日本", ",", "^",
]

line = st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=14).map("".join)
COMBINED = st.builds(
    lambda h, sep, stamp, m, t, proto, code, size, tail: (
        f'{h}{sep}- - {stamp} "{m} {t} {proto}" {code} {size}{tail}'
    ),
    st.sampled_from(["10.0.0.1", "", " 10.0.0.2", "host"]),
    st.sampled_from([" ", "\t", "  "]),
    st.sampled_from(["[05/Mar/2024:10:00:01 +0100]", "[31/Feb/2024:10:00:01 +0000]", "[x]"]),
    st.sampled_from(["GET", "POST", "-", "G3T"]),
    st.sampled_from(["/a", '/q?n=\\"hi\\"+200', "/a b", ""]),
    st.sampled_from(["HTTP/1.1", "HTTP/2.0", "", "HTTPx"]),
    st.sampled_from(["200", "404", "2000", "20"]),
    st.sampled_from(["1", "-", "", "12a", "3000000000"]),
    st.sampled_from(['', ' "-" "Tiny HTTPClient/2" "-"', ' "-" "probe"', " \t"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(line, COMBINED), min_size=50, max_size=200))
def test_spark_parser_matches_scanning_parser(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    got = {r["id"]: tuple(r)[1:] for r in parse_access_log(df, keep=["id"]).collect()}
    assert len(got) == len(lines)
    for i, s in enumerate(lines):
        assert got[i] == parse(s), repr(s)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(line, COMBINED), min_size=20, max_size=100), st.integers(0, 4))
def test_counts_add_up_and_thresholds_only_remove(spark, lines, threshold):
    df = parse_lines(spark.createDataFrame([(s,) for s in lines], "line string"))
    total = df.count()
    assert sum(r["count"] for r in rep.status_counts(df).collect()) == total
    low = {tuple(r) for r in rep.frequent_hosts(df, threshold).collect()}
    high = {tuple(r) for r in rep.frequent_hosts(df, threshold + 1).collect()}
    assert high <= low


def test_every_odd_line_parses_like_the_scanning_parser(spark, data_dir):
    df = spark.read.parquet(f"{table_folder(data_dir, 'odd')}/access_lines.parquet").select("line")
    rows = parse_access_log(df, keep=["line"]).collect()
    mismatches = [r["line"] for r in rows if tuple(r)[1:] != parse(r["line"])]
    assert not mismatches, mismatches[:3]
