"""The single-scan rollup gives the same reports as the direct aggregates
(random request tables made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators import reports as rep
from logsift.operators.rollup import compact_rollup, report_rollup, rollup_reports

SCHEMA = "host string, timestamp timestamp_ntz, path string, status int, content_size bigint"

ROW = st.tuples(
    st.sampled_from(["", "10.0.0.1", "10.0.0.2", "bot.example.net", "ж"]),
    st.none(),
    st.sampled_from(["", "GET /a", "POST /a", "GET /a?x=1,2^3", "GET /b"]),
    st.one_of(st.none(), st.sampled_from([200, 204, 304, 404, 500])),
    st.one_of(st.none(), st.integers(0, 3 * 10**9)),
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, max_size=60), st.integers(0, 4), st.integers(0, 6))
def test_rollup_reports_equal_direct_reports(spark, rows, host_threshold, path_threshold):
    df = spark.createDataFrame(rows, SCHEMA)
    rollup = compact_rollup(report_rollup(df), path_threshold)
    got = rollup_reports(rollup, host_threshold, path_threshold)
    assert _rows(got["httpStatusStats"]) == _rows(rep.status_counts(df))
    assert _rows(got["frequentHosts"]) == _rows(rep.frequent_hosts(df, host_threshold))
    assert _rows(got["frequentPath"]) == _rows(rep.frequent_paths(df, path_threshold))
    ((avg, mx, mn, hosts),) = _rows(got["stats"])
    ((want_avg, want_mx, want_mn, want_hosts),) = _rows(rep.traffic_summary(df))
    assert (mx, mn, hosts) == (want_mx, want_mn, want_hosts)
    assert (avg is None and want_avg is None) or abs(avg - want_avg) <= 1e-9 * max(1.0, abs(want_avg))
