"""Report files keep any path or host text exactly (generated, made-up values)."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.sources import bundle as bnd

_counter = itertools.count()

PIECES = list("ab /?=&,^\"\\'-\t\u00a0ж日 #%") + ["HTTP", "GET ", '\\"', '""', "\r"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=15).map("".join)
ROWS = st.lists(st.tuples(TEXT, st.integers(0, 10**12)), min_size=1, max_size=40, unique_by=lambda r: r[0])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_caret_report_round_trip(spark, tmp_path_factory, rows):
    folder = f"{tmp_path_factory.mktemp('csv')}/p{next(_counter)}"
    df = spark.createDataFrame(rows, "path string, count bigint")
    bnd.write_report(df, folder, "^")
    back = bnd.read_report(spark, folder, "frequentPath")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_comma_report_round_trip(spark, tmp_path_factory, rows):
    folder = f"{tmp_path_factory.mktemp('csv')}/h{next(_counter)}"
    df = spark.createDataFrame(rows, "host string, count bigint")
    bnd.write_report(df, folder, ",")
    back = bnd.read_report(spark, folder, "frequentHosts")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
