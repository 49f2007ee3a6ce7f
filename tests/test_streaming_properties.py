"""Batch sizes and restart points never change the running reports
(generated lines, made up for the test)."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators import reports as rep
from logsift.operators.parse import parse_lines
from logsift.streaming import reports as cur
from logsift.streaming import running as run
from tests.edge_lines import EDGE_LINES

_counter = itertools.count()
SCHEMA = "log_file string, line_no bigint, line string, shipped_at timestamp"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.sampled_from([r[0] for r in EDGE_LINES]), min_size=5, max_size=60),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_any_batching_gives_the_batch_answer(spark, tmp_path_factory, lines, files, restart_after):
    base = f"{tmp_path_factory.mktemp('stream')}/s{next(_counter)}"
    source, sink, ckpt = f"{base}/src", f"{base}/log", f"{base}/ckpt"
    rows = [("f", i, line, None) for i, line in enumerate(lines)]
    chunks = [rows[i::files] for i in range(files)]
    for i, chunk in enumerate(chunks):
        if chunk:
            spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i + 1 == min(restart_after, files) or i + 1 == files:
            stream = run.line_stream(spark, source, max_files_per_trigger=1)
            run.start_changelog(run.host_totals(stream), sink, ckpt).awaitTermination()
    batch = parse_lines(spark.createDataFrame(rows, SCHEMA))
    assert _rows(cur.current_frequent_hosts(spark, sink, 0)) == _rows(rep.frequent_hosts(batch, 0))
    got = _rows(cur.current_traffic_summary(spark, sink))[0]
    want = _rows(rep.traffic_summary(batch))[0]
    assert got[1:] == want[1:]
    assert (got[0] is None and want[0] is None) or abs(got[0] - want[0]) <= 1e-9 * abs(want[0])
