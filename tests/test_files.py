"""Log folders, report files and bundles on small made-up inputs."""

import datetime as dt
import glob
import gzip
import os
import re
from zoneinfo import ZoneInfo

import pytest

from logsift.plans.job import ingest_requests, read_dashboard, run_reports
from logsift.sources import bundle as bnd
from tests.edge_lines import EDGE_LINES

LINES = [r[0] for r in EDGE_LINES]


def _log_folder(root):
    """Three files: plain LF, plain CRLF and gzip, splitting the edge lines."""
    os.makedirs(f"{root}/web-01")
    os.makedirs(f"{root}/edge-a")
    third = len(LINES) // 3
    with open(f"{root}/web-01/access.log.1", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in LINES[:third]))
    with open(f"{root}/web-01/access.log.2", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\r\n" for line in LINES[third : 2 * third]))
    with open(f"{root}/edge-a/access.log.1.gz", "wb") as f:
        f.write(gzip.compress("".join(line + "\n" for line in LINES[2 * third :]).encode("utf-8")))
    return root


def test_ingest_names_files_and_refuses_to_append(spark, scratch):
    root = _log_folder(f"{scratch}/logs")
    table = ingest_requests(spark, root, f"{scratch}/requests")
    files = {r["log_file"] for r in table.select("log_file").distinct().collect()}
    assert files == {"web-01/access.log.1", "web-01/access.log.2", "edge-a/access.log.1"}
    assert table.count() == len(LINES) - 2
    with pytest.raises(FileExistsError):
        ingest_requests(spark, root, f"{scratch}/requests")


def test_report_job_writes_one_bundle(spark, scratch):
    root = _log_folder(f"{scratch}/logs")
    out = f"{scratch}/out"
    run = run_reports(spark, root, out, run_id="analysis24_03_05_10_00_00", host_threshold=0, path_threshold=0)
    assert run.lines == run.parsed == len(LINES) - 2
    counts = dict((r["report"], r["row_count"]) for r in run.row_counts.collect())
    for name in bnd.REPORTS:
        parts = glob.glob(f"{out}/{run.run_id}/{name}/part-*.csv")
        assert len(parts) == 1, name
        with open(parts[0], encoding="utf-8") as f:
            content = f.read().splitlines()
        sep = "^" if name == "frequentPath" else ","
        assert content[0] == sep.join(bnd.REPORT_SCHEMAS[name].replace(",", "").split()[0::2])
        assert len(content) - 1 == counts[name]
    with open(glob.glob(f"{out}/{run.run_id}/httpStatusStats/part-*.csv")[0]) as f:
        statuses = [line.split(",")[0] for line in f.read().splitlines()[1:]]
    assert statuses[0] == "" and statuses[1:] == sorted(statuses[1:], key=int)
    with pytest.raises(FileExistsError):
        run_reports(spark, root, out, run_id=run.run_id)


def test_bundle_round_trip_keeps_values(spark, scratch):
    hosts = spark.createDataFrame([("", 9), ("a b", 7), ("ж", 5)], "host string, count bigint")
    paths = spark.createDataFrame(
        [('GET /q?x=1,2^3&n=\\"hi\\"', 300), ("", 200), ("GET  ", 100)], "path string, count bigint"
    )
    stats = spark.createDataFrame([(None, None, None, 0)], bnd.REPORT_SCHEMAS["stats"])
    status = spark.createDataFrame([(None, 3), (200, 1)], bnd.REPORT_SCHEMAS["httpStatusStats"])
    reports = {"stats": stats, "httpStatusStats": status, "frequentHosts": hosts, "frequentPath": paths}
    run_id = bnd.write_bundle(spark, reports, scratch, "run-1")
    back = bnd.read_bundle(spark, scratch, run_id)
    for name, df in reports.items():
        assert sorted(map(tuple, back[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_empty_report_is_header_only(spark, scratch):
    empty = spark.createDataFrame([], "path string, count bigint")
    bnd.write_report(empty, f"{scratch}/p", "^")
    parts = glob.glob(f"{scratch}/p/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as f:
        assert f.read().strip() == "path^count"
    assert bnd.read_report(spark, f"{scratch}/p", "frequentPath").count() == 0


def test_missing_report_fails(spark, scratch):
    os.makedirs(f"{scratch}/run-2/stats")
    with pytest.raises(FileNotFoundError):
        bnd.read_bundle(spark, scratch, "run-2")


def test_run_id_is_rome_time():
    now = dt.datetime(2024, 3, 31, 0, 30, 5, tzinfo=ZoneInfo("UTC"))
    assert bnd.new_run_id(now) == "analysis24_03_31_01_30_05"
    assert re.fullmatch(r"analysis\d{2}(_\d{2}){5}", bnd.new_run_id())


def test_dashboard_from_files(spark, scratch):
    root = _log_folder(f"{scratch}/logs")
    run = run_reports(spark, root, f"{scratch}/out", run_id="r", host_threshold=0, path_threshold=0)
    dash = read_dashboard(spark, f"{scratch}/out", run.run_id, k=2)
    panels = {}
    for r in dash.collect():
        panels.setdefault(r["panel"], []).append((r["position"], r["label"], r["value"]))
    assert sorted(panels["top_hosts"]) == [(1, "", 3.0), (2, "192.0.2.1", 3.0)]
    assert sorted(panels["top_paths"]) == [(1, "", 6.0), (2, "GET /a", 5.0)]
    assert [p[1] for p in sorted(panels["summary"])] == [
        "Average_content_size", "Max_package_size", "Min_package_size", "num_unique_hosts"]
    assert sum(p[2] for p in panels["status_by_frequency"]) == len(LINES) - 2


def test_quarantine_keeps_every_line_in_the_request_table(spark, scratch):
    from logsift.plans.job import ingest_with_quarantine

    lines = spark.createDataFrame([(i, r[0]) for i, r in enumerate(EDGE_LINES)], "line_no int, line string")
    stored, quarantine = ingest_with_quarantine(spark, lines, f"{scratch}/q", keep=["line_no"])
    assert stored.count() == len(EDGE_LINES) - 2
    bad = {r["line_no"]: r["bad_fields"] for r in quarantine.collect()}
    for i, r in enumerate(EDGE_LINES[:-2]):
        flags = [n for n, v in zip(["host", "timestamp", "path", "status"], [r[1] == "", r[2] is None, r[3] == "", r[4] is None]) if v]
        assert bad.get(i, "") == ",".join(flags), r[0]
    assert {r["line"] for r in quarantine.collect()} == {EDGE_LINES[i][0] for i in bad}
    with pytest.raises(FileExistsError):
        ingest_with_quarantine(spark, lines, f"{scratch}/q", keep=["line_no"])


def test_command_line_job(spark, scratch, capsys):
    from logsift.__main__ import main

    root = _log_folder(f"{scratch}/logs")
    assert main([root, f"{scratch}/out", "--run-id", "cli", "--host-threshold", "0"]) == 0
    out = capsys.readouterr().out
    assert f"non-blank log lines: {len(LINES) - 2}" in out
    assert os.path.isdir(f"{scratch}/out/cli/frequentPath")


def test_report_job_on_an_empty_table(spark, scratch):
    from logsift.plans.job import report_requests

    empty = spark.createDataFrame([], "host string, timestamp timestamp_ntz, path string, status int, content_size bigint")
    run = report_requests(spark, empty, f"{scratch}/out", run_id="empty")
    assert run.lines == 0
    back = bnd.read_bundle(spark, f"{scratch}/out", "empty")
    assert [tuple(r) for r in back["stats"].collect()] == [(None, None, None, 0)]
    for name in ["httpStatusStats", "frequentHosts", "frequentPath"]:
        assert back[name].count() == 0
        with open(glob.glob(f"{scratch}/out/empty/{name}/part-*.csv")[0]) as f:
            assert len(f.read().splitlines()) == 1


def test_failed_bundle_leaves_no_run_folder(spark, scratch, monkeypatch):
    reports = {
        bnd.STATS: spark.createDataFrame([(1.0, 2, 1, 1)], bnd.REPORT_SCHEMAS[bnd.STATS]),
        bnd.STATUS: spark.createDataFrame([(404, 1), (None, 2), (200, 3)], bnd.REPORT_SCHEMAS[bnd.STATUS]),
        bnd.HOSTS: spark.createDataFrame([(f"h{k}", k % 7) for k in range(50)], bnd.REPORT_SCHEMAS[bnd.HOSTS]),
        bnd.PATHS: spark.createDataFrame([("GET /", 5)], bnd.REPORT_SCHEMAS[bnd.PATHS]),
    }
    write, calls = bnd.write_report, []

    def failing(*args, **more):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("disk full")
        write(*args, **more)

    with monkeypatch.context() as patched:
        patched.setattr(bnd, "write_report", failing)
        with pytest.raises(OSError):
            bnd.write_bundle(spark, reports, f"{scratch}/out", "run")
    assert not os.listdir(f"{scratch}/out")
    for run_id, single in (("run", True), ("many", False)):
        bnd.write_bundle(spark, reports, f"{scratch}/out", run_id, single)
        hosts = [tuple(r) for r in bnd.read_bundle(spark, f"{scratch}/out", run_id)[bnd.HOSTS].collect()]
        assert sorted(hosts) == sorted((f"h{k}", k % 7) for k in range(50))
        assert not single or hosts == sorted(hosts, key=lambda r: (-r[1], r[0]))
