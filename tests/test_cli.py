"""The command-line runner lists, runs a query and runs a job."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from keyflow.__main__ import JOBS, batch_queries, main


def test_every_plan_query_is_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("station_report_lines", "click_changelog", "text_route_counts"):
        assert name in out
    assert set(JOBS) <= set(out.split())
    assert len(batch_queries()) >= 45


def test_query_and_job_write_their_outputs(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "top")
    assert main(["query", "top_clickers", "--tables", tables, "--output", out]) == 0
    ranks = sorted(pq.read_table(out).column("rank").to_pylist())
    assert ranks == list(range(1, len(ranks) + 1)) and 0 < len(ranks) <= 10
    job_out = str(tmp_path / "job")
    assert main(["job", "click_counter", "--tables", tables, "--out", job_out]) == 0
    assert os.path.isdir(os.path.join(job_out, "click_counts"))
