"""The shared working folder comes from the session and is never replaced."""

from __future__ import annotations

from keyflow.session import ensure_checkpoint_dir, run_folder


def test_checkpoint_folder_is_stable_and_runs_are_fresh(spark):
    first = ensure_checkpoint_dir(spark)
    assert ensure_checkpoint_dir(spark) == first
    assert spark.sparkContext.getCheckpointDir() == first
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(first.rstrip("/") + "/keyflow-runs/job/")
