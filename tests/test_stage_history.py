"""The history of stages keeps to the weather job's own counts, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyflow.operators import readings
from keyflow.sources.topics import WEATHER_TOPIC, read_table
from keyflow.streaming import jobs, stage_history


def test_history_adds_up_and_counts_nothing_again(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for _ in range(2):
        jobs.await_all(stage_history.start_stage_history(spark, tables, str(tmp_path)))
    history = stage_history.stage_history(spark, str(tmp_path))
    per_hour = history.groupBy("job", "hour").agg(
        F.sum(F.when(F.col("stage") == "read", F.col("records"))).alias("read"),
        F.sum(F.when(F.col("stage") != "read", F.col("records"))).alias("reached"),
    )
    assert per_hour.count() > 0 and per_hour.where("NOT read <=> reached").count() == 0
    weather = history.where("job = 'weather'").groupBy("stage").agg(F.sum("records").alias("records"))
    found = {r.stage: r.records for r in weather.collect()}
    counts = {r.stage: r.records for r in readings.stage_counts(read_table(spark, tables, WEATHER_TOPIC)).collect()}
    counts["rejected"] = sum(n for stage, n in counts.items() if stage.startswith("rejected_"))
    assert found == {stage: counts[stage] for stage in ("read", "rejected", "hot", "not_hot")}
