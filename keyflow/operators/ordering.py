"""Global ranking without funnelling every row through one task.

``row_number()`` over an unpartitioned window sorts the whole input in a
single task. Here the input is range-partitioned and sorted in parallel, each
row gets a per-task id, and the rank is that id's position within its task
plus the number of rows in all earlier tasks. The per-task counts are one row
per task, so they stay small.

The sorted, id-tagged rows are checkpointed to the session's checkpoint
folder: ids must not change between the two uses, and the checkpoint also
survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the task index above bit 33.
_TASK_SHIFT = 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_name`` column following ``order``.

    ``order`` must be a total order over the rows (end it with a unique
    column) for ranks to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    task = F.shiftright(F.col("_rid"), _TASK_SHIFT)
    per_task = tagged.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    # One offset row per task of the sort: bounded by the partition count.
    ranked = tagged.withColumn("_task", task).join(F.broadcast(offsets), "_task")
    local = F.col("_rid") - F.shiftleft(F.col("_task"), _TASK_SHIFT)
    return ranked.withColumn(rank_name, F.col("_offset") + local + F.lit(1)).drop(
        "_rid", "_task", "_offset"
    )
