"""Each record of an at-least-once topic, once, at about a bit of state per record.

Records are numbered within their partition. For every 32,768 numbers of a partition
the stream keeps one bitmap of those it has seen, instead of a state row per record, and
lets a record pass when its bit is still unset.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Tasks carry the processor with them: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 15
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOGS = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


class UnseenRecords(StatefulProcessor):
    """Passes the records of one block that no earlier batch or row had."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BLOCK, bool)
        if self.seen.exists():
            seen = np.unpackbits(np.frombuffer(self.seen.get()[0], np.uint8)).astype(bool)
        for batch in rows:
            batch = batch.drop_duplicates("place_in_block")
            place = batch["place_in_block"].to_numpy()
            new = batch[~seen[place]]
            seen[place] = True
            yield new[self.columns]
        self.seen.update((np.packbits(seen).tobytes(),))

    def close(self) -> None:
        pass


def each_record_once(records: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of a stream's records, without redelivered copies (same partition and ``pos``)."""
    place = F.pmod("pos", F.lit(BLOCK)).cast("int").alias("place_in_block")
    block = F.floor(F.col("pos") / BLOCK).alias("block_number")
    schema = records.select(*columns).schema
    blocks = records.select(*columns, F.col("partition_id").alias("source_partition"), block, place)
    return blocks.groupBy("source_partition", "block_number").transformWithStateInPandas(
        UnseenRecords(columns), schema, "Append", "None"
    )


@contextmanager
def bitmap_state(spark: SparkSession):
    """Queries started in this block keep their state in RocksDB, which bitmaps need.

    They also save what each batch changed, which is off by default in RocksDB: without it
    the state has no change feed (``stored.changed_values``).
    """
    settings = {PROVIDER: ROCKSDB, CHANGELOGS: "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
