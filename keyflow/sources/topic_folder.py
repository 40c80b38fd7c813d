"""A data source that appends a stream's records to a topic kept as a folder.

Tasks write their records below ``_pending``, where readers don't look. Once all have
finished, the batch's files move to a folder named after the batch in one rename. A stop
before that leaves nothing to read, and the batch is written again; a batch that was
moved but not yet noted by the stream isn't added a second time. The folder needs a
file system with atomic renames, such as HDFS or a shared disk.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# Tasks carry the writer with them: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENDING = "_pending"


@dataclass
class WrittenFile(WriterCommitMessage):
    """Where a task's records are; null if it had none."""

    path: str | None


class TopicFolderWriter(DataSourceStreamArrowWriter):
    """Writes the micro-batches of one stream to ``<folder>/batch_id=<n>``."""

    def __init__(self, folder: str):
        self.folder = folder

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = self._store()
        path, writer = f"{root}/{PENDING}/{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if writer is None and batch.num_rows:
                store.create_dir(f"{root}/{PENDING}")
                writer = pq.ParquetWriter(path, batch.schema, filesystem=store)
            if writer is not None:
                writer.write_batch(batch)
        if writer is None:
            return WrittenFile(None)
        writer.close()
        return WrittenFile(path)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        store, root = self._store()
        files = [m.path for m in messages if m is not None and m.path]
        target = f"{root}/batch_id={batchId}"
        if not files:
            return
        if store.get_file_info(target).type != fs.FileType.NotFound:
            self._drop(store, files)
            return
        ready = f"{root}/{PENDING}/{uuid.uuid4().hex}"
        store.create_dir(ready)
        for path in files:
            store.move(path, f"{ready}/{path.rpartition('/')[2]}")
        store.move(ready, target)

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        store, _ = self._store()
        self._drop(store, [m.path for m in messages if m is not None and m.path])

    @staticmethod
    def _drop(store: fs.FileSystem, files: list[str]) -> None:
        """Remove what this attempt's own tasks have written."""
        for path in files:
            store.delete_file(path)


class TopicFolder(DataSource):
    """``writeStream.format("topic_folder")`` with the topic's folder as ``path``."""

    @classmethod
    def name(cls) -> str:
        return "topic_folder"

    def schema(self) -> str:
        return "key string, value string"

    def streamWriter(self, schema: StructType, overwrite: bool) -> TopicFolderWriter:
        return TopicFolderWriter(self.options["path"])
