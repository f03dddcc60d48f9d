"""Read an input table as a file stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from macroloom.sources.tables import (
    MAX_FILE_AGE_OPTIONS,
    SCHEMAS,
    scan_table,
    repartition_if_needed,
    table_bytes,
    table_path,
)
from macroloom.storage.files import Folder
from macroloom.storage.table import is_table_folder
from macroloom.storage.workspace import unique_name

_MAX_BATCH_BYTES_PER_CORE = 256 << 20
# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 512 << 10


class InputChangedError(RuntimeError):
    """The input changed since the stream started, so resuming would produce incorrect tables."""


class TableSource:
    """A streaming source for input table ``name``, with batching based on the table's size."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._name = name
        self._cores = spark.sparkContext.defaultParallelism
        self.path = table_path(data_dir, name)
        self.bytes = table_bytes(spark, data_dir, name)

    def is_folder(self) -> bool:
        """Return whether the table is a plain directory that can receive new files."""
        is_published = is_table_folder(self._spark, self.path)
        return Folder(self._spark, self.path).exists() and not is_published

    def file_count(self, path: str) -> int:
        """Count the data files at ``path``, which holds the table or a copy of it."""
        return len(
            self._spark.read.schema(SCHEMAS[self._name]).parquet(path).inputFiles()
        )

    def tasks_per_batch(self, batches: int) -> int:
        """Return the number of parallel tasks per micro-batch for the given batch count."""
        return max(
            1, min(self._cores, math.ceil(self.bytes / batches / _MIN_TASK_BYTES))
        )

    def pieces(self, work_dir: Folder, batches: int) -> str:
        """Return the path of a copy split into enough files for ``batches`` micro-batches.

        A file stream cannot read less than one file per batch or track a published table. The
        copy is written once per ``work_dir`` and never refreshed, so this raises
        ``InputChangedError`` if the source has changed since.
        """
        digest = self._state()
        if not (work_dir.has("pieces") or work_dir.has("checkpoint")):
            df = scan_table(self._spark, self._data_dir, self._name)
            rows_per_file = math.ceil(
                df.count() / (batches * self.tasks_per_batch(batches))
            )
            name = unique_name("pieces")
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{work_dir.path}/{name}"
            )
            work_dir.add_text("pieces", f"{name} {digest}")
        name, _, saved_digest = (
            work_dir.read_text("pieces") if work_dir.has("pieces") else ""
        ).partition(" ")
        if saved_digest != digest:
            raise InputChangedError(
                f"{self.path} has changed since the stream in {work_dir.path} began; use a new work "
                "folder, and keep input that grows as a folder in which files are only added"
            )
        return f"{work_dir.path}/{name}"

    def _state(self) -> str:
        """Return a digest of the paths, sizes and modification times of the table's files."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return str(reader.load(self.path).agg(digest).first()[0])

    def stream(self, path: str, batches: int) -> DataFrame:
        """Stream the files at ``path`` in at least ``batches`` micro-batches.

        Large tables use more batches to limit the work lost when the query is interrupted.
        """
        batches = max(
            batches, math.ceil(self.bytes / (self._cores * _MAX_BATCH_BYTES_PER_CORE))
        )
        max_files = _files_per_batch(self.file_count(path), batches)
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=max_files, **MAX_FILE_AGE_OPTIONS
        )
        df = reader.schema(SCHEMAS[self._name]).parquet(path)
        return repartition_if_needed(df, self._name, max_files, self.bytes // batches)


def _files_per_batch(num_files: int, batches: int) -> int:
    """Return the files per batch, rounding up unless that would leave the last batch empty."""
    rounded_up = math.ceil(num_files / batches)
    return (
        rounded_up
        if num_files > rounded_up * (batches - 1)
        else max(1, num_files // batches)
    )
