"""Run a streaming query over an input table and write each micro-batch exactly once."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from macroloom.operators.frames import empty_frame
from macroloom.reporting import report_metrics
from macroloom.storage.files import Folder
from macroloom.storage.table import Table
from macroloom.storage.versions import Layout
from macroloom.storage.workspace import unique_path
from macroloom.streaming.source import TableSource

DEFAULT_BATCHES = 3

_PROGRESS_POLL_SECONDS = 10
_INPUT_BYTES_PER_STATE_PARTITION = 64 << 20
# State is unbounded without a watermark, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job over input table ``name``, with its checkpoint and tables in ``work_dir``.

    Existing files are processed in at least ``batches`` micro-batches. Set ``costly_state`` to
    partition the state across all cores regardless of input size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        work_dir: str | None = None,
        batches: int = DEFAULT_BATCHES,
        costly_state: bool = False,
    ) -> None:
        self.spark = spark
        self.work_dir = work_dir or unique_path(spark, f"stream-{name}")
        self._source = TableSource(spark, data_dir, name)
        self._batches = batches
        self._least_tasks = spark.sparkContext.defaultParallelism if costly_state else 1
        self._will_resume = work_dir is not None

    def read(self) -> DataFrame:
        """Stream the input table directly, or from a split copy if it has too few files."""
        source = self._source
        work_folder = Folder(self.spark, self.work_dir)
        can_stream = source.is_folder() and not work_folder.has("pieces")
        if can_stream and (
            self._will_resume or source.file_count(source.path) >= self._batches
        ):
            return source.stream(source.path, self._batches)
        return source.stream(source.pieces(work_folder, self._batches), self._batches)

    def table(
        self, name: str, layout: Layout, schema: StructType | None = None
    ) -> Table:
        """Return a table in the work directory. If ``schema`` is given, create it when missing."""
        table = Table(self.spark, f"{self.work_dir}/{name}", layout, self._source.bytes)
        if schema is not None:
            table.create(schema)
        return table

    def run(
        self,
        stream: DataFrame,
        table: Table,
        write: Callable[[DataFrame, int], None] | None = None,
    ) -> DataFrame:
        """Process all available input and return the rows of ``table``, upserting by default.

        ``write`` must finish by committing to ``table`` with the batch ID it receives. After a
        restart, that ID determines whether a replayed batch has already been applied.
        """
        write = write or table.upsert

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.version().batch_id:
                # The union moves the batch to the caller's session, where AQE is enabled.
                write(
                    empty_frame(self.spark, batch_df.schema).unionByName(batch_df),
                    batch_id,
                )
            else:
                # Stateful operators only commit their state when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        writer = stream.writeStream.outputMode("update").foreachBatch(
            write_idempotently
        )
        writer = writer.option("checkpointLocation", f"{self.work_dir}/checkpoint")
        with _temporary_conf(self.spark, self._state_settings()):
            query = writer.trigger(availableNow=True).start()
        try:
            _report_progress(_await_and_collect_progress(query))
        finally:
            query.stop()
        return table.read()

    def _state_settings(self) -> dict[str, str]:
        if self._will_resume:
            return _STATE_SETTINGS
        # AQE cannot coalesce state partitions, so size them for this input, which will not grow.
        by_size = self._source.bytes // _INPUT_BYTES_PER_STATE_PARTITION
        target = max(
            by_size, self._source.tasks_per_batch(self._batches), self._least_tasks
        )
        limit = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(min(target, limit))
        }


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _await_and_collect_progress(query: StreamingQuery) -> list[StreamingQueryProgress]:
    """Poll progress until the query terminates, since Spark only retains recent updates."""
    progress_by_batch, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        for progress in query.recentProgress:
            progress_by_batch.setdefault(progress.batchId, progress)
    return list(progress_by_batch.values())


def _report_progress(batches: list[StreamingQueryProgress]) -> None:
    metrics_by_stage = defaultdict(Counter)
    for progress in batches:
        metrics_by_stage["stream"].update(batches=int(progress.numInputRows > 0))
        for stage, counts in progress.observedMetrics.items():
            metrics_by_stage[stage].update(counts.asDict())
    for stage, counts in metrics_by_stage.items():
        report_metrics(stage, dict(counts))
