"""Fault-injection job that shows what readers see after a failed, restarted and repeated run."""

from contextlib import suppress

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, struct, when

from macroloom.operators.frames import union_by_name
from macroloom.operators.summary import overview
from macroloom.plans import etl
from macroloom.sources.tables import read_table
from macroloom.storage.table import Table
from macroloom.storage.versions import Version

_FAULT = "stopped on purpose"


class InjectedFailure(RuntimeError):
    """Raised when fault injection deliberately aborts a run."""


class FailingStore(Table):
    """A table whose write job fails inside a task, on the last row in write order."""

    def arranged(self, rows: DataFrame, version: Version) -> DataFrame:
        """Return the rows in write order, with the last row's value replaced by an error."""
        rows = super().arranged(rows, version)
        sort_key = struct(*version.layout.folders, *version.layout.sort_by)
        is_last = sort_key == rows.agg(F.max(sort_key)).scalar()
        value = when(is_last, raise_error(_FAULT)).otherwise(col("value"))
        return rows.withColumn("value", value)

    def write_load(self, rows: DataFrame, version: Version) -> str:
        """Write until the injected error raises ``InjectedFailure``. Other errors propagate."""
        try:
            super().write_load(rows, version)
        except SparkRuntimeException as exc:
            if exc.getMessageParameters() == {"errorMessage": _FAULT}:
                raise InjectedFailure(
                    f"{_FAULT}, with the load partly written"
                ) from exc
            raise
        raise ValueError("the run has no row to write, so there is no write to stop")


def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an ETL run mid-write, restart it and rerun it, summarising the store after each phase.

    Uses an isolated store initialised with a copy of the observations.
    """
    store = etl.open_sized_store(spark, data_dir, None)
    store.overwrite(read_table(spark, data_dir, "observations"))

    with suppress(InjectedFailure):
        etl.run(data_dir, FailingStore(spark, store.path))
    snapshots = [_read_snapshot("stopped", store)]
    for phase in ("restarted", "repeated"):
        etl.run(data_dir, store)
        snapshots.append(_read_snapshot(phase, store))
    return union_by_name(snapshots)


def _read_snapshot(phase: str, store: Table) -> DataFrame:
    """Summarise the store as a new reader sees it. The result is pinned to the current version."""
    snapshot = Table(store.spark, store.path).read()
    indicator_stats = overview(snapshot).where(col("scope") == "indicator")
    return indicator_stats.select(
        lit(phase).alias("phase"),
        "indicator_type",
        col("records").alias("row_count"),
        "countries",
        "first_year",
        "last_year",
    )
