"""Apply batches of revisions to the published store incrementally, without a full refresh.

Published rows cannot be revised directly: their wages are restated and rounded, and sparse series
are dropped. The reported values and exchange rates are therefore persisted alongside the store,
and affected series are recomputed from them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macroloom.model import BASE_YEAR, KEY, RUN_TIME, SERIES_KEY
from macroloom.operators import indicators
from macroloom.operators.codes import fill_country_names
from macroloom.operators.frames import latest_per_key
from macroloom.operators.skew import filter_to_batch_keys
from macroloom.operators.validation import is_valid
from macroloom.operators.vintages import PRECEDENCE
from macroloom.plans.etl import decoded_feeds, open_sized_store
from macroloom.plans.loading import quarantine_invalid_revisions
from macroloom.sources.tables import read_table
from macroloom.storage.store import RATES_LAYOUT
from macroloom.storage.table import Table
from macroloom.storage.workspace import unique_path, checkpoint_frame


def etl_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Process the revisions through every ETL step, recomputing only the affected series.

    The store at ``work_dir/store`` is initialized from the feeds if it is missing. The latest valid
    revision per key overwrites the stored value, even if that value is newer. Invalid revisions
    accumulate in ``work_dir/quarantine``. Loads are idempotent, including after an interruption.
    """
    run = _IncrementalRun(
        spark, data_dir, work_dir or unique_path(spark, "incremental"), base_year
    )
    if not run.store.exists():
        run.publish(run_time)
    run.revise(read_table(spark, data_dir, "revisions"))
    return run.store.read()


class _IncrementalRun:
    """Manage the store and its upstream tables. Each step writes the store last."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str, base_year: int
    ) -> None:
        self.store = open_sized_store(spark, data_dir, f"{work_dir}/store")
        self._reported = open_sized_store(spark, data_dir, f"{work_dir}/reported")
        self._rates = Table(spark, f"{work_dir}/rates", RATES_LAYOUT)
        self._quarantine = f"{work_dir}/quarantine"
        self._codes = read_table(spark, data_dir, "country_codes")
        self._history = read_table(spark, data_dir, "currency_history")
        self._data_dir = data_dir
        self._base_year = base_year

    def publish(self, run_time: datetime) -> None:
        """Parse the feeds and overwrite the rates, reported and store tables."""
        with decoded_feeds(
            self.store.spark, self._data_dir, run_time.year
        ) as annual_df:
            self._rates.overwrite(indicators.select_exchange_rates(annual_df))
            reported_df = fill_country_names(
                indicators.select_indicator_rows(annual_df), self._codes
            )
            self._reported.overwrite(
                reported_df.withColumn("ingested_at", lit(run_time))
            )
        source_dfs = (self._reported.read(), self._rates.read(), self._history)
        self.store.overwrite(
            indicators.build_corrected_rows(*source_dfs, self._base_year)
        )

    def revise(self, revisions: DataFrame) -> None:
        """Upsert a batch into the reported table, then refresh the affected series in the store."""
        quarantine_invalid_revisions(revisions, self._quarantine)
        latest_df = latest_per_key(revisions.where(is_valid()), KEY, PRECEDENCE)
        self._reported.upsert(fill_country_names(latest_df, self._codes))
        affected_keys = checkpoint_frame(latest_df.select(*SERIES_KEY).distinct())
        lookup_dfs = (self._rates.read(), self._history)
        rates_df, history_df = (
            filter_to_batch_keys(df, affected_keys, "country_code") for df in lookup_dfs
        )
        series_df = self._reported.matching(affected_keys)
        self.store.upsert(
            indicators.build_corrected_rows(
                series_df, rates_df, history_df, self._base_year
            )
        )
