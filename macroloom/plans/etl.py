"""End-to-end ETL from the five raw feeds to the published store.

The feeds are parsed once into a staging table of annual values that is much smaller than the raw
data. Publishing, reporting and any retried tasks all read from that table.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macroloom.model import BASE_YEAR, INDICATORS, RUN_FEEDS, RUN_TIME, RUN_YEAR
from macroloom.operators import charts, indicators
from macroloom.operators.codes import fill_country_names
from macroloom.reporting import Tally, observe_counts, report_metrics
from macroloom.sources.feeds import annual_figures, require_run_feeds
from macroloom.sources.tables import publish_table, read_table, table_bytes
from macroloom.storage.store import RATES_LAYOUT, STORE_LAYOUT, open_store
from macroloom.storage.table import Table
from macroloom.storage.workspace import checkpoint_frame, staged_briefly


def unified_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    run_year: int = RUN_YEAR,
    listed_only: bool = False,
) -> DataFrame:
    """Union the four indicator feeds in long format, with country codes and backfilled names.

    Some regional aggregates also have three-character codes; ``listed_only`` excludes them.
    """
    annual_df = annual_figures(spark, data_dir, INDICATORS, run_year)
    annual_df = observe_counts(
        annual_df, "feeds", **indicators.feed_metrics(*INDICATORS)
    )
    country_codes = read_table(spark, data_dir, "country_codes")
    return fill_country_names(
        indicators.select_indicator_rows(annual_df), country_codes, listed_only
    )


def indicator_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_time: datetime = RUN_TIME,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Run the full ETL on the raw feeds and return the published store."""
    table = open_sized_store(spark, data_dir, store)
    run(data_dir, table, run_time, base_year)
    return table.read()


def etl_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_time: datetime = RUN_TIME,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Run the full ETL and return per-stage row counts and a summary of the store."""
    return run(data_dir, open_sized_store(spark, data_dir, store), run_time, base_year)


def etl_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_time: datetime = RUN_TIME,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Run the full ETL, then build all requested country and comparison charts from the store."""
    published_df = indicator_etl(
        spark, data_dir, store=store, run_time=run_time, base_year=base_year
    )
    return charts.build_all_charts(
        read_table(spark, data_dir, "view_requests"), published_df
    )


def open_sized_store(spark: SparkSession, data_dir: str, path: str | None) -> Table:
    """Open the store at ``path``, or a new one, with enough shards for the estimated output."""
    return open_store(spark, path, _estimate_store_bytes(spark, data_dir))


def run(
    data_dir: str,
    store: Table,
    run_time: datetime = RUN_TIME,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Overwrite the store from the feeds, then log and return the run report.

    Readers see no changes unless the run completes, so an interrupted run can simply be retried.
    """
    spark = store.spark
    with decoded_feeds(spark, data_dir, run_time.year) as annual_df:
        output_df = indicators.build_publishable_rows(
            annual_df,
            read_table(spark, data_dir, "country_codes"),
            read_table(spark, data_dir, "currency_history"),
            base_year,
        )
        store.overwrite(output_df.withColumn("ingested_at", lit(run_time)))
        run_report = checkpoint_frame(
            indicators.build_run_report(annual_df, store.read())
        )
    report_metrics("run", dict(sorted(run_report.collect())))
    return run_report


def snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> list[str]:
    """Publish a snapshot of the feeds as input tables for analyses and return the table names.

    ``observations`` and ``fx_rates`` both hold uncorrected values. ``observations`` uses the store
    layout, so the revision merge jobs can keep it up to date between snapshots.
    """
    country_codes = read_table(spark, data_dir, "country_codes")
    with decoded_feeds(spark, data_dir, run_time.year) as annual_df:
        publish_table(
            indicators.select_exchange_rates(annual_df),
            data_dir,
            "fx_rates",
            RATES_LAYOUT,
        )
        reported_df = fill_country_names(
            indicators.select_indicator_rows(annual_df), country_codes
        )
        observations_df = reported_df.withColumn("ingested_at", lit(run_time))
        publish_table(
            observations_df,
            data_dir,
            "observations",
            STORE_LAYOUT,
            _estimate_store_bytes(spark, data_dir),
        )
    return ["fx_rates", "observations"]


def _estimate_store_bytes(spark: SparkSession, data_dir: str) -> int:
    """Estimate the store size from the JSON feeds, which have the same annual granularity."""
    return table_bytes(spark, data_dir, "api_responses")


@contextmanager
def decoded_feeds(
    spark: SparkSession, data_dir: str, run_year: int
) -> Iterator[DataFrame]:
    """Yield the five feeds' annual values, staged until the context exits. Log skip counts."""
    require_run_feeds(spark, data_dir)
    with Tally() as skip_metrics:
        parsed_df = annual_figures(spark, data_dir, RUN_FEEDS, run_year)
    with staged_briefly(parsed_df, "annual-figures") as annual_df:
        for stage, counts in skip_metrics.read().items():
            report_metrics(stage, counts)
        yield annual_df
