"""Streaming jobs for staged revisions, which may be late, out of order or duplicated."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from macroloom.functions.measures import convert_to_usd
from macroloom.functions.text import null_to_empty
from macroloom.model import BASE_YEAR, KEY, SERIES_KEY
from macroloom.operators.currency import currencies, wage_restatement_columns
from macroloom.operators.frames import cached, latest_per_key
from macroloom.operators.skew import (
    filter_to_batch_keys,
    salted_join,
    deduplicate_stream,
)
from macroloom.operators.validation import failed_checks, is_valid
from macroloom.operators.vintages import PRECEDENCE, with_null_revision_id
from macroloom.reporting import observe_counts
from macroloom.sources.tables import read_table, table_bytes
from macroloom.storage.store import REVISIONS_LAYOUT, STORE_LAYOUT
from macroloom.storage.table import Table
from macroloom.storage.versions import Layout
from macroloom.storage.workspace import stage_as_parquet
from macroloom.streaming.live_index import live_index
from macroloom.streaming.runner import DEFAULT_BATCHES, StreamJob

REVISED_STORE = replace(STORE_LAYOUT, newest_by=PRECEDENCE)
LIVE_INDEX = Layout(key=KEY, shard_by="country_code", sort_by=(*SERIES_KEY, "year"))
DAILY = Layout(key=("day_start", "source"))

_SECONDS_PER_DAY = 86_400


def stream_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert valid revisions into a store seeded from the observations; quarantine invalid ones.

    The store resolves each key to its latest version regardless of write order, so micro-batches
    are stateless and do not need to read the store.
    """
    job = StreamJob(spark, data_dir, "revisions", work_dir, batches)
    checked_df = job.read().withColumn("failed", failed_checks())
    quarantine = job.table("quarantine", REVISIONS_LAYOUT, checked_df.schema)
    expected_bytes = table_bytes(spark, data_dir, "observations")
    store = Table(spark, f"{job.work_dir}/store", REVISED_STORE, expected_bytes)
    if not store.exists():
        store.overwrite(
            with_null_revision_id(read_table(spark, data_dir, "observations"))
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.upsert(batch_df.where(~is_valid()).distinct(), batch_id)
            store.upsert(
                latest_per_key(batch_df.where(is_valid()), KEY, PRECEDENCE), batch_id
            )

    return job.run(checked_df, store, upsert_batch)


def stream_usd_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Restate and convert revisions to USD as they arrive, appending each exactly once.

    Rates are restated once per call and filtered to each micro-batch's countries before the join.
    """
    job = StreamJob(spark, data_dir, "revisions", work_dir, batches)
    reference_tables = (
        read_table(spark, data_dir, name) for name in ("fx_rates", "currency_history")
    )
    currency_lookup = stage_as_parquet(currencies(*reference_tables), "currencies")
    columns = ("revision_id", *KEY, "value")
    deduplicated_df = (
        _filter_valid_revisions(job.read())
        .select(*columns)
        .dropDuplicates(["revision_id"])
    )
    schema = deduplicated_df.withColumn("value_usd", col("value")).schema
    table = job.table("converted", REVISIONS_LAYOUT, schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_currencies = filter_to_batch_keys(
                currency_lookup, batch_df, "country_code"
            )
            joined_df = salted_join(
                batch_df, batch_currencies, ["country_code"], identity="revision_id"
            )
            value_usd = convert_to_usd("value", col("rates")[col("year")]).alias(
                "value_usd"
            )
            table.append(
                joined_df.withColumns(wage_restatement_columns()).select(
                    *columns, value_usd
                ),
                batch_id,
            )

    return job.run(deduplicated_df, table, append_batch)


def stream_rebase(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Maintain an index per series, rebasing all years if the base value arrives late or changes.

    The state holds each country's latest observations; each micro-batch writes only changed rows.
    """
    job = StreamJob(spark, data_dir, "revisions", work_dir, batches, costly_state=True)
    changes = live_index(_filter_valid_revisions(job.read()), base_year)
    return job.run(changes, job.table("index", LIVE_INDEX, changes.schema))


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track revision, invalid-row and country counts and the year range per UTC day and source.

    Streaming aggregations do not support exact distinct counts, and a set of countries would be
    one ever-growing state row. Instead, each revision is exploded into two rows, one for the
    revision and one for its country on that day. These rows are deduplicated and then counted.
    """
    job = StreamJob(spark, data_dir, "revisions", work_dir, batches)
    epoch_seconds = unix_seconds("ingested_at")
    valid_country = when(is_valid(), col("country_code"))
    is_country_row = col("as_country")
    exploded_df = (
        job.read()
        .withColumn("as_country", explode(lit([False, True])))
        .select(
            timestamp_seconds(
                epoch_seconds - pmod(epoch_seconds, _SECONDS_PER_DAY)
            ).alias("day_start"),
            null_to_empty("source").alias("source"),
            when(is_country_row, valid_country).alias("country"),
            when(~is_country_row, col("revision_id")).alias("revision"),
            when(~is_country_row & is_valid(), col("year")).alias("valid_year"),
        )
    )
    by_day = deduplicate_stream(exploded_df).groupBy("day_start", "source")
    daily_metrics = by_day.agg(
        count("revision").alias("revision_count"),
        (count("revision") - count("valid_year")).alias("invalid_count"),
        count("country").alias("countries"),
        F.min("valid_year").alias("first_year"),
        F.max("valid_year").alias("last_year"),
    )
    return job.run(daily_metrics, job.table("daily", DAILY, daily_metrics.schema))


def _filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    return observe_counts(revisions, "revisions", invalid=~is_valid()).where(is_valid())
