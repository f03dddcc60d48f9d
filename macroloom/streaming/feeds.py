"""Streaming ingestion of landed feed data, using the same parsers as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from macroloom.model import COUNTRY_YEAR, RUN_YEAR
from macroloom.operators.codes import M49, dictionary, m49_join_key
from macroloom.operators.frames import cached
from macroloom.operators.skew import filter_to_batch_keys
from macroloom.sources import food, pages, wages
from macroloom.sources.tables import read_table
from macroloom.storage.versions import Layout
from macroloom.storage.workspace import checkpoint_frame
from macroloom.streaming.runner import DEFAULT_BATCHES, StreamJob

ANNUAL = Layout(key=COUNTRY_YEAR, shard_by="country_code", sort_by=COUNTRY_YEAR)
AREA_SUMS = Layout(
    key=(*COUNTRY_YEAR, "code"), shard_by="country_code", sort_by=COUNTRY_YEAR
)
LATEST_FIGURES = Layout(
    key=pages.OBSERVATION_KEY,
    partition_by="feed",
    shard_by="country_code",
    sort_by=COUNTRY_YEAR,
    newest_by=("fetched_at", "response_id"),
)


def stream_api_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    last_year: int = RUN_YEAR,
) -> DataFrame:
    """Parse price and rate pages as they arrive and upsert the latest observations.

    The most recently fetched page takes precedence, so late pages never overwrite newer values.
    """
    job = StreamJob(spark, data_dir, "api_responses", work_dir, batches)
    records = pages.parse_page_records(job.read(), pages.FIRST_YEARS, last_year)
    columns = ("feed", *COUNTRY_YEAR, "value", "response_id", "fetched_at")
    table = job.table("figures", LATEST_FIGURES, records.select(*columns).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(pages.get_latest_values(batch_df), batch_id)

    return job.run(records.select(*columns, "position"), table, upsert_batch)


def stream_food_annual(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update annual food price averages as monthly rows arrive.

    The state is a sum and a count per area code and year. Each micro-batch reads and writes only
    the affected keys. For countries with multiple area codes, partial sums are also stored in a
    separate table and rolled up by country.
    """
    job = StreamJob(spark, data_dir, "food_prices", work_dir, batches)
    by_area = food.records(job.read()).groupBy(
        m49_join_key("m49_code").alias("code"), "year"
    )
    sums = by_area.agg(F.sum("value").alias("total"), count("*").alias("row_count"))
    has_multiple_codes = (count("*").over(Window.partitionBy("iso3")) > 1).alias(
        "is_shared"
    )
    m49_lookup = dictionary(read_table(spark, data_dir, "country_codes"), M49)
    codes = checkpoint_frame(
        m49_lookup.select("code", col("iso3").alias("country_code"), has_multiple_codes)
    )

    def compute_annual_means(area_sums: DataFrame) -> DataFrame:
        row_count = F.sum("row_count")
        by_country_year = area_sums.groupBy(*COUNTRY_YEAR)
        return by_country_year.agg(
            (F.sum("total") / row_count).alias("value"), row_count.alias("row_count")
        )

    partial_sums_table = job.table(
        "shared-areas", AREA_SUMS, sums.join(codes, "code").schema
    )
    annual_table = job.table(
        "annual", ANNUAL, compute_annual_means(sums.join(codes, "code")).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            batch_df.join(filter_to_batch_keys(codes, batch_df, "code"), "code")
        ) as area_sums:
            complete_sums, partial_sums = area_sums.where(
                "not is_shared"
            ), area_sums.where("is_shared")
            if not partial_sums.isEmpty():
                partial_sums_table.upsert(partial_sums)
                complete_sums = complete_sums.unionByName(
                    partial_sums_table.matching(partial_sums.select(*COUNTRY_YEAR))
                )
            annual_table.upsert(compute_annual_means(complete_sums), batch_id)

    return job.run(sums, annual_table, upsert_batch)


def stream_sector_wages(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update whole-economy wages from survey rows.

    A both-sexes total replaces an earlier fallback value. The state is a sum and a count per sex,
    country and year; each micro-batch writes only the affected years.
    """
    job = StreamJob(spark, data_dir, "wage_sectors", work_dir, batches)
    wages_by_year = wages.whole_economy_wages(job.read())
    return job.run(wages_by_year, job.table("annual", ANNUAL, wages_by_year.schema))
