"""Schemas, readers and writers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet`` as a single file, a directory of files, or a
versioned table published by a job. Versioned tables are read at their latest version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macroloom.storage.files import Folder
from macroloom.storage.table import Table, is_table_folder
from macroloom.storage.versions import Layout

_OBSERVATION_SCHEMA = (
    "country_code string, country_name string, year int, value double, indicator_type string, "
    "source string, ingested_at timestamp"
)

SCHEMAS = {
    "api_responses": (
        "response_id bigint, pull_id bigint, feed string, fetched_at timestamp, body string"
    ),
    "wage_files": "file_id bigint, fetched_at timestamp, body string",
    "food_archives": "archive_id bigint, fetched_at timestamp, content binary",
    "food_prices": (
        "area_code string, area_code_m49 string, area string, item_code string, item string, "
        "month string, year string, value string, note string"
    ),
    "wage_sectors": (
        "ref_area string, source string, sex string, classif1 string, classif2 string, "
        "time string, obs_value string, note string"
    ),
    "house_prices": "ref_area string, time_period string, obs_value string",
    "country_codes": "scheme string, code string, iso3 string, name string",
    "currency_history": (
        "country_code string, events array<struct<switch_year: int, factor: double>>, "
        "adoption_year int, conversion double"
    ),
    "fx_rates": "country_code string, year int, exchange_rate double",
    "observations": _OBSERVATION_SCHEMA,
    "revisions": f"revision_id bigint, {_OBSERVATION_SCHEMA}",
    "view_requests": (
        "request_id bigint, requested_at timestamp, kind string, codes array<string>, "
        "indicator_type string, year_from int, year_to int, usd boolean, area_query string"
    ),
    "feed_requests": (
        "request_id bigint, requested_at timestamp, codes array<string>, indicator_type string, "
        "year_from int, year_to int"
    ),
}

# High fan-out tables: each row (a document or a request) expands into hundreds of rows.
_EXPANDING_TABLES = (
    *("api_responses", "wage_files", "food_archives"),
    *("view_requests", "feed_requests"),
)
_BYTES_PER_CORE = 16 << 20

# By default, a file stream silently ignores files over a week older than the latest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}


def schema_of(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning. Raise if it is missing."""
    path = table_path(data_dir, name)
    if is_table_folder(spark, path):
        return Table(spark, path).read().select(schema_of(name).names)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the stored size of a table in bytes, or 0 if it is missing."""
    return Folder(spark, data_dir).bytes_under(f"{name}.parquet")


def repartition_if_needed(
    df: DataFrame, name: str, num_files: int, size_bytes: int
) -> DataFrame:
    """Repartition a high fan-out table across all cores if its files yield too few splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        name in _EXPANDING_TABLES
        and num_files < num_cores
        and size_bytes < num_cores * _BYTES_PER_CORE
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning if needed. Raise if it is missing."""
    df = scan_table(spark, data_dir, name)
    if name not in _EXPANDING_TABLES:
        return df
    return repartition_if_needed(
        df, name, len(df.inputFiles()), table_bytes(spark, data_dir, name)
    )


def publish_table(
    df: DataFrame,
    data_dir: str,
    name: str,
    layout: Layout | None = None,
    expected_bytes: int = 0,
) -> None:
    """Create or overwrite an input table atomically. Unversioned Parquet is never overwritten."""
    spark = df.sparkSession
    path = table_path(data_dir, name)
    if has_table(spark, data_dir, name) and not is_table_folder(spark, path):
        raise FileExistsError(f"{path} holds data that was not published by a job")
    Table(spark, path, layout, expected_bytes).overwrite(df.to(schema_of(name)))
