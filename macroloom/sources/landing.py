"""Ingest downloaded files into the input tables.

Downloads are expected in one folder per table, any of which may be absent::

    api_responses/<feed>/<pull>/*    JSON bodies; the feed is cpi, fx or annual_wage
    wage_files/*                     CSV files of the primary wage feed
    food_archives/*                  ZIP archives of the food feed
    food_prices/*                    bulk CSV of the food feed; falls back to the archives if absent
    wage_sectors/*                   bulk CSV of wages by sector
    house_prices/*                   SDMX-CSV of the house price index
    country_codes/*                  CSV with the columns iso3, iso2, m49, name
    currency_history/*               CSV with the columns country_code, kind, year, factor

Feeds are read as file streams, so landing can be rerun when new files arrive or after an
interruption, and each file is ingested exactly once. Downloaded reference data overwrites its
table; a missing reference table with no download is built from ``sources.defaults``.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    lit,
    make_valid_utf8,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from macroloom.operators.codes import ISO2, ISO3, M49
from macroloom.operators.validation import validate_rows
from macroloom.sources import defaults, food
from macroloom.sources.tables import (
    MAX_FILE_AGE_OPTIONS,
    has_table,
    publish_table,
    schema_of,
    table_path,
)
from macroloom.storage.files import Folder

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_CSV = {"header": True, "enforceSchema": False, "escape": '"'}
_COUNTRY_COLUMNS = (ISO3, ISO2, M49, "name")
_CHANGE_COLUMNS = ("country_code", "kind", "year", "factor")

type Reader = Callable[[SparkSession, str], DataFrame]


def land(spark: SparkSession, downloads: str, data_dir: str) -> list[str]:
    """Ingest downloads into the input tables and return the names of the tables written."""
    folders = {name: f"{downloads}/{name}" for name in FEED_READERS | REFERENCE_READERS}
    folders = {
        name: path
        for name, path in folders.items()
        if not Folder(spark, path).is_empty()
    }
    streams = {
        name: reader(spark, folders[name])
        for name, reader in FEED_READERS.items()
        if name in folders
    }
    if "food_archives" in streams and "food_prices" not in streams:
        streams["food_prices"] = food.parse_archives(streams["food_archives"])

    updated_tables = [
        name
        for name, stream_df in streams.items()
        if _append_new_files(stream_df, data_dir, name)
    ]
    for name, reader in REFERENCE_READERS.items():
        if name in folders or not has_table(spark, data_dir, name):
            publish_table(reader(spark, folders.get(name)), data_dir, name)
            updated_tables.append(name)
    return sorted(updated_tables)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one row per JSON file. Files in the same folder are pages of the same API pull."""
    return _read_binary_files(spark, folder).select(
        xxhash64("path").alias("response_id"),
        xxhash64(regexp_replace("path", "[^/]*$", "")).alias("pull_id"),
        element_at(split("path", "/"), -3).alias("feed"),
        "fetched_at",
        _content_as_text().alias("body"),
    )


def wage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one row per CSV file, left unparsed because column order varies between files."""
    file_id = xxhash64("path").alias("file_id")
    return _read_binary_files(spark, folder).select(
        file_id, "fetched_at", _content_as_text().alias("body")
    )


def food_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one row per ZIP file."""
    archive_id = xxhash64("path").alias("archive_id")
    return _read_binary_files(spark, folder).select(archive_id, "fetched_at", "content")


def food_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bulk food CSV with all columns as strings."""
    return _read_csv_columns(
        spark, folder, food.HEADER | {"Note": "note"}, optional=("Month", "Note")
    )


def wage_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bulk wage CSV with all columns as strings."""
    return _read_csv_columns(
        spark, folder, _identity_column_map("wage_sectors"), optional=("source", "note")
    )


def house_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the house price CSV with all columns as strings."""
    return _read_csv_columns(spark, folder, _identity_column_map("house_prices"))


def country_codes(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Build the country code lookup table. Raise if a code maps to more than one country."""
    countries_df = (
        _read_reference_csv(spark, folder, _COUNTRY_COLUMNS)
        if folder
        else defaults.countries(spark)
    )
    lookup_df = countries_df.unpivot(
        [ISO3, "name"], [M49, ISO2, ISO3], "scheme", "code"
    )
    lookup_df = lookup_df.dropna(subset="code").distinct()
    validate_rows(lookup_df, key=("scheme", "code"), required=(ISO3,)).enforce()
    return lookup_df


def currency_history(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Build each country's currency history. Raise on incomplete or duplicate changes.

    In the input, ``kind`` is 'redenomination' or 'euro', ``year`` is the first year of the new
    currency, and ``factor`` is the number of old units per new unit.
    """
    raw_df = (
        _read_reference_csv(spark, folder, _CHANGE_COLUMNS)
        if folder
        else defaults.changes(spark)
    )
    kind = col("kind")
    factor = col("factor").try_cast("double")
    is_euro = kind == defaults.EURO
    changes_df = raw_df.withColumns(
        {
            "kind": when(kind.isin(defaults.REDENOMINATION, defaults.EURO), kind),
            "year": col("year").try_cast("int"),
            "factor": when(factor > 0, factor),
        }
    ).withColumn("switch_year", when(~is_euro, col("year")))
    validate_rows(
        changes_df, key=("country_code", "switch_year"), required=_CHANGE_COLUMNS
    ).enforce()
    redenomination = when(~is_euro, struct("switch_year", "factor"))
    return changes_df.groupBy("country_code").agg(
        sort_array(collect_list(redenomination)).alias("events"),
        F.max(when(is_euro, col("year"))).alias("adoption_year"),
        F.max(when(is_euro, col("factor"))).alias("conversion"),
    )


FEED_READERS: dict[str, Reader] = {
    "api_responses": api_responses,
    "wage_files": wage_files,
    "food_archives": food_archives,
    "food_prices": food_prices,
    "wage_sectors": wage_sectors,
    "house_prices": house_prices,
}
REFERENCE_READERS: dict[str, Reader] = {
    "country_codes": country_codes,
    "currency_history": currency_history,
}


def _append_new_files(stream_df: DataFrame, data_dir: str, table_name: str) -> bool:
    """Append unprocessed files to the table and return whether any input rows were read."""
    spark = stream_df.sparkSession
    path = table_path(data_dir, table_name)
    checkpoint_dir = Folder(spark, f"{data_dir}/_landing")
    # Readers of a streaming file sink only see files committed by the stream.
    if has_table(spark, data_dir, table_name) and not checkpoint_dir.has(table_name):
        raise FileExistsError(
            f"{path} was not made by landing, which would hide its rows"
        )
    query = (
        stream_df.to(schema_of(table_name))
        .writeStream.option("checkpointLocation", f"{checkpoint_dir.path}/{table_name}")
        .trigger(availableNow=True)
        .start(path, format="parquet")
    )
    query.awaitTermination()
    return any(progress.numInputRows for progress in query.recentProgress)


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.readStream.options(recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS)
    files_df = reader.load(folder, "binaryFile", _BINARY_FILE)
    return files_df.withColumnRenamed("modificationTime", "fetched_at")


def _content_as_text() -> Column:
    return make_valid_utf8(col("content").cast("string"))


def _identity_column_map(table_name: str) -> dict[str, str]:
    return {name: name for name in schema_of(table_name).names}


def _read_csv_columns(
    spark: SparkSession,
    folder: str,
    column_map: Mapping[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Stream CSV columns by case-insensitive header name, as strings without type inference.

    The files must share one header and have one record per line, which lets Spark split them.
    """
    schema = spark.read.csv(folder, **_CSV).schema
    header_names = {name.lower() for name in schema.names}
    missing_cols = {
        name: lit(None).cast("string")
        for name in optional
        if name.lower() not in header_names
    }
    stream_df = spark.readStream.options(**MAX_FILE_AGE_OPTIONS).csv(
        folder, schema, **_CSV
    )
    return (
        stream_df.withColumns(missing_cols)
        .select(*column_map)
        .toDF(*column_map.values())
    )


def _read_reference_csv(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    return spark.read.csv(folder, **_CSV).select(*columns)
