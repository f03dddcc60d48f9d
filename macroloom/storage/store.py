"""The indicator store: one row per country, year and indicator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.functions.labels import indicator_label
from macroloom.model import COUNTRY_YEAR, KEY, REQUIRED_COLUMNS
from macroloom.storage.table import Table
from macroloom.storage.versions import Layout
from macroloom.storage.workspace import unique_path

# Filters on indicator, or on country via ``Table.find``, prune partitions; filters on year skip
# Parquet pages.
STORE_LAYOUT = Layout(
    key=KEY,
    required=REQUIRED_COLUMNS,
    partition_by="indicator_type",
    shard_by="country_code",
    sort_by=("year", "country_code"),
)
RATES_LAYOUT = Layout(key=COUNTRY_YEAR, required=(*COUNTRY_YEAR, "exchange_rate"))
REVISIONS_LAYOUT = Layout(
    key=("revision_id",), shard_by="revision_id", sort_by=("revision_id",)
)

_DISPLAY_COLUMNS = (
    "country_code",
    "country_name",
    "year",
    "value",
    "value_usd",
    "indicator_type",
)


def open_store(
    spark: SparkSession, path: str | None = None, expected_bytes: int = 0
) -> Table:
    """Open the store at ``path``, defaulting to a new path in the shared directory."""
    return Table(
        spark, path or unique_path(spark, "store"), STORE_LAYOUT, expected_bytes
    )


def select_display_rows(df: DataFrame) -> DataFrame:
    """Select the dashboard columns and indicator label for rows with a non-null value."""
    columns = [name for name in _DISPLAY_COLUMNS if name in df.columns]
    return df.where(col("value").isNotNull()).select(
        *columns, indicator_label().alias("indicator_label")
    )
