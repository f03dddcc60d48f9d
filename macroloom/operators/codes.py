"""Look up country codes and names in the code dictionaries.

The dictionaries grow with the data, so no join here forces a broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from macroloom.functions.text import empty_to_null, unpadded

M49 = "m49"
ISO2 = "iso2"
ISO3 = "iso3"


def m49_join_key(code: Column | str) -> Column:
    """Build the join key for a numeric code: strip leading zeros and map '' to null."""
    return unpadded(empty_to_null(code))


def dictionary(country_codes: DataFrame, scheme: str) -> DataFrame:
    """Return a scheme's lookup table, with one row of ``code``, ``iso3`` and ``name`` per code.

    Numeric codes are stripped of leading zeros and deduplicated, keeping the smallest ``iso3``.
    """
    entries = country_codes.where(col("scheme") == scheme)
    if scheme != M49:
        return entries.select("code", "iso3", "name")
    return (
        entries.groupBy(m49_join_key("code").alias("code"))
        .agg(F.min(struct("iso3", "code", "name")).alias("entry"))
        .select("code", "entry.iso3", "entry.name")
    )


def get_country_names(country_codes: DataFrame) -> DataFrame:
    """Return each ISO3 ``country_code`` with its ``listed_name``."""
    return dictionary(country_codes, ISO3).select(
        col("code").alias("country_code"), col("name").alias("listed_name")
    )


def fill_country_names(
    df: DataFrame, country_codes: DataFrame, listed_only: bool = False
) -> DataFrame:
    """Fill a null or empty ``country_name`` from the dictionary, defaulting to ''.

    If ``listed_only`` is set, drop rows whose code is not in the dictionary.
    """
    name = coalesce(empty_to_null("country_name"), "listed_name", lit(""))
    join_type = "inner" if listed_only else "left"
    joined_df = df.join(get_country_names(country_codes), "country_code", join_type)
    return joined_df.withColumn("country_name", name).select(df.columns)
