"""Summary statistics for a table of observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from macroloom.functions.labels import indicator_caption
from macroloom.model import SERIES_KEY


def overview(observations: DataFrame) -> DataFrame:
    """Return the record count, country count and year range, in total and per indicator.

    The 'total' row is present even for empty input. Both levels are rolled up from the same
    per-series aggregate, so the input is scanned and shuffled only once.
    """
    series_stats = observations.groupBy(*SERIES_KEY).agg(
        count("*").alias("records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    agg_exprs = [
        zeroifnull(agg_func(name)).alias(name)
        for name, agg_func in {
            "records": F.sum,
            "first_year": F.min,
            "last_year": F.max,
        }.items()
    ]
    total_stats = series_stats.agg(
        *agg_exprs, count_distinct("country_code").alias("countries")
    ).withColumns({"scope": lit("total"), "indicator_type": lit(""), "label": lit("")})
    indicator_stats = (
        series_stats.groupBy("indicator_type")
        .agg(*agg_exprs, count("country_code").alias("countries"))
        .withColumns({"scope": lit("indicator"), "label": indicator_caption()})
    )
    return total_stats.unionByName(indicator_stats).select(
        "scope",
        "indicator_type",
        "label",
        "records",
        "countries",
        "first_year",
        "last_year",
    )
