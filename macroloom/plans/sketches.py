"""Jobs that compute approximate aggregates using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    zeroifnull,
)

from macroloom.functions.literals import map_lookup
from macroloom.functions.text import null_to_empty
from macroloom.reporting import observe_counts
from macroloom.sources import wages
from macroloom.sources.tables import read_table
from macroloom.storage.table import Table
from macroloom.storage.workspace import unique_path

# 2^14 registers give a standard error of 0.8 percent in about 16 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_SCOPES = {0b00: "cell", 0b01: "indicator", 0b10: "decade"}


def approx_overview(
    spark: SparkSession, data_dir: str, *, summaries: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of countries per indicator and decade, then merge the sketches."""
    decade = col("year") - pmod("year", 10)
    # HLL sketches ignore empty strings, so hash the codes first.
    country_sketch = hll_sketch_agg(xxhash64("country_code"), _SKETCH_BITS)
    table = Table(spark, summaries or unique_path(spark, "summaries"))
    table.overwrite(
        read_table(spark, data_dir, "observations")
        .groupBy("indicator_type", decade.alias("decade"))
        .agg(count("*").alias("records"), country_sketch.alias("countries"))
    )
    return merge_summaries(table.read())


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up ``summaries`` into record counts and approximate distinct country counts.

    Returns one row per (indicator, decade) pair, per indicator and per decade, plus a grand total.
    """
    aggregations = (
        zeroifnull(F.sum("records")).alias("records"),
        hll_sketch_estimate(hll_union_agg("countries")).alias("approx_countries"),
    )
    group_cols = ["indicator_type", "decade"]
    subtotals = summaries.groupingSets(
        [group_cols, group_cols[:1], group_cols[1:]], *group_cols
    ).agg(map_lookup(grouping_id().cast("int"), _SCOPES).alias("scope"), *aggregations)
    total = summaries.agg(lit("total").alias("scope"), *aggregations)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "scope",
        null_to_empty("indicator_type").alias("indicator_type"),
        coalesce("decade", lit(-1)).alias("decade"),
        "records",
        "approx_countries",
    )


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate global quantiles of USD wages per year, sector and sex."""
    raw = read_table(spark, data_dir, "wage_sectors").where(
        (col("classif2") == wages.DOLLARS)
        & col("sex").isin(wages.BOTH_SEXES, wages.MEN, wages.WOMEN)
        & (col("classif1") != "")
    )
    parsed = wages.parse_rows(raw, col("classif1").alias("sector"), "sex")
    is_valid = isnotnull("year") & (col("wage") > 0).eqNullSafe(True)
    quantiles = percentile_approx("wage", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        observe_counts(parsed, "dollar wage rows", unusable=~is_valid)
        .where(is_valid)
        .groupBy("year", "sector", "sex")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
