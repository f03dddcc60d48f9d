"""Row-level validation of raw feeds: each row is kept, out of scope or rejected with a reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json, when

from macroloom.operators.codes import dictionary
from macroloom.operators.skew import size_aware_join


@dataclass(frozen=True)
class RowChecks:
    """Validation expressions for a raw row. ``value``, ``year`` and ``area`` are null if invalid.

    If ``scheme`` is set, the area must also appear in that scheme's code dictionary.
    """

    in_scope: Column
    value: Column
    year: Column
    area: Column
    scheme: str | None = None


def classify_rows(
    raw_df: DataFrame, checks: RowChecks, country_codes: DataFrame
) -> DataFrame:
    """Return each row's first matching ``outcome`` and, if rejected, its raw ``fields`` as JSON."""
    df, is_invalid_area = raw_df, checks.area.isNull()
    if checks.scheme:
        # Join against the unknown codes, a small set even when the dictionary is large.
        codes = raw_df.select(checks.area.alias("code")).distinct()
        unknown_codes = codes.join(
            dictionary(country_codes, checks.scheme), "code", "left_anti"
        )
        flagged_codes = unknown_codes.withColumn("unlisted", lit(True))
        df = size_aware_join(
            raw_df.withColumn("code", checks.area), flagged_codes, ["code"]
        )
        is_invalid_area |= isnotnull("unlisted")
    outcome = (
        when(~checks.in_scope.eqNullSafe(True), "out_of_scope")
        .when(checks.value.isNull(), "bad_value")
        .when(checks.year.isNull(), "bad_year")
        .when(is_invalid_area, "bad_area")
        .otherwise("kept")
    )
    raw_json = to_json(struct(*raw_df.columns), {"ignoreNullFields": "false"})
    return df.withColumn("outcome", outcome).select(
        "outcome", when(col("outcome").startswith("bad_"), raw_json).alias("fields")
    )
