"""Parse average annual wages from SDMX-JSON documents.

SDMX-JSON keys are index-encoded. A series key like ``2:0:1`` and an observation key like ``7``
are indexes into dimension arrays embedded in the same document, so each document can be decoded
independently, without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    split,
    try_variant_get,
    when,
)

from macroloom.functions.documents import parse_json_document
from macroloom.functions.measures import finite_or_null
from macroloom.functions.text import integer, null_to_empty
from macroloom.model import ANNUAL_WAGE_FEED
from macroloom.reporting import observe_counts

USD_PPP = "USD_PPP"

_DIMENSIONS_SCHEMA = (
    "array<struct<id: string, values: array<struct<id: string, name: string>>>>"
)
_DOCUMENT_SCHEMA = f"""struct<data: struct<
    dataSets: array<struct<
        structure: string, series: map<string, struct<observations: map<string, variant>>>>>,
    structures: array<struct<
        dimensions: struct<series: {_DIMENSIONS_SCHEMA}, observation: {_DIMENSIONS_SCHEMA}>>>>>"""


def _parse_documents(responses: DataFrame) -> DataFrame:
    """Extract each document's ``series`` map and ``areas``, ``units`` and ``periods`` arrays."""
    parsed = responses.where(col("feed") == ANNUAL_WAGE_FEED).select(
        "response_id",
        parse_json_document(col("body"), _DOCUMENT_SCHEMA).alias("document"),
    )
    data_set = get("document.data.dataSets", 0)
    structure_index = integer(coalesce(data_set["structure"], lit("0")))
    with_dimensions = parsed.select(
        "response_id",
        data_set["series"].alias("series"),
        get("document.data.structures", structure_index)["dimensions"].alias(
            "dimensions"
        ),
    )

    def get_dimension_index(dimension: str) -> Column:
        return (array_position("dimensions.series.id", dimension) - 1).cast("int")

    return with_dimensions.select(
        "response_id",
        "series",
        get("dimensions.series", get_dimension_index("REF_AREA"))["values"].alias(
            "areas"
        ),
        get_dimension_index("UNIT_MEASURE").alias("unit_place"),
        get("dimensions.series", get_dimension_index("UNIT_MEASURE"))["values"][
            "id"
        ].alias("units"),
        get("dimensions.observation", 0)["values"]["name"].alias("periods"),
    )


def _parse_observation_value(observation: Column) -> Column:
    """Extract a finite number from a scalar or an array's first element, or return null."""
    raw_value = coalesce(try_variant_get(observation, "$[0]", "variant"), observation)
    is_number = schema_of_variant(raw_value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return finite_or_null(when(is_number, try_variant_get(raw_value, "$", "double")))


def parse_annual_wages(responses: DataFrame, unit: str = USD_PPP) -> DataFrame:
    """Return one row per annual wage observation in ``unit``.

    Documents that do not list ``unit`` are not filtered by unit. Invalid documents and
    observations are counted and dropped.
    """
    is_valid_document = isnotnull("series") & isnotnull("areas") & isnotnull("periods")
    documents = observe_counts(
        _parse_documents(responses),
        "annual wage documents",
        unusable=~is_valid_document,
    )

    def lookup_dimension_value(values_col: str, key_index: Column | int) -> Column:
        return get(values_col, integer(get(split("key", ":"), key_index)))

    has_unit = array_contains("units", unit).eqNullSafe(True)
    series = (
        documents.where(is_valid_document)
        .select("*", explode("series").alias("key", "content"))
        .where(~has_unit | (lookup_dimension_value("units", col("unit_place")) == unit))
        .withColumn("area", lookup_dimension_value("areas", 0))
        .where(isnotnull("area"))
    )
    period = get("periods", integer("slot"))
    wages = series.select(
        "*", explode("content.observations").alias("slot", "entry")
    ).select(
        "response_id",
        null_to_empty("area.id").alias("country_code"),
        null_to_empty("area.name").alias("country_name"),
        when(period.rlike(r"^0*+[1-9]\d*+\z"), period.try_cast("int")).alias("year"),
        _parse_observation_value(col("entry")).alias("annual_wage_usd"),
    )
    is_valid_row = isnotnull("year") & isnotnull("annual_wage_usd")
    return observe_counts(
        wages, "annual wage observations", unusable=~is_valid_row
    ).where(is_valid_row)
