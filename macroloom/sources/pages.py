"""Paged JSON responses with consumer prices or exchange rates: ``[paging, [record, ...]]``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
)

from macroloom.functions.documents import parse_json_document, parse_json_fragment
from macroloom.functions.literals import map_lookup
from macroloom.functions.measures import finite_or_null
from macroloom.functions.text import integer, null_to_empty
from macroloom.model import CPI, FX_FEED
from macroloom.operators.frames import latest_per_key
from macroloom.reporting import observe_counts

# The paged feeds, and the year from which each is taken by default.
FIRST_YEARS = {CPI: 1980, FX_FEED: 1960}

OBSERVATION_KEY = ("country_code", "year", "feed")
# Of two records for one figure, the one that is later in this order counts.
PRECEDENCE = ("fetched_at", "response_id", "position")

_PAGING_SCHEMA = "struct<page: bigint, pages: bigint, total: bigint>"
_RECORD_SCHEMA = (
    "struct<indicator: struct<id: string, value: string>, country: struct<value: string>, "
    "countryiso3code: string, date: string, value: double>"
)


def _parse_responses(responses: DataFrame, record: str) -> DataFrame:
    """Replace ``body`` by its ``paging`` and its ``records``, which are null without a list.

    No schema fits an array of an object and a list. The usual page is therefore cut after its flat
    paging object and both halves are given names, so that one pass reads it. A page of any other
    shape takes a slower, general route.
    """
    head = substring_index("body", "}", 1)
    tail = substr("body", length(head) + 2)
    named = concat(lit('{"head":'), head, lit('}],"tail":[null'), tail, lit("}"))
    halves = parse_json_document(
        named, f"struct<head: array<{_PAGING_SCHEMA}>, tail: array<array<{record}>>>"
    )
    is_usual = (size("halves.head") == 1) & get("halves.tail", 1).isNotNull()

    general = parse_json_document(col("body"), "variant")
    paging = parse_json_fragment(
        to_json(try_variant_get(general, "$[0]", "variant")), _PAGING_SCHEMA
    )
    records = transform(
        try_variant_get(general, "$[1]", "array<variant>"),
        lambda element: parse_json_fragment(to_json(element), record),
    )
    parts = {
        "paging": when(is_usual, get("halves.head", 0)).otherwise(paging),
        "records": when(is_usual, get("halves.tail", 1)).otherwise(records),
    }
    return (
        responses.withColumn("halves", halves).withColumns(parts).drop("body", "halves")
    )


def parse_page_records(
    responses: DataFrame, first_years: Mapping[str, int], last_year: int
) -> DataFrame:
    """The records with a value, a code and a year in range, for the feeds in ``first_years``.

    Works on a batch or a stream. Unusable bodies and records are skipped and counted.
    """
    stage = " and ".join(first_years)
    pages = _parse_responses(
        responses.where(col("feed").isin(*first_years)), _RECORD_SCHEMA
    )
    pages = observe_counts(pages, f"{stage} pages", unusable=isnull("records"))
    listed = pages.select("*", posexplode("records").alias("position", "record"))
    records = listed.select(
        "feed",
        null_to_empty("record.countryiso3code").alias("country_code"),
        null_to_empty("record.country.value").alias("country_name"),
        integer("record.date").alias("year"),
        finite_or_null(col("record.value")).alias("value"),
        null_to_empty("record.indicator.id").alias("indicator_id"),
        null_to_empty("record.indicator.value").alias("indicator_name"),
        *PRECEDENCE,
    )
    usable = isnotnull("value") & isnotnull("year") & (col("country_code") != "")
    in_range = col("year").between(map_lookup("feed", first_years), last_year)
    records = observe_counts(
        records, f"{stage} records", unusable=~usable, out_of_range=usable & ~in_range
    )
    return records.where(usable & in_range)


def get_latest_values(records: DataFrame, *fields: str) -> DataFrame:
    """One row per feed, country and year with the value and ``fields`` of its latest record."""
    narrow = records.select(*OBSERVATION_KEY, "value", *fields, *PRECEDENCE)
    return latest_per_key(narrow, OBSERVATION_KEY, PRECEDENCE)


def parse_page_headers(responses: DataFrame) -> DataFrame:
    """Per response its ``page``, the announced ``pages`` and ``total``, and its ``records``.

    All four are null unless the body has whole paging figures and at least one record.
    """
    paged = responses.where(col("feed").isin(*FIRST_YEARS))
    parsed = _parse_responses(paged, "struct<date: string>").withColumn(
        "records", array_size("records")
    )
    figures = {name: col(f"paging.{name}") for name in ("page", "pages", "total")}
    usable = col("records") > 0
    for figure in figures.values():
        usable &= figure.isNotNull()
    figures["records"] = col("records")
    return parsed.withColumns(
        {name: when(usable, figure) for name, figure in figures.items()}
    ).drop("paging")
