"""Test helpers for building small input tables and comparing results."""

import io
import json
import math
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.sources.tables import SCHEMAS


def day(number: float) -> datetime:
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(days=number)


def observation(code, year, value, indicator="cpi", **overrides) -> dict:
    defaults = {"country_name": f"Land {code}", "source": "test", "ingested_at": day(0)}
    row = {
        "country_code": code,
        "year": year,
        "value": value,
        "indicator_type": indicator,
    }
    return row | defaults | overrides


def series(code, indicator, values: dict[int, float]) -> list[dict]:
    return [observation(code, year, value, indicator) for year, value in values.items()]


def revision(
    revision_id, code, year, value, on_day=1, indicator="cpi", **overrides
) -> dict:
    row = observation(code, year, value, indicator, ingested_at=day(on_day))
    return row | {"revision_id": revision_id} | overrides


def rates(code, values: dict[int, float]) -> list[dict]:
    return [
        {"country_code": code, "year": year, "exchange_rate": rate}
        for year, rate in values.items()
    ]


def history(code, events: dict[int, float] | None = None, **euro_fields) -> dict:
    rows = [
        {"switch_year": year, "factor": factor}
        for year, factor in (events or {}).items()
    ]
    return {
        "country_code": code,
        "events": None if events is None else rows,
    } | euro_fields


def request_row(request_id, kind, codes=None, indicator=None, **overrides) -> dict:
    row = {
        "request_id": request_id,
        "kind": kind,
        "codes": codes,
        "indicator_type": indicator,
    }
    return row | {"requested_at": day(100)} | overrides


def food_row(code, year, value, **overrides) -> dict:
    row = {"area_code_m49": code, "year": year, "value": value}
    return (
        row
        | {"area": "Area", "item_code": "23013", "item": "Food", "month": "01"}
        | overrides
    )


def sector_row(code, year, value, sex="SEX_T", **overrides) -> dict:
    row = {
        "ref_area": code,
        "time": year,
        "obs_value": value,
        "sex": sex,
        "source": "S1",
    }
    return (
        row | {"classif1": "ECO_SECTOR_TOTAL", "classif2": "CUR_TYPE_LCU"} | overrides
    )


def code_mapping_row(scheme, code, iso3, name=None) -> dict:
    return {"scheme": scheme, "code": code, "iso3": iso3, "name": name}


def record(code, year, value, name=None) -> dict:
    row = {"countryiso3code": code, "date": str(year), "value": value}
    return row | ({"country": {"id": "X", "value": name}} if name else {})


def page(*records, **paging) -> str:
    return json.dumps(
        [{"page": 1, "pages": 1, "total": len(records)} | paging, records]
    )


def responses(feed: str, *bodies, first_id: int = 1, **overrides) -> list[dict]:
    base_row = {"pull_id": 1, "feed": feed, "fetched_at": day(0)} | overrides
    return [
        base_row | {"response_id": n, "body": body}
        for n, body in enumerate(bodies, first_id)
    ]


def wage_files(*bodies) -> list[dict]:
    return [
        {"file_id": n, "fetched_at": day(0), "body": body}
        for n, body in enumerate(bodies)
    ]


def house_price_row(code, period, value) -> dict:
    return {"ref_area": code, "time_period": period, "obs_value": value}


def build_zip_archive(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{index}.csv", member)
    return buffer.getvalue()


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    assert set(rows_by_table) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _nulls_first_key(value) -> tuple:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_nulls_first_key, value))
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    key_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: _nulls_first_key([row[index] for index in key_indices])
    )


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def assert_rows(df: DataFrame, expected: list[tuple], *columns: str) -> None:
    """Assert that ``df`` has exactly the expected rows, given in ``collect_sorted_rows`` order."""
    actual = collect_sorted_rows(df, *columns)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not all(
            _is_close(a, b, 1e-10) for a, b in zip(row, expected_row, strict=True)
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, for example {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    schema = to_arrow_schema(df.schema.toNullable())
    assert [(f.name, f.type) for f in schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(df, collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return _get_current_plan(df)


def assert_scalable_plan(executed_df: DataFrame) -> None:
    """Assert the plan has no cross or nested loop join, row-wise Python UDF or global window."""
    plan = _get_current_plan(executed_df)
    assert "isFinalPlan=false" not in plan.splitlines()[0]
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*\n.*SinglePartition", plan)


def _get_current_plan(df: DataFrame) -> str:
    """Return the plan text before the top-level "Initial Plan" section.

    The same section in a subquery is indented, so it does not truncate the output.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]
