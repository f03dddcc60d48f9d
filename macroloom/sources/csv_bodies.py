"""Parsing of CSV files stored one file per row, as text or in a ZIP archive."""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    get,
    lit,
    posexplode,
    size,
    transform,
)

from macroloom.functions.documents import (
    CSV_RECORD_PATTERN,
    split_csv_fields,
    split_csv_records,
    csv_value,
)
from macroloom.reporting import observe_counts

_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CHUNK_CHARS = 4 << 20


def parse_csv_bodies(
    files_df: DataFrame,
    column_map: Mapping[str, str],
    required_headers: Collection[str],
    stage: str,
) -> DataFrame:
    """Parse each ``body`` into one row per CSV record, using that body's own header.

    ``column_map`` maps header names to output names. Fields missing from the header or from a
    short record are null. Files missing any of the ``required_headers`` are skipped and counted.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    split_df = files_df.select(
        *passthrough_cols, split_csv_records(col("body")).alias("_records")
    )
    with_header_df = split_df.withColumn(
        "_header", transform(split_csv_fields(get("_records", 0)), csv_value)
    )
    field_indices = [
        (array_position("_header", name) - 1).cast("int") for name in column_map
    ]
    missing_headers = array_except(lit(list(required_headers)), "_header")
    flagged_df = with_header_df.withColumns(
        {
            "_places": array(*field_indices),
            "_usable": size(missing_headers).eqNullSafe(0),
        }
    )
    records_df = (
        observe_counts(flagged_df, stage, unusable=~col("_usable"))
        .where("_usable")
        .select(
            *passthrough_cols,
            "_places",
            posexplode("_records").alias("_line", "_record"),
        )
        .where(col("_line") > 0)
        .withColumn("_fields", split_csv_fields(col("_record")))
    )
    value_cols = [
        csv_value(get("_fields", get("_places", index))).alias(name)
        for index, name in enumerate(column_map.values())
    ]
    # Observing here also blocks pushdown of later filters, which would split each record again.
    return observe_counts(
        records_df.select(*passthrough_cols, *value_cols), f"records in {stage}"
    )


def extract_first_members(
    archives_df: DataFrame, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Return ``archive_id`` and each archive's first member as a CSV ``body`` (null if unreadable).

    Large members are chunked at record boundaries, with the header repeated in each chunk, so they
    need not fit in memory. Spark has no ZIP function, so this step runs in Python. The helpers are
    nested so they are serialized with the job and work on executors without this package.
    """
    record_pattern = re.compile(CSV_RECORD_PATTERN)

    def read_chunks(content: bytes | None) -> Iterator[str]:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            member = io.TextIOWrapper(
                archive.open(archive.infolist()[0]), "utf-8-sig", newline=""
            )
            yield from iter(lambda: member.read(chunk_chars), "")

    def iter_csv_bodies(content: bytes | None) -> Iterator[str | None]:
        try:
            # Read to the end first: corruption may only surface there and invalidates the member.
            num_chunks = sum(1 for _ in read_chunks(content))
        except _ARCHIVE_READ_ERRORS:
            yield None
            return
        buffer = ""
        for chunk_num, chunk in enumerate(read_chunks(content), start=1):
            buffer += chunk
            if (
                chunk_num < num_chunks
                and len(records := list(record_pattern.finditer(buffer))) > 2
            ):
                yield buffer[: records[-1].start()]
                buffer = f"{records[0].group()}\n{buffer[records[-1].start() :]}"
        yield buffer

    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(batch["content"]):
                for body in iter_csv_bodies(content.as_py()):
                    id_batch = batch.slice(row_index, 1).select(["archive_id"])
                    yield id_batch.append_column("body", pa.array([body], "string"))

    zipped_df = archives_df.select("archive_id", "content")
    return zipped_df.mapInArrow(unzip_batches, "archive_id bigint, body string")
