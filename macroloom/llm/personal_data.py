"""Detect and redact personal data (PII). Texts are scanned per partition, without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from macroloom.llm.documents import use_small_batches
from macroloom.llm.personal_parsers import PiiScanner, Span


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``base``).

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start and then by kind,
    and spans of different kinds may overlap. ``base`` marks emails, IPv4 addresses, card numbers
    and phone numbers detected by format alone. Other spans follow a scheme or context cue, or are
    card and phone numbers adjoining another number. Null and empty texts have no spans. Rows are
    scanned independently, even with null or duplicate ids, and other columns are ignored.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
    }

    @arrow_udf("array<struct<kind: string, start: long, end: long, base: boolean>>")
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        spans_per_text = [scanner.spans(text.as_py() or "") for text in texts]
        return pa.array(spans_per_text, pa.list_(pa.struct(fields)))

    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", find_pii_spans(_valid_text()).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null. All rows,
    including duplicates, and all other columns are preserved.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        strings = (text.as_py() for text in texts)
        return pa.array(
            [text and _redact_spans(text, scanner.spans(text)) for text in strings],
            pa.string(),
        )

    use_small_batches(docs.sparkSession)
    return docs.withColumn("text", redact_texts(_valid_text()))


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
