"""Batches of texts and their words as arrays, and the way Spark hands such batches to a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.llm.arrays import (
    offsets,
    find_segment_indices,
    find_true_runs,
    span_hashes,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Work arrays take some tens of bytes per byte of text, and should stay in the processor's cache.
_BATCH_BYTES = 1 << 19
_ALLOCATOR_BYTES = 20 << 20

Batches = Iterator[pa.RecordBatch]


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


_NON_WHITESPACE = ~byte_lookup_table(b" \t\n\v\f\r")


class Texts:
    """UTF-8 texts in one array. A line feed follows each, so no word runs into the next text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.each = texts
        self.joined = b"\n".join([*texts, b""])
        self.bytes = np.frombuffer(self.joined, np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = offsets(self.sizes + 1)

    def lower(self) -> "Texts":
        """The same texts with A to Z in lower case."""
        return Texts([text.lower() for text in self.each])


class Words:
    """The words of some texts: by default, the runs of anything but ASCII white space.

    ``starts`` and ``ends`` are positions in the texts' bytes. The words of text ``i`` are those
    from ``bounds[i]`` up to ``bounds[i + 1]``, and there are ``sizes[i]`` of them.
    """

    def __init__(self, texts: Texts, word_bytes: np.ndarray = _NON_WHITESPACE) -> None:
        self.texts = texts
        self._inside = word_bytes.take(texts.bytes)
        self.starts, self.ends = find_true_runs(self._inside)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.sizes = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """A hash of each word, the same in every batch."""
        return span_hashes(self.texts.bytes, self.starts, self.ends)

    def values(self) -> pa.Array:
        """The words themselves."""
        return sliced(self.texts.bytes[self._inside], offsets(self.ends - self.starts))


def sliced(data: np.ndarray | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """The consecutive byte ranges between ``bounds`` as a binary array, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Sorted spans of a whole batch as one list per text, counted from the start of that text."""
    origins = bounds[find_segment_indices(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, bounds), spans)


def flatten_spans(lists: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``span_lists``, for spans in any order. A null list has no spans."""
    origins = np.repeat(bounds[:-1], lists.value_lengths().fill_null(0).to_numpy())
    starts, ends = lists.flatten().flatten()
    return starts.to_numpy() + origins, ends.to_numpy() + origins


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema written as Spark DDL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into small ones between rows, each with its binary column ``text`` unpacked."""
    # Having freed one large block, the C allocator keeps work arrays instead of mapping them anew.
    np.empty(_ALLOCATOR_BYTES, np.uint8)
    for batch in batches:
        parts = offsets(pc.binary_length(batch["text"]).to_numpy())[:-1] // _BATCH_BYTES
        for first, end in pairwise(
            [*np.flatnonzero(np.diff(parts, prepend=-1)), len(batch)]
        ):
            part = batch.slice(first, end - first)
            yield part, Texts(part["text"].to_pylist())


def coalesce_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Join consecutive batches until they reach ``max_bytes``, to combine rows before a shuffle."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= max_bytes:
            joined = pa.concat_batches(waiting)
            waiting = []
            size = 0
            yield joined
    if waiting:
        yield pa.concat_batches(waiting)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch, Texts], dict], schema: str
) -> DataFrame:
    """Turn each small batch of rows with a binary ``text`` into the columns that ``work`` gives."""
    columns = ddl_to_arrow_schema(schema)

    def mapped(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            yield pa.record_batch(work(batch, texts), columns)

    mapped.__name__ = work.__name__
    return rows.mapInArrow(mapped, schema)
