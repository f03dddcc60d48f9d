"""Tokenize texts into pieces of token ids using a byte-level BPE file in ``tokenizers`` format."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from macroloom.llm.arrays import offsets, expand_ranges, segment_sums
from macroloom.llm.documents import encode_documents
from macroloom.llm.texts import (
    Batches,
    Texts,
    ddl_to_arrow_schema,
    byte_lookup_table,
    coalesce_batches,
    sliced,
    iter_text_batches,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
CHUNK_BYTES = 32 << 20

# Bytes that start a letter or digit, or at least never start whitespace or a special token.
_WORD_START_BYTES = byte_lookup_table(
    [*(ascii_letters + digits).encode(), *range(0xC3, 0xE1), *range(0xE4, 256)]
)
_ALPHANUMERIC = byte_lookup_table((ascii_letters + digits).encode())
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_documents(docs: DataFrame, **options: str | int | None) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``max_tokens``.

    Only a document's first piece can be shorter. Returns ``doc_id``, the ``piece`` index, its token
    offset ``start``, its ``length`` and its ``ids`` as little-endian 32-bit integers. A null or
    empty text encodes to just ``end_id``. Every row is encoded, even with a null or duplicate id,
    and other columns are ignored. ``options`` are passed to ``make_partition_tokenizer``.
    """
    return sanitize_texts(docs).mapInArrow(
        make_partition_tokenizer(**options), PIECES_SCHEMA
    )


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Prepare input rows for the partition tokenizer, replacing invalid UTF-8 bytes."""
    return encode_documents(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )


def make_partition_tokenizer(
    tokenizer_file: str | None = None,
    max_tokens: int = 1024,
    end_id: int = 2,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Batches], Batches]:
    """Return a ``mapInArrow`` function that tokenizes texts into ``PIECES_SCHEMA`` rows.

    The tokenizer file is read on the driver. It defaults to ``byte_bpe_50k.json`` in the
    ``TOKENIZER_DIR`` directory. Each distinct word is encoded once per ``chunk_bytes`` of text:
    larger chunks produce the same ids faster but use more memory.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    arrow_schema = ddl_to_arrow_schema(PIECES_SCHEMA)

    def tokenize(batches: Batches) -> Batches:
        encoder = None
        for batch in coalesce_batches(batches, chunk_bytes):
            encoder = encoder or WordwiseEncoder(tokenizer_json, end_id)
            doc_ids = batch["doc_id"]
            for token_ids, token_counts in encoder.encode(
                texts for _, texts in iter_text_batches([batch])
            ):
                yield pa.record_batch(
                    _split_into_pieces(doc_ids, token_ids, token_counts, max_tokens),
                    arrow_schema,
                )
                doc_ids = doc_ids[len(token_counts) :]
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return tokenize


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Buffer, token_counts: np.ndarray, max_tokens: int
) -> list:
    piece_counts = -(-token_counts // max_tokens)
    text_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = expand_ranges(0, piece_counts)
    ends = (
        token_counts[text_indices]
        - (piece_counts[text_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    piece_tokens = sliced(token_ids, offsets(lengths) * _TOKEN_ID_DTYPE.itemsize)
    return [
        doc_ids.take(text_indices),
        piece_indices,
        ends - lengths,
        lengths,
        piece_tokens,
    ]


class WordwiseEncoder:
    """Encoder that produces the same ids as the tokenizer but encodes each distinct word only once.

    Byte-level BPE starts a new token at the space or newline before a word, and at a period or
    comma after one, so texts can safely be split at those positions.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Each task has one core, so a thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if self._tokenizer.normalizer or not is_supported:
            raise ValueError(
                "only byte-level BPE without a normalizer can be encoded word by word"
            )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._end = pa.array([np.array([end_id], _TOKEN_ID_DTYPE).tobytes()])

    def encode(
        self, batches: Iterable[Texts]
    ) -> Iterator[tuple[pa.Buffer, np.ndarray]]:
        """Yield each batch's token ids and per-text token counts, with the end id after each text."""
        split_batches = [_split_words(texts) for texts in batches]
        words = pa.chunked_array(
            [words for words, _ in split_batches]
        ).unify_dictionaries()
        token_lookup = pa.concat_arrays(
            [self._ids_of(words.chunk(0).dictionary), self._end]
        )
        for batch, (_, bounds) in zip(words.chunks, split_batches):
            lookup_indices = batch.indices.to_numpy().copy()
            lookup_indices[bounds[1:] - 1] = len(token_lookup) - 1
            token_ids = token_lookup.take(lookup_indices)
            yield token_ids.buffers()[2], segment_sums(
                pc.binary_length(token_ids).to_numpy(), bounds
            ) // _TOKEN_ID_DTYPE.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated strings for speed, then split the ids by byte offset."""
        bounds = offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, bounds[-1])
        can_concatenate = _find_word_boundaries(data)[bounds[:-1]] & (
            np.diff(bounds) > 1
        )
        can_concatenate[::256] = False
        encoded_chunks = []
        for start, end in pairwise([*bounds[:-1][~can_concatenate], len(data)]):
            chunk_text = data[start:end].tobytes().decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [chunk_text], add_special_tokens=False
            )
            encoded_chunks.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
        token_ids = np.concatenate(encoded_chunks)
        return sliced(
            token_ids,
            np.searchsorted(offsets(self._token_bytes[token_ids]), bounds)
            * _TOKEN_ID_DTYPE.itemsize,
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag each offset, end included, if it is whitespace before a word or punctuation after one."""
    current_bytes = data[:-1]
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    ) & _WORD_START_BYTES.take(next_bytes)
    punctuation_indices = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[punctuation_indices + 1] = _ALPHANUMERIC.take(
        current_bytes[punctuation_indices]
    )
    return is_boundary


def _split_words(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words and per-text bounds. The newline after a text counts as its last word."""
    is_boundary = _find_word_boundaries(texts.bytes)
    is_boundary[texts.bounds] = is_boundary[texts.bounds[1:] - 1] = True
    word_offsets = np.flatnonzero(is_boundary)
    return sliced(texts.bytes, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, texts.bounds
    )
