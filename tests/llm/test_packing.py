"""Test tokenization against the reference tokenizer, and sequence packing with a round trip."""

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macroloom.llm.packing import pack_sequences, pack_documents, sequences
from macroloom.llm.texts import Texts
from macroloom.llm.tokens import WordwiseEncoder, tokenize_documents
from tests.llm.corpus import frame, edge_case_rows, generate_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    *" \n\t 　\x85aZ7'é中.,<\U0001f600",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordwiseEncoder(tokenizer.to_str(), 2)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def validated_sequence_lengths(chunks) -> list[int]:
    """Assert that each sequence's chunks are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    utf8_texts = [text.encode() for text in texts]
    _, (ids, sizes) = encoder.encode([Texts(utf8_texts[-1:]), Texts(utf8_texts)])
    expected = [encode_with_eos(tokenizer, text) for text in texts]
    assert sizes.tolist() == [len(seq) for seq in expected]
    assert np.frombuffer(ids, "<u4", sizes.sum()).tolist() == [
        n for seq in expected for n in seq
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        WordwiseEncoder(
            (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8"), 2
        )


def test_invalid_utf8_byte_is_encoded_as_replacement_character(spark, tokenizer):
    # The text deliberately contains invalid UTF-8.
    (chunk,) = tokenize_documents(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    ).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == encode_with_eos(
        tokenizer, "a\ufffd"
    )


@pytest.mark.parametrize(
    "packer", [pack_documents, lambda docs: pack_sequences(tokenize_documents(docs))]
)
def test_documents_round_trip_through_packed_sequences(spark, tokenizer, packer):
    rows = [(n, generate_text(n, n * 7 % 500)) for n in range(300)] + edge_case_rows()
    rows += [(300 + n, " the" * (1022 + n)) for n in range(3)]
    packed_df = packer(frame(spark, rows))
    expected = Counter()
    for doc_id, ids in (
        (doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows
    ):
        bounds = [0, *reversed(range(len(ids), 0, -1024))]
        expected.update(
            (doc_id, n, a, tuple(ids[a:b])) for n, (a, b) in enumerate(pairwise(bounds))
        )
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert expected == Counter(
        (
            *chunk[:3],
            tuple(
                sequence_tokens[chunk.sequence_id][chunk.offset :][
                    : chunk.length
                ].tolist()
            ),
        )
        for chunk in chunks
    )
    lengths = validated_sequence_lengths(chunks)
    assert max(lengths) <= 1024 and len(lengths) <= 1.03 * ceil(sum(lengths) / 1024)


def test_underfilled_sequences_are_merged_hierarchically_across_partitions(spark):
    chunks_df = spark.range(16, numPartitions=16).selectExpr(
        "id used", "4 length", "0 as offset"
    )
    packed = pack_sequences(chunks_df, capacity=64, fan_in=3).collect()
    assert validated_sequence_lengths(packed) == [64] and sorted(
        chunk.used for chunk in packed
    ) == list(range(16))


def test_packing_terminates_with_bounded_groups_when_no_chunks_can_merge(spark):
    lengths = [(random.Random(n).randint(33, 60),) for n in range(200)]
    packed_df = pack_sequences(
        spark.createDataFrame(lengths, "length int"), capacity=64, group_size=20
    )
    assert sorted(validated_sequence_lengths(packed_df.collect())) == sorted(
        length for (length,) in lengths
    )


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="from 1 to 8"):
        pack_sequences(spark.createDataFrame([(9,)], "length int"), capacity=8)
