"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "row",
    "shard",
    "start",
    "hash",
    "kept",
    "fingerprint",
    "file",
    "size",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with very few repeated word bigrams."""
    rng = random.Random(seed)
    syllables = (
        "ta",
        "ne",
        "ri",
        "os",
        "mü",
        "la",
        "en",
        "qui",
        "do",
        "sé",
        "ba",
        "um",
    )
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> Rows:
    """Return null, empty and long texts, special characters, null IDs, duplicate IDs and rows."""
    return [
        *(
            (900, None),
            (901, ""),
            (902, " \t\n"),
            (903, "one"),
            (904, "a\x00b c \U0001f600"),
        ),
        *((None, generate_text(905, 90)), (None, generate_text(906, 90)), (None, None)),
        *[(907, generate_text(907, 90))] * 2,
        *((908, generate_text(908, 90)), (908, generate_text(909, 9))),
        (-910, generate_text(910, 100_000)),
    ]


def frame(
    spark: SparkSession, rows: Rows, partitions: int = 3, **columns: list
) -> DataFrame:
    """Build a documents DataFrame with null metadata and potentially conflicting extra columns."""
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **dict.fromkeys(("lang", "source"), pa.nulls(len(rows), pa.string())),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).repartition(
        partitions
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
