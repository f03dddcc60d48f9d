"""Test job and pipeline output schemas and digests on empty, handcrafted and sample tables."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from xxhash import xxh64_hexdigest

import corpus_pipeline
from macroloom.llm import jobs, jobs_sql
from macroloom.llm.documents import SCHEMAS, read_corpus
from macroloom.storage.workspace import stage_as_parquet
from tests.llm.corpus import frame, edge_case_rows, generate_text, sorted_rows

OUTPUT_SCHEMAS = {
    jobs.suffix_array_dedup: (
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_repeated long"
    ),
    jobs.best_fit_packing: (
        "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ),
    jobs.quality_classifier: "kept boolean, quality double, site_quality double, toxicity double",
    jobs.masked_lm_scoring: "n_words long, log_likelihood double, perplexity double",
    jobs.benchmark_decontamination: "contaminated boolean, n_items long, containment double",
    jobs.min_cost_resharding: (
        "size long, text_crc32 long, law string, shard int, slot long, grown_shard int"
    ),
    jobs.substring_dedup: "n_words long, n_removed long, kept_sha256 string",
    jobs.personal_data_scan: (
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    ),
    jobs.repetition_rules: (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, repeat_chars long, longest_repeat long"
    ),
    jobs.simhash_near_dedup: "fingerprint string, component_id long",
    corpus_pipeline.run: (
        "piece int, start long, length long, ids binary, sequence_id long, offset long"
    ),
}


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes corpus tables (empty by default) and returns the directory."""

    def write(**rows_by_table: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            df = spark.createDataFrame(rows_by_table.get(name, []), schema)
            df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, corpus, job):
    df = job(spark, corpus())
    assert (
        df.dtypes
        == spark.createDataFrame([], f"doc_id long, {OUTPUT_SCHEMAS[job]}").dtypes
    )
    assert df.collect() == []


def test_digests_for_null_and_known_text(spark, corpus):
    # The email address and password are fake test data.
    prefix = "é a@b.example password=made0up0 "
    text = prefix + "x" * 401
    data_dir = corpus(
        documents=[(1, None, None, None, None), (2, text, "en", "web", 0)]
    )

    def run_job(job) -> list[tuple]:
        return [row[1:] for row in sorted(job(spark, data_dir).collect())]

    assert run_job(jobs.suffix_array_dedup) == [
        (0, 0, 0, digest(""), 0),
        (434, 401, 1, digest(prefix), 401),
    ]
    assert run_job(jobs.personal_data_scan) == [
        (0, 0, 0, 0, digest(""), ""),
        (1, 0, 0, 0, digest("email:2:13"), "email:2:13,secret:23:31"),
    ]
    assert run_job(jobs.simhash_near_dedup) == [
        ("0" * 16, 1),
        (xxh64_hexdigest(text.encode(), 42), 2),
    ]
    assert run_job(jobs.best_fit_packing)[0][:4] == (
        0,
        0,
        1,
        crc32(bytes([2, 0, 0, 0])),
    )
    sharded = [row[:3] for row in run_job(jobs.min_cost_resharding)]
    assert sharded == [(8, 0, "bytes"), (442, crc32(text.encode()), "bytes")]


def test_short_duplicate_passage_is_counted_but_not_removed(spark, corpus):
    passage = generate_text(1, 51)
    texts = [f"<{passage}>", f"({passage})", generate_text(2, 200)]
    data_dir = corpus(
        documents=[(n, text, "en", "web", 0) for n, text in enumerate(texts)]
    )
    rows = sorted(jobs.suffix_array_dedup(spark, data_dir).collect())
    assert [(row.n_removed, row.kept_sha256) for row in rows] == [
        (0, digest(t)) for t in texts
    ]
    assert [row.n_repeated for row in rows] == [len(passage.encode())] * 2 + [0]


def test_substring_dedup_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(jobs_sql.SUBSTRING_DEDUP).fetchall()
    assert sorted_rows(
        jobs.substring_dedup(spark, sample("sf0.01")).collect()
    ) == sorted_rows(expected)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    # The corrupted texts and email address are fake test data.
    clean = {n: generate_text(n, 40 + n) for n in range(40)}
    corrupted = {n: generate_text(n, 40).replace(" ", "### ") for n in range(40, 50)}
    injected = {
        50: clean[1] + "\n",
        51: f"{generate_text(51, 60)} {generate_text(99, 20)}",
        52: None,
    }
    pii = {53: f"{generate_text(53, 200)} ann@mail.example"}
    data_dir = corpus(
        documents=[
            (*row, "en", "web", 0)
            for row in (clean | corrupted | injected | pii).items()
        ],
        labels=[(n, int(n in clean), 0) for n in range(10, 46)],
        benchmark=[(1, generate_text(99, 20))],
    )
    df, expected_ids = read_corpus(spark, data_dir), {
        *clean,
        *corrupted,
        *injected,
        *pii,
    }
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*corrupted, 52}, {50}, {51}, set()]
    ):
        df, expected_ids = (
            stage_as_parquet(stage(spark, df, data_dir), name),
            expected_ids - dropped_ids,
        )
        assert df.dtypes == read_corpus(spark, data_dir).dtypes
        assert sorted(row.doc_id for row in df.collect()) == sorted(expected_ids)
    texts = clean | {53: f"{generate_text(53, 200)} [EMAIL]"}
    redacted = df.select("doc_id", "text", "n_chars").collect()
    assert sorted(redacted) == [
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    ]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == expected_ids


@pytest.mark.parametrize(("number", "rows_left"), [(0, 10), (1, 9), (2, 13), (3, 13)])
def test_each_stage_handles_edge_cases_and_keeps_extra_columns(
    spark, corpus, number, rows_left
):
    docs_df = frame(spark, edge_case_rows())
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, corpus())
    assert result_df.dtypes == docs_df.dtypes and result_df.count() == rows_left
