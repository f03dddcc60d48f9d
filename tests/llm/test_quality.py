"""Test the quality classifier on held-out labels, and site priors on synthetic sites."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from macroloom.llm.classifier import fit_classifier
from macroloom.llm.documents import read_corpus
from macroloom.llm.quality import drop_low_quality, score_quality, parse_site
from macroloom.llm.texts import Texts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    frame,
    edge_case_rows,
    generate_text,
    sorted_rows,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def junk(seed: int) -> str:
    """Generate deliberately corrupted text."""
    return generate_text(seed, 40).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, junk(n) if n % 4 == 0 else generate_text(n, 1 + n)) for n in range(80)]
    labels = [(n, int(n % 4 > 0), 0) for n in range(80)]
    edge_case_labels = [
        (0, 1, None),
        (1, None, None),
        (None, 0, 1),
        (900, 0, 0),
        (5000, 0, 1),
    ]
    docs = frame(spark, rows + edge_case_rows())
    return fit_classifier(
        docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, sample):
    docs, labels = (
        read_corpus(spark, sample("sf0.1"), name) for name in ("documents", "labels")
    )
    model = fit_classifier(docs, labels.where("doc_id % 4 > 0"))
    held_out = labels.where("doc_id % 4 = 0")
    scored_df = held_out.join(
        score_quality(docs, model).select("doc_id", "kept"), "doc_id"
    )
    rates = (
        scored_df.groupBy("quality", "toxic")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    keep_rates = {(quality, toxic): rate for quality, toxic, rate in rates}
    assert (
        keep_rates[1, 0] > 0.98 and keep_rates[0, 0] < 0.03 and keep_rates[1, 1] < 0.05
    )


def test_weak_stems_detect_toxicity_in_low_resource_language(spark, sample):
    docs, labels = (
        read_corpus(spark, sample("sf0.01"), name) for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id").collect()
    totals = Counter()
    flagged = Counter()
    for fold in range(4):
        model = fit_classifier(docs, labels.where(f"doc_id % 4 != {fold}"))
        held_out = [row for row in labelled if row.doc_id % 4 == fold]
        log_odds = model.log_odds(Texts([row.text.encode() for row in held_out]))[
            "toxic"
        ]
        groups = [row.lang if row.toxic else "harmless" for row in held_out]
        totals.update(groups)
        flagged.update(group for group, score in zip(groups, log_odds) if score > 0)
    flag_rates = {group: flagged[group] / totals[group] for group in totals}
    assert (
        flag_rates["en"] > 0.85
        and flag_rates["de"] >= 0.5
        and flag_rates["harmless"] < 0.01
    )


def test_priors_track_large_sites_and_apply_shrinkage_to_sparse_sites(
    spark, classifier
):
    sites = {
        **{f"https://www.good{n}.example/news/": (40, 2) for n in range(4)},
        **{f"http://spam{n}.example/offers/": (40, 36) for n in range(2)},
        "https://mixed.example/blog/": (40, 1),
        "https://MIXED.example/ads/": (40, 39),
        "https://spam0.example/new/": (1, 0),
        "https://pair.example/": (2, 2),
        "https://single.example/": (1, 1),
        "not a url": (1, 0),
    }
    pages = [
        (url, n < num_junk)
        for url, (size, num_junk) in sites.items()
        for n in range(size)
    ]
    rows = [
        (n, junk(n) if is_junk else generate_text(n, 40))
        for n, (_, is_junk) in enumerate(pages)
    ]
    docs = frame(spark, rows, url=[url for url, _ in pages])
    scored = score_quality(docs, classifier, **parse_site("url")).collect()
    prior = {(row.host, row.path): row.junk_prior for row in scored}
    global_junk_rate = sum(is_junk for _, is_junk in pages) / len(pages)
    assert (
        prior["good0.example", "news"] < 0.1 and prior["spam1.example", "offers"] > 0.8
    )
    assert prior["mixed.example", "blog"] < 0.1 and prior["mixed.example", "ads"] > 0.9
    assert prior["spam0.example", "new"] > 0.8
    assert prior["single.example", ""] == pytest.approx(global_junk_rate, abs=0.02)
    assert prior["", ""] == pytest.approx(global_junk_rate, abs=0.02)
    assert global_junk_rate < prior["pair.example", ""] < 0.85
    # The prior overrides the text score only when nearly all pages under a path share one class.
    assert {row.host for row in scored if row.kept == pages[row.doc_id][1]} == {
        "mixed.example"
    }
    junk_scores = {row.path: row.junk for row in scored if not pages[row.doc_id][1]}
    assert junk_scores["ads"] > 20 * junk_scores["blog"]


def test_retained_rows_are_unchanged_with_null_and_duplicate_ids(spark, classifier):
    clean_rows = [
        (1, generate_text(1, 40)),
        (2, generate_text(2, 40)),
        (2, generate_text(2, 40)),
        (None, generate_text(3, 100_000)),
    ]
    docs = frame(
        spark, [*clean_rows, (1, junk(1)), (None, junk(2)), (4, None), (5, "")]
    )
    retained = drop_low_quality(docs, classifier).collect()
    assert sorted_rows(retained) == sorted_rows(
        (*row, None, None, None, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_drops_only_empty_texts_without_labels(spark):
    docs = frame(spark, [(1, junk(1)), *edge_case_rows()])
    scored_df = score_quality(
        docs, fit_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    rejected = scored_df.where("not kept").select("doc_id").collect()
    assert sorted_rows(rejected) == [(900,), (901,), (None,)]
