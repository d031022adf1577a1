"""Tests for site priors against hand-computed values, and for the language and quality models on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import assert_extra_columns_preserved, documents, generate_text
from tests.support import data_dir, sort_rows, collect_sorted_tuples
from webevents.llm import queries
from webevents.llm.language import (
    extract_declared_language,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from webevents.llm.priors import (
    STRONGEST_PRIOR,
    extract_host,
    estimate_prior_strength,
    extract_section,
    with_site_priors,
)
from webevents.llm.quality import (
    QualityModel,
    extract_document_features,
    score_quality,
    train_quality_model,
)
from webevents.llm.steps import scratch_tables
from webevents.llm.tables import read_corpus_table

PAGE_SCHEMA = "doc_id long, text string, lang string, url string, html string"


def test_extracts_host_and_section_from_url(spark):
    cases = [("https://me@WWW.A.test:80/news/1?x=/y/", "a.test", "news")]
    cases += [("a.test/1", "a.test", ""), (None, None, None)]
    urls = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert (
        urls.select("url", extract_host("url"), extract_section("url")).collect()
        == cases
    )


def test_estimates_beta_prior_strength():
    rng = np.random.default_rng(0)
    labels = rng.random((4000, 30)) < rng.beta(6, 4, (4000, 1))
    sums_of_squares = (
        labels.size * labels.mean() ** 2,
        30 * (labels.mean(axis=1) ** 2).sum(),
        labels.sum(),
    )
    assert estimate_prior_strength(
        *zip((1, 4000, labels.size), sums_of_squares)
    ) == pytest.approx(10, rel=0.1)
    assert estimate_prior_strength((1, 1.0), (4, 2.0), (4, 2.0)) == STRONGEST_PRIOR


def test_priors_use_leave_one_out_and_hierarchical_shrinkage(spark):
    sites = (
        [("good", "x", 1.0)] * 9
        + [(None, None, 0.0)] * 8
        + [("lone", "x", 0.0), ("good", "new", None)]
    )
    rows = [
        (n, host, path, prob, None if prob is None else 1 - prob)
        for n, (host, path, prob) in enumerate(sites)
    ]
    with scratch_tables(spark) as materialize:
        rows = materialize(
            spark.createDataFrame(
                rows, "serial long, host string, path string, yes double, no double"
            )
        )
        priors = dict(
            collect_sorted_tuples(
                with_site_priors(rows, ["host", "path"], ["yes", "no"], materialize),
                "serial",
                "prior_yes",
            )
        )
    # Labels do not vary within a host, so the global mean (0.5) has a pseudo-count of 1; paths add no information.
    assert [priors[n] for n in (0, 9, 17, 18)] == pytest.approx(
        [8.5 / 9, 0.5 / 8, 0.5, 9.5 / 10], abs=1e-4
    )


def test_language_accuracy_on_held_out_documents(spark):
    docs = read_corpus_table(spark, data_dir("sf0.01"), "documents")
    train_df = docs.filter("doc_id % 2 = 0")
    test_df = docs.filter("doc_id % 2 = 1")
    predictions = identify_languages(
        test_df.drop("lang"), train_language_model(train_df), "source", lit(None)
    )
    assert (
        predictions.join(test_df, "doc_id").filter("keep AND language = lang").count()
        >= 0.99 * test_df.count()
    )


def test_each_signal_resolves_ambiguous_language(spark):
    rng = random.Random(0)
    english = [f"{generate_text(rng, 60, letters='abcde')} xyz" for _ in range(40)]
    german = [text.translate(str.maketrans("abcde", "fghij")) for text in english]
    rows = [
        (100 + n, text, "en", "http://english.test/", "<html lang=en>")
        for n, text in enumerate(english)
    ]
    rows += [
        (200 + n, text, "de", "http://german.test/", None)
        for n, text in enumerate(german)
    ]
    cases = [
        (1, "xyz", "http://german.test/", None, "de"),
        (2, "xyz", "http://new.english.test/", None, "en"),
        (3, "xyz", "http://one.test/", '<HTML class=a lang="de-AT">', "de"),
        (4, "xyz", "http://example.de/", None, "de"),
        (5, "xyz", "http://example.co.uk/", "<html lang=fr>", "en"),
        (6, english[0] * 3000, "http://german.test/", "<html lang=de>", "en"),
        (None, german[0], None, None, "de"),
        (None, german[0], None, None, "de"),
        *(
            (7, text, "http://german.test/", "<html lang=de>", "und")
            for text in (None, "", "12 + 3", "другой язык")
        ),
    ]
    docs = documents(
        spark,
        rows
        + [(doc_id, text, None, url, html) for doc_id, text, url, html, _ in cases],
        PAGE_SCHEMA,
    )
    predictions = identify_languages(
        docs,
        train_language_model(docs),
        "url",
        extract_declared_language("html"),
        wanted=["de"],
    )
    actual = collect_sorted_tuples(
        predictions.filter("doc_id < 100 OR doc_id IS NULL"), "doc_id", "language"
    )
    assert actual == sort_rows((case[0], case[-1]) for case in cases)
    filtered_rows = filter_by_language(docs, predictions).collect()
    assert [row.lang for row in filtered_rows] == ["de"] * 45
    assert_extra_columns_preserved(filtered_rows)


def test_language_is_undetermined_without_training_labels(spark):
    for rows in ([], [(1, "some text", None, None, None)]):
        docs = documents(spark, rows, PAGE_SCHEMA)
        predictions = identify_languages(
            docs, train_language_model(docs), "url", "lang"
        )
        assert collect_sorted_tuples(predictions, "language", "confidence", "keep") == [
            ("und", 0.0, False)
        ] * len(rows)


def test_quality_accuracy_on_held_out_documents(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    features = extract_document_features(docs, "source", "lang")
    model = train_quality_model(
        features, labels.filter("doc_id % 2 = 0"), most_examples=1500
    )
    held_out = score_quality(features, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_quality_scoring_breaks_ties_with_site_prior_and_handles_edge_cases(spark):
    # The first feature is the uppercase ratio, so half-uppercase text lies on this model's decision boundary.
    model = QualityModel(weights=(-20.0,), bias=10.0)
    rows = [(n, "fine", "calm", "a") for n in range(30)] + [
        (n, "LOUD", "noisy", "a") for n in range(30)
    ]
    rows += [
        (101, "SOso", "calm", "a"),
        (102, "SOso", "noisy", "b"),
        (103, "SOso", "unknown", "a"),
    ]
    rows += [
        (104, None, "calm", None),
        (105, " ", None, None),
        *[(None, "long " * 300_000, None, None)] * 2,
    ]
    docs = documents(
        spark, rows, "doc_id long, text string, site string, folder string"
    )
    scores = score_quality(
        extract_document_features(docs, "site", "folder"), model
    ).filter("doc_id > 100 OR doc_id IS NULL")
    actual = [
        score for _, score in collect_sorted_tuples(scores, "doc_id", "quality_score")
    ]
    assert actual == pytest.approx([1, 1, 1, 0, 0.5, 0, 0], abs=0.04)


def test_quality_model_handles_empty_input(spark):
    features = extract_document_features(documents(spark, []), lit("host"), lit("path"))
    model = train_quality_model(
        features, documents(spark, [], "doc_id long, quality int")
    )
    assert model == QualityModel() and score_quality(features, model).count() == 0


def test_classifies_pages_with_models_trained_on_documents(spark):
    sf_dir = data_dir("sf0.01")
    pages = read_corpus_table(spark, sf_dir, "pages")
    languages = queries.identify_page_languages(spark, sf_dir).join(pages, "page_id")
    assert (
        languages.filter(col("language") == extract_section("url")).count()
        >= 0.98 * pages.count()
    )
    assert (
        0.7
        < queries.score_page_quality(spark, sf_dir).filter("keep").count()
        / pages.count()
        < 0.95
    )
