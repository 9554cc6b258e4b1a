"""Scoring jobs over submitted texts and pages: each result against the model's own scores and its rules."""

from __future__ import annotations
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F
from nudgescope.models.classifiers import MODEL_NAMES
from nudgescope.plans import corpora, pages, scoring, training
from nudgescope.sources.pages import read_submissions


@pytest.fixture(scope="module")
def binary(spark, small_dir):
    return {r["text_id"]: r for r in scoring.predict_binary(spark, small_dir).collect()}


@pytest.fixture(scope="module")
def categories(spark, small_dir):
    return {r["text_id"]: r for r in scoring.predict_category(spark, small_dir).collect()}


def _rounded(x: float, places: str) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(places), ROUND_HALF_EVEN)


def test_labels_come_with_their_probability(spark, small_dir, binary):
    texts = {r["text_id"]: r["text"] for r in read_submissions(spark, small_dir).collect()}
    assert set(binary) == set(texts) and {r["label"] for r in binary.values()} == {0, 1, None}
    stored = {r["text_id"]: r for r in scoring.get_or_train_model(spark, small_dir).collect()}
    assert set(stored) == {i for i, t in texts.items() if t}
    for i, r in binary.items():
        if not texts[i]:
            assert tuple(r)[2:] == ("empty_text", None, None, None)
            continue
        p = stored[i]["probability"]
        assert r["label"] == stored[i]["predicted"] == int(p > 0.5)
        assert r["confidence"] == pytest.approx(max(p, 1 - p))
        assert r["label_name"] == ("Dark Pattern" if r["label"] else "Not Dark Pattern")


def test_categories_are_the_likeliest_of_the_corpus(spark, small_dir, categories):
    known = {r["category"] for r in corpora.category_training_corpus(spark, small_dir).collect()}
    for r in categories.values():
        if r["status"] == "ok":
            assert r["category"] in known and 1 / len(known) <= r["confidence"] <= 1
        else:
            assert r["category"] is None and r["confidence"] is None


def test_two_stages_type_positives_only(spark, small_dir, binary, categories):
    for r in scoring.two_stage(spark, small_dir).collect():
        one = binary[r["text_id"]]
        assert r["label"] == one["label"]
        if r["status"] == "ok":
            assert Decimal(repr(r["confidence"])) == _rounded(one["confidence"], "0.0001")
            assert r["category"] == (categories[r["text_id"]]["category"] if r["label"] else "Not applicable")


def test_bands_by_confidence(spark, small_dir, binary):
    for r in scoring.confidence_bands(spark, small_dir).collect():
        c = binary[r["text_id"]]["confidence"]
        if c is None:
            assert tuple(r)[2:] == (None, None, "unknown", None, None)
        else:
            assert r["band"] == ("strong" if c >= 0.85 else "moderate" if c >= 0.65 else "weak")
            assert abs(Decimal(r["percent"].rstrip("%")) - Decimal(repr(c)) * 100) <= Decimal("0.05")
            assert r["verdict"] == ("suspicious" if r["label"] else "okay")
    edges = spark.createDataFrame([(0.8125,), (0.6499,), (0.65,), (0.85,)], "c double").select(scoring.band(F.col("c")), scoring.percent(F.col("c")))
    assert [tuple(r) for r in edges.collect()] == [("moderate", "81.2%"), ("weak", "65.0%"), ("moderate", "65.0%"), ("strong", "85.0%")]


def test_snippets_and_their_preview(spark, small_dir):
    found = {}
    for r in pages.page_snippets(spark, small_dir).collect():
        found.setdefault(r["page_id"], {})[r["pos"]] = r["snippet"]
    for snippets in found.values():
        assert sorted(snippets) == list(range(1, len(snippets) + 1))
        assert len({s.lower() for s in snippets.values()}) == len(snippets)
        assert all(s == " ".join(s.split(" ")).strip() and "  " not in s and 12 <= len(s) and (len(s) <= 220 or " " not in s) for s in snippets.values())
    preview = {(r["page_id"], r["pos"]): r["snippet"] for r in pages.snippet_preview(spark, small_dir, n=3).collect()}
    assert preview == {(p, i): s for p, snippets in found.items() for i, s in snippets.items() if i <= 3}
    lines = pages.line_snippets(spark, small_dir).collect()
    assert lines and all(4 <= len(r["snippet"]) <= 220 and "\n" not in r["snippet"] for r in lines)
    assert len({(r["page_id"], r["snippet"].lower()) for r in lines}) == len(lines)


def test_top_features_are_the_outermost_weights(spark, small_dir):
    rows = training.top_features(spark, small_dir, k=4).collect()
    model = scoring.binary_model(spark, small_dir).pipeline
    weights = sorted(next(s for s in model.stages if hasattr(s, "coefficients")).coefficients.toArray().tolist())
    assert sorted(r["coefficient"] for r in rows if r["side"] == "negative") == weights[:4]
    assert sorted(r["coefficient"] for r in rows if r["side"] == "positive") == weights[-4:]


def test_failed_checks_raise_with_their_report(spark, small_dir):
    for check in (corpora.validate_binary, corpora.validate_category):
        report = check(spark, small_dir).first()
        assert not report["passed"]
        with pytest.raises(corpora.CorpusValidationError, match=report["failure"]) as error:
            check(spark, small_dir, raise_on_failure=True)
        assert error.value.report == report.asDict()
