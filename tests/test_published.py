"""Training is published once and read back: ranks, files, winners and metrics."""

from __future__ import annotations

import os

import pytest

from nudgescope.models.classifiers import MODEL_NAMES, load_model
from nudgescope.plans import corpora, training

FAST = {"forest_trees": 5, "forest_depth": 5, "tree_depth": 5}


def test_publish_rank_and_read_back(spark, small_dir, monkeypatch):
    rows = training.train_and_publish(spark, small_dir, settings=FAST).collect()
    for task, score in (("binary", "f1"), ("category", "f1")):
        own = sorted((r for r in rows if r["task"] == task), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and {r["model"] for r in own} == set(MODEL_NAMES)
        assert own == sorted(own, key=lambda r: (-r[score], MODEL_NAMES.index(r["model"])))
    # From here on, nothing may be fitted.
    monkeypatch.setattr(training, "fit_classifiers", None)
    values = {(r["task"], r["model"], r["metric"]): (r["rank"], r["value"]) for r in training.published_metrics(spark, small_dir).collect()}
    assert values == {(r["task"], r["model"], m): (r["rank"], r[m]) for r in rows for m in ("accuracy", "precision", "recall", "f1")}


def test_category_stage_can_be_off_and_binary_table_must_be_there(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    rows = training.train_and_publish(spark, small_dir, with_category=False, out_dir=out, settings=FAST).collect()
    assert {r["task"] for r in rows} == {"binary"} and os.listdir(out) == ["binary"]
    parts = [f for f in os.listdir(f"{out}/binary/metrics") if f.endswith(".csv")]
    with open(f"{out}/binary/metrics/{parts[0]}") as file:
        assert len(parts) == 1 and file.readline().strip() == "task,model,rank,accuracy,precision,recall,f1"
    # The winner is stored as fitted on the training rows.
    winner = load_model(f"{out}/binary/model")
    test = training.split_rows(spark, small_dir).where("split = 'test'").select("text", "label")
    right = [r["label"] == r["predicted"] for r in winner.scores(test).collect()]
    assert sum(right) / len(right) == next(r["accuracy"] for r in rows if r["rank"] == 1)
    with pytest.raises(FileNotFoundError, match="binary"):
        training.read_published(spark, str(tmp_path))


def test_a_failed_check_stops_before_any_fit(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "binary_rows", lambda *a: corpora.load_labeled(spark, small_dir).where("label = 1"))
    monkeypatch.setattr(training, "fit_classifiers", None)
    with pytest.raises(corpora.CorpusValidationError, match="labels"):
        training.train_and_publish(spark, small_dir, out_dir=str(tmp_path / "none"))
    assert not os.path.exists(tmp_path / "none")


def test_cross_validation_scores_every_row_once(spark, small_dir):
    folds = {r["line_no"]: r["fold"] for r in training.stratified_folds(spark, small_dir).collect()}
    rows = training.fold_predictions(spark, small_dir, ["Naive Bayes", "Decision Tree"], settings=FAST).collect()
    for name in ("Naive Bayes", "Decision Tree"):
        assert {r["line_no"]: r["fold"] for r in rows if r["model"] == name} == folds
    assert len(rows) == 2 * len(folds)
    accuracy = []
    for fold in range(5):
        own = [r for r in rows if r["model"] == "Naive Bayes" and r["fold"] == fold]
        accuracy.append(sum(r["label"] == r["predicted"] for r in own) / len(own))
    mean = sum(accuracy) / 5
    result = training.cross_validate(spark, small_dir).first()
    assert result["cv_accuracy_mean"] == pytest.approx(mean, abs=6e-5)
    assert result["cv_accuracy_std"] == pytest.approx((sum((a - mean) ** 2 for a in accuracy) / 5) ** 0.5, abs=6e-5)
