"""Features and classifiers against hand-worked values and plain Python. The texts are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from nudgescope.models import classifiers, features, linear, trees
from nudgescope.models.features import TfidfFeaturizer, term_counts, tfidf_long, vocabulary_of, vocabulary_table, with_terms

TEXTS = [
    (1, "Hurry, only 3 left!", 1), (2, "hurry hurry sale", 1), (3, "sale ends tonight", 1), (4, "Only today: sale ends", 1),
    (5, "free returns within thirty days", 0), (6, "Returns accepted for thirty days", 0), (7, "cotton shirt, blue", 0),
    (8, "blue shirt in cotton", 0),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(TEXTS, "id long, text string, label int").cache()


def _vectors(spark, rows, n):
    data = [(i, Vectors.sparse(n, x), float(label), fold) for i, (x, label, fold) in enumerate(rows)]
    return spark.createDataFrame(data, ["id", "features", "label_index", "fold"]).cache()


def test_terms_are_filtered_words_and_their_pairs(spark, texts):
    terms = {(r["id"], r["term"]): r["n"] for r in term_counts(texts, "id").collect()}
    # One-letter words and stop words are gone before words are paired.
    assert {t for i, t in terms if i == 1} == {"hurry", "left", "hurry left"}
    assert {t: n for (i, t), n in terms.items() if i == 2} == {"hurry": 2, "sale": 1, "hurry hurry": 1, "hurry sale": 1}


def test_vocabulary_keeps_shared_terms_most_frequent_first(spark, texts):
    rows = vocabulary_table(term_counts(texts, "id"), "id").orderBy("idx").collect()
    assert [(r["term"], r["df"], r["total"]) for r in rows] == [
        ("hurry", 2, 3), ("sale", 3, 3), ("blue", 2, 2), ("cotton", 2, 2), ("days", 2, 2), ("ends", 2, 2), ("returns", 2, 2),
        ("sale ends", 2, 2), ("shirt", 2, 2), ("thirty", 2, 2), ("thirty days", 2, 2)]
    few = vocabulary_table(term_counts(texts, "id"), "id", max_features=3).collect()
    assert [r["term"] for r in few] == ["hurry", "sale", "blue"]


def test_weights_by_hand(spark, texts):
    counts = term_counts(texts, "id")
    weights = {r["term"]: r["weight"] for r in tfidf_long(counts, vocabulary_table(counts, "id"), 8, "id").where("id = 2").collect()}
    hurry, sale = 2 * (math.log(9 / 3) + 1), math.log(9 / 4) + 1
    assert weights == {"hurry": pytest.approx(hurry / math.hypot(hurry, sale)), "sale": pytest.approx(sale / math.hypot(hurry, sale))}
    model = TfidfFeaturizer().fit(texts, "id")
    vector = model.transform(texts.where("id = 2")).first()["features"]
    assert dict(zip([vocabulary_of(model)[i] for i in vector.indices], vector.values)) == pytest.approx(weights)


def test_fold_features_are_those_of_the_other_rows(spark, texts):
    folded = with_terms(texts).withColumn("fold", (F.col("id") % 3).cast("int")).select("id", "fold", "_terms", "text")
    for fold, model in enumerate(TfidfFeaturizer().fit_without_folds(folded, "id", 3)):
        alone = TfidfFeaturizer().fit(texts.where(F.col("id") % 3 != fold), "id")
        assert vocabulary_of(model) == vocabulary_of(alone)
        vectors = lambda m, rows: [r["features"] for r in m.transform(rows).orderBy("id").collect()]
        assert vectors(model, folded) == vectors(alone, texts)


def test_squared_hinge_by_hand(spark):
    rows = _vectors(spark, [({0: 1.0}, 1, 0), ({0: -1.0}, 0, 0), ({0: 3.0}, 0, 1)], 1)
    # Without fold 1: w^2 / 2 + 2 C (1 - w)^2 is least at 4 C / (1 + 4 C), and the intercept is 0.
    assert linear.fit_squared_hinge(rows, [(1, 1), (1, 0)]) == pytest.approx(np.array([[0.8, 0], [-0.8, 0]]), abs=1e-3)
    assert linear.fit_squared_hinge(rows, [(1, 1)], cost=0.25) == pytest.approx(np.array([[0.5, 0]]), abs=1e-3)


def test_softmax_reaches_the_least_loss(spark):
    rng = np.random.default_rng(2)
    data = [({int(j): float(v) for j, v in zip(rng.choice(6, 3, replace=False), rng.normal(size=3))}, int(rng.integers(3)), 0) for _ in range(60)]
    rows = _vectors(spark, data, 6)
    found = linear.fit_softmax(rows, 3)
    x = np.array([[f.get(j, 0) for j in range(6)] + [1] for f, _, _ in data])
    labels = np.array([label for _, label, _ in data])
    shares = np.exp(x @ found.T)
    shares /= shares.sum(axis=1, keepdims=True)
    slope = (shares - np.eye(3)[labels]).T @ x + found * [1, 1, 1, 1, 1, 1, 0]
    assert np.abs(slope).max() < 0.01
    scored = linear.linear_model(spark, found).transform(rows).orderBy("id").collect()
    assert [r["probability"].toArray() for r in scored] == [pytest.approx(s) for s in shares]


@pytest.mark.parametrize("n_classes", [2, 4])
def test_logistic_regression_takes_few_passes(spark, n_classes):
    # Made-up rows in four partitions; some features are in most rows, others in few.
    rng = np.random.default_rng(5)
    often = 1 / np.arange(1, 41)
    data = []
    for _ in range(400):
        label = int(rng.integers(n_classes))
        chosen = rng.choice(40, 6, replace=False, p=np.roll(often, 3 * label) / often.sum())
        data.append(({int(j): float(rng.uniform(0.1, 3)) for j in chosen}, label, 0))
    rows = _vectors(spark, data, 40).repartition(4, "id").cache()
    group = f"few passes {n_classes}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        found = linear.fit_logistic(rows) if n_classes == 2 else linear.fit_softmax(rows, n_classes)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    x = np.array([[f.get(j, 0) for j in range(40)] + [1] for f, _, _ in data])
    margins = x @ (np.vstack((0 * found, found)) if n_classes == 2 else found).T
    shares = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
    slope = (shares - np.eye(n_classes)[[label for _, label, _ in data]]).T @ x
    assert np.abs(slope[-len(found):] + found * ([1] * 40 + [0])).max() < 0.05
    n_jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    # A pass is two jobs.
    assert 0 < n_jobs <= 60


def test_minimise_many_functions_at_once():
    # Stretched bowls with different lowest points; one starts at its own.
    low, bend = np.array([[1.0, -2.0], [0.0, 0.0], [300.0, 5.0]]), np.array([1.0, 1000.0])
    found = linear.minimise(lambda x: ((bend * (x - low) ** 2).sum(axis=1), 2 * bend * (x - low)), np.zeros((3, 2)), np.ones(2), tol=1e-8)
    assert found == pytest.approx(low, abs=1e-4)


@pytest.mark.parametrize("name", classifiers.MODEL_NAMES)
def test_each_model_learns_and_can_be_stored(spark, texts, tmp_path, name):
    copies = texts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(4))))
    many = copies.select((F.col("id") * 10 + F.col("copy")).alias("id"), "text", "label")
    model = classifiers.fit_text_models([name], many, "id")[name]
    rows = model.scores(texts).orderBy("id").collect()
    assert [r["predicted"] for r in rows] == [label for _, _, label in TEXTS]
    assert all(r["confidence"] == pytest.approx(r["p1"] if r["predicted"] else 1 - r["p1"]) and r["confidence"] >= 0.5 for r in rows)
    classifiers.save_model(model, str(tmp_path / "m"))
    assert classifiers.load_model(str(tmp_path / "m")).scores(texts).orderBy("id").collect() == rows


def test_naive_bayes_by_hand(spark):
    rows = _vectors(spark, [({0: 1.0}, 1, 0), ({0: 1.0}, 1, 0), ({1: 1.0}, 0, 0)], 2)
    stages = classifiers.fit_classifier("Naive Bayes", rows, 2, "id")
    scored = classifiers.TextModel(classifiers.PipelineModel(stages=stages), ["0", "1"]).scores(rows).orderBy("id").first()
    # Prior 2/3 and (2 + 1) / (2 + 2) for class 1, prior 1/3 and (0 + 1) / (1 + 2) for class 0.
    one, zero = 2 / 3 * 3 / 4, 1 / 3 * 1 / 3
    assert scored["p1"] == pytest.approx(one / (one + zero))


def test_categories_and_one_that_few_folds_have_seen(spark, texts):
    named = texts.withColumn("category", F.when(F.col("id") == 1, "rare").when(F.col("label") == 1, "Sale").otherwise("About"))
    models = classifiers.fit_text_models(["Linear SVM", "Logistic Regression"], named, "id", "category")
    for model in models.values():
        assert model.classes == ["About", "Sale", "rare"]
        rows = model.scores(named.where("id in (3, 8)")).orderBy("id").collect()
        assert [r["predicted_class"] for r in rows] == ["Sale", "About"]


def test_forest_does_not_depend_on_how_rows_arrive(spark, texts):
    def forest(rows):
        model = classifiers.fit_text_models(["Random Forest"], rows, "id", settings={"forest_trees": 10})["Random Forest"]
        return [r["p1"] for r in model.scores(texts).orderBy("id").collect()]
    assert forest(texts.repartition(2, "text")) == forest(texts.orderBy(F.desc("id")).repartition(4))


def test_unknown_model_is_an_error(spark, texts):
    with pytest.raises(ValueError, match="unknown model"):
        classifiers.fit_text_models(["Oracle"], texts, "id")


def test_logistic_regression_is_solved(spark):
    """The weights balance the log losses' pull, also for features that few rows have."""
    rng = np.random.default_rng(3)
    # Made-up rows: feature i is in every (i + 1) ** 2-th row or so.
    x = (rng.random((400, 12)) < 1 / np.arange(1, 13) ** 2) * rng.random((400, 12))
    y = (x[:, 0] + 2 * x[:, 5] + rng.random(400) > 1).astype(int)
    rows = _vectors(spark, [({int(j): float(v[j]) for j in np.flatnonzero(v)}, int(t), 0) for v, t in zip(x, y)], 12).drop("fold")
    model = classifiers.fit_classifier("Logistic Regression", rows, 2, "id")[0]
    weights = model.coefficients.toArray()
    pull = 1 / (1 + np.exp(-(x @ weights + model.intercept))) - y
    assert np.abs(x.T @ pull + weights).max() < 1e-3
    assert abs(pull.sum()) < 1e-3


def test_svm_folds_stay_in_few_partitions(spark, monkeypatch):
    """Every pass of the solver starts a task for each partition."""
    seen = []

    def recorded(rows, problems):
        seen.append(rows.rdd.getNumPartitions())
        return linear.fit_squared_hinge(rows, problems)

    monkeypatch.setattr(classifiers, "fit_squared_hinge", recorded)
    rows = _vectors(spark, [({0: i % 2 + 0.5, 1: 1.0}, i % 2, 0) for i in range(40)], 2).drop("fold")
    classifiers.fit_classifier("Linear SVM", rows, 2, "id")
    assert seen == [1]


def test_trees_grow_over_few_partitions(spark):
    assert classifiers._tree_table(spark.range(20000), "id").rdd.getNumPartitions() == 8
    assert classifiers._tree_table(spark.range(600), "id").rdd.getNumPartitions() == 2


def test_featurizer_counts_terms_without_grouping_rows(spark, monkeypatch):
    """Memory follows the number of terms, not that of rows times terms."""
    plans = []

    def recorded(stats, *args):
        plans.append(stats._jdf.queryExecution().optimizedPlan().toString())
        return top_terms(stats, *args)

    top_terms = features.top_terms
    monkeypatch.setattr(features, "top_terms", recorded)
    rows = spark.createDataFrame([("red sofa red sofa",), ("red lamp",), ("green lamp lamp",)], "text string")
    model = features.TfidfFeaturizer().fit(rows, "text")
    assert features.vocabulary_of(model) == ["lamp", "red"]
    assert plans[0].count("Aggregate") == 1


def _leaf_shares(x, labels, n_classes, depth):
    """Every row's class shares in the leaf of a tree grown by trying each cut of each feature, and the class if all is one leaf."""
    gini = lambda part: len(part) - (np.bincount(part, minlength=n_classes) ** 2).sum() / max(len(part), 1)
    one_leaf = np.tile(np.bincount(labels, minlength=n_classes) / len(labels), (len(labels), 1))
    cuts = [(gini(labels) - gini(labels[x[:, j] > c]) - gini(labels[x[:, j] <= c]), -j, -c, j, c)
            for j in range(x.shape[1]) for c in np.unique(x[:, j])[:-1]]
    if depth and cuts and max(cuts)[0] > 1e-9:
        *_, j, c = max(cuts)
        out, classes = one_leaf.copy(), []
        for side in (x[:, j] > c, x[:, j] <= c):
            out[side], predicted = _leaf_shares(x[side], labels[side], n_classes, depth - 1)
            classes.append(predicted)
        # Two leaves that predict the same class are one.
        if None in classes or classes[0] != classes[1]:
            return out, None
    return one_leaf, int(one_leaf[0].argmax())


@pytest.mark.parametrize("n_classes", [2, 3])
def test_tree_takes_the_best_cuts(spark, n_classes):
    # Made-up rows: few weights are above zero, and each feature has few different ones.
    rng = np.random.default_rng(n_classes)
    x = (rng.random((300, 7)) < 0.4) * rng.integers(1, 5, (300, 7)) / 5
    labels = ((x[:, 0] > 0.3) * 1 + (x[:, 3] > 0.5) * (x[:, 1] == 0) + (rng.random(300) < 0.1)).astype(int) % n_classes
    rows = _vectors(spark, [({int(j): float(v[j]) for j in np.flatnonzero(v)}, int(t), 0) for v, t in zip(x, labels)], 7)
    model = trees.fit_trees(rows.repartition(3, "id"), n_classes, "id", 3)
    found = np.array([r["probability"].toArray() for r in model.transform(rows).orderBy("id").collect()])
    assert found == pytest.approx(_leaf_shares(x, labels, n_classes, 3)[0])


def test_trees_count_only_the_terms_of_a_text(spark):
    """Memory and time follow the weights above zero, whatever the size of the vocabulary."""
    rows = _vectors(spark, [({i % 7: 0.5, 7 + i % 2: 0.5}, i % 2, 0) for i in range(60)], 50000)
    table = trees._binned(rows, "id", trees._thresholds(rows, 50000)).collect()
    assert {len(r["features"]) for r in table} == {2}
    assert trees.fit_trees(rows, 2, "id", 5).totalNumNodes == 3


def test_bootstrap_samples_are_those_of_chance():
    times = trees._times_drawn(np.arange(20000), 5, 1)
    assert np.bincount(times.ravel(), minlength=4)[:4] / times.size == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.006)
    assert np.abs(np.corrcoef(times.T) - np.eye(5)).max() < 0.03


def test_trees_over_few_rows_need_no_pass_for_each_level(spark, monkeypatch):
    # Made-up rows with five of 40 features each.
    rng = np.random.default_rng(3)
    rows = _vectors(spark, [({int(c): float(rng.integers(1, 4)) for c in rng.choice(40, 5, replace=False)}, int(rng.integers(3)), 0)
                            for _ in range(300)], 40)
    whole = lambda model: [t.toDebugString.split("\n", 1)[1] for t in model.trees]
    with monkeypatch.context() as limits:
        # Nodes of more than 20 rows are split one level in a pass.
        limits.setattr(trees, "FEATURES_AT_HAND", 100)
        by_level = whole(trees.fit_trees(rows, 3, "id", 8))
    monkeypatch.setattr(trees, "_best_splits", None)
    assert whole(trees.fit_trees(rows, 3, "id", 8)) == by_level
    forest = whole(trees.fit_trees(rows, 3, "id", 8, 12))
    assert len(forest) == 12
    assert whole(trees.fit_trees(rows.repartition(5), 3, "id", 8, 12)) == forest
