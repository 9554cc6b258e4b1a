"""Feature, model and evaluation jobs over the labelled corpora.

Binary tasks use the primary corpus rows labelled 0 or 1, keyed by
``line_no``.  Category tasks use the deduplicated positive category corpus,
keyed by its (unique) text.  Splits and folds are the seeded stratified ones of
``operators.sampling``; features are always fitted on training rows only.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.functions.rules import pressure
from nudgescope.models.classifiers import (
    MODEL_NAMES,
    TextModel,
    fit_classifiers,
    fit_text_models,
    label_classes,
    run_concurrently,
    save_model,
)
from nudgescope.models.features import (
    TfidfFeaturizer,
    term_counts,
    tfidf_long,
    vocabulary_of,
    vocabulary_table,
    with_terms,
)
from nudgescope.operators import metrics as M
from nudgescope.operators import sampling
from nudgescope.plans import corpora as C
from nudgescope.plans.scoring import BINARY_MODEL_TABLES, CATEGORY_MODEL_TABLES, binary_model
from nudgescope.session import job_dir, path_exists, run_dir, stored
from nudgescope.sources.exports import binary_rows

SEED = 42
FOLDS = 5


# Features.

def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram terms of every primary-corpus text, with their counts."""
    return term_counts(C.load_labeled(spark, data_dir), "line_no").select("line_no", "term", "n")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature vocabulary of the whole primary corpus."""
    return vocabulary_table(term_counts(binary_rows(spark, data_dir), "line_no"), "line_no")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of every primary-corpus row over the corpus vocabulary."""
    rows = binary_rows(spark, data_dir)
    counts = _stored(spark, data_dir, "term_counts", term_counts(rows, "line_no"))
    vocab = vocabulary_table(counts, "line_no")
    out = tfidf_long(counts, vocab, rows.count(), "line_no")
    return out.select("line_no", "term", "weight")


# Splits.

def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-corpus rows with their seeded 80/20 ``split``."""
    return sampling.stratified_split(binary_rows(spark, data_dir), "label", "line_no", SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the primary corpus with exact per-class test counts."""
    return split_rows(spark, data_dir).select("line_no", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Each primary-corpus row in one of ``k`` label-balanced folds."""
    return sampling.stratified_folds(binary_rows(spark, data_dir), "label", "line_no", k,
                                     SEED).select("line_no", "label", "fold")


def category_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category corpus with its seeded 80/20 split, stratified by category."""
    corpus = C.positive_categories(spark, data_dir).select("text", "label", "category")
    return sampling.stratified_split(corpus, "category", "text", SEED)


# Held-out predictions.

def _predictions(models: dict[str, TextModel], rows: DataFrame, key: str, label_col: str) -> DataFrame:
    """``(model, key, label, predicted[, probability])`` of every model over rows with their ``features``."""
    out = None
    for name, model in models.items():
        scored = model.scores(rows.select(*dict.fromkeys((key, label_col)), "features"))
        result = (["predicted", F.col("p1").alias("probability")] if model.is_binary
                  else [F.col("predicted_class").alias("predicted")])
        part = scored.select(F.lit(name).alias("model"), *dict.fromkeys((key, label_col)), *result)
        out = part if out is None else out.unionByName(part)
    return out


def _stored(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back (cuts lineage)."""
    path = run_dir(spark, data_dir, "tables", name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fit_on_split(spark: SparkSession, data_dir: str, split: DataFrame, names: list[str], key: str,
                 label_col: str = "label", settings: dict | None = None) -> tuple[dict[str, TextModel], DataFrame]:
    """Models fitted on the training rows of a split, and their predictions on the test rows.

    Features are fitted on the training rows, computed once for all rows and
    stored, so no model cuts a text into words again.
    """
    split = _stored(spark, data_dir, "split", split)
    train = split.where(F.col("split") == "train")
    features = TfidfFeaturizer().fit(train, key)
    table = _stored(spark, data_dir, "features", features.transform(split).select(
        *dict.fromkeys((key, label_col)), "split", "features"))
    classes = [0, 1] if label_col == "label" else label_classes(train, label_col)
    models = fit_classifiers(names, table.where(F.col("split") == "train"), classes, key, label_col, settings)
    predictions = _predictions(models, table.where(F.col("split") == "test"), key, label_col)
    return {name: model.after(features) for name, model in models.items()}, predictions


def holdout_predictions(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                        settings: dict | None = None) -> DataFrame:
    """Held-out predictions of the named models, all fitted on one training split."""
    rows = split_rows(spark, data_dir).select("line_no", "text", "label", "split")
    return fit_on_split(spark, data_dir, rows, names or MODEL_NAMES, "line_no", settings=settings)[1]


def _one_model(name: str, query_name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return holdout_predictions(spark, data_dir, [name]).select(
            "line_no", "label", "predicted", "probability")
    query.__name__ = query_name
    query.__doc__ = f"Held-out predictions of {name} on the primary corpus."
    return query


logistic_regression = _one_model("Logistic Regression", "logistic_regression")
calibrated_svm = _one_model("Linear SVM", "calibrated_svm")
decision_tree = _one_model("Decision Tree", "decision_tree")
random_forest = _one_model("Random Forest", "random_forest")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes fitted on the whole primary corpus and scored on every row."""
    rows = binary_rows(spark, data_dir)
    model = fit_text_models(["Naive Bayes"], rows, "line_no")["Naive Bayes"]
    return model.scores(rows.select("line_no", "text", "label")).select(
        "line_no", "label", "predicted", F.col("p1").alias("probability"))


def fit_model_set(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """All five classifiers on one training split, with their held-out predictions."""
    return holdout_predictions(spark, data_dir, names)


def _rank_by(df: DataFrame, metric: str) -> DataFrame:
    """Rank models by ``metric`` descending, ties in the fixed model order.

    There are only five rows, so ranking happens on the driver.
    """
    rows = df.collect()
    order = {n: i for i, n in enumerate(MODEL_NAMES)}
    rows.sort(key=lambda r: (-r[metric], order.get(r["model"], len(order))))
    spark = df.sparkSession
    cols = [c for c in df.columns if c != "model"]
    data = [(r["model"], i + 1, *[r[c] for c in cols]) for i, r in enumerate(rows)]
    schema = "model string, rank int, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(data, schema)


def compare_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five classifiers on one split of the primary corpus, ranked by held-out F1."""
    preds = holdout_predictions(spark, data_dir)
    scores = M.binary_metrics(preds, "label", "predicted", ["model"]).drop("n_rows")
    return _rank_by(scores, "f1")


# Category task.

def category_holdout(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Held-out category predictions ``(model, text, category, predicted)``."""
    rows = category_split_rows(spark, data_dir).select("text", "category", "split")
    return fit_on_split(spark, data_dir, rows, names or ["Logistic Regression"], "text", "category")[1]


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 of the held-out category model."""
    preds = category_holdout(spark, data_dir)
    return M.macro_metrics(preds, "category", "predicted")


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true category: support, precision, recall and F1 of the held-out category model."""
    return M.per_class_report(category_holdout(spark, data_dir), "category", "predicted")


def confusion_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the held-out category model over the true categories."""
    preds = _stored(spark, data_dir, "category_predictions", category_holdout(spark, data_dir))
    classes = sorted(r["category"] for r in preds.select("category").distinct().collect())
    return M.confusion_grid(preds, "category", "predicted", classes)


def compare_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five classifiers on one split of the category corpus, ranked by macro F1."""
    preds = category_holdout(spark, data_dir, MODEL_NAMES)
    scores = M.macro_metrics(preds, "category", "predicted", ["model"]).select(
        "model", "accuracy", F.col("precision").alias("precision_macro"),
        F.col("recall").alias("recall_macro"), F.col("f1").alias("f1_macro"))
    return _rank_by(scores, "f1_macro")


# Rule baseline.

def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-corpus rows with the pressure rule as the predicted label."""
    rows = binary_rows(spark, data_dir)
    return rows.select("line_no", "label", pressure(F.col("text")).cast("int").alias("predicted"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the pressure rule against the labels."""
    return M.binary_metrics(rule_predictions(spark, data_dir), "label", "predicted")


def confusion_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2 x 2 confusion counts of the pressure rule, zero cells included."""
    return M.confusion_grid(rule_predictions(spark, data_dir), "label", "predicted", [0, 1])


# Cross-validation.

def fold_predictions(spark: SparkSession, data_dir: str, names: list[str],
                     k: int = FOLDS, settings: dict | None = None) -> DataFrame:
    """Held-out predictions of every fold of the primary corpus."""
    return held_out_predictions(spark, data_dir, binary_rows(spark, data_dir), "line_no", names, k, [settings or {}]).drop("setting")


def held_out_predictions(spark: SparkSession, data_dir: str, rows: DataFrame, key: str, names: list[str],
                         k: int = FOLDS, settings: Sequence[dict] = ({},), max_words: int = 2) -> DataFrame:
    """Predictions for every fold of some labelled texts: features and models are refitted on the other folds.

    ``key`` tells rows apart and should be short.  Texts are cut into terms once
    for all folds, and a fold's features are computed once for all ``settings``;
    ``setting`` is the place in that list.
    """
    rows = sampling.stratified_folds(rows, "label", key, k, SEED)
    folded = _stored(spark, data_dir, "binary_folds", with_terms(rows, max_words=max_words).select(key, "label", "fold", "_terms"))

    def fit_fold(fold):
        f, features = fold
        table = _stored(spark, data_dir, f"fold_{f}", features.transform(folded).select(key, "label", "fold", "features"))
        parts = []
        for i, chosen in enumerate(settings):
            models = fit_classifiers(names, table.where(F.col("fold") != f), [0, 1], key, settings=chosen)
            parts.append(_predictions(models, table.where(F.col("fold") == f), key, "label").withColumns(
                {"fold": F.lit(f), "setting": F.lit(i)}))
        return functools.reduce(DataFrame.unionByName, parts)

    # Folds are independent fits; their jobs run side by side.
    return functools.reduce(DataFrame.unionByName, run_concurrently(
        fit_fold, enumerate(TfidfFeaturizer().fit_without_folds(folded, key, k))))


def cv_summary(preds: DataFrame) -> DataFrame:
    """Mean and population std over folds of accuracy and F1, rounded to four places."""
    per_fold = M.binary_metrics(preds, "label", "predicted", ["model", "fold"])
    return per_fold.groupBy("model").agg(
        F.avg("accuracy").alias("acc_mean"), F.stddev_pop("accuracy").alias("acc_std"),
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std"))


def cross_validate(spark: SparkSession, data_dir: str, model: str = "Naive Bayes",
                   k: int = FOLDS) -> DataFrame:
    """Five-fold cross-validation of one named classifier on the primary corpus."""
    s = cv_summary(fold_predictions(spark, data_dir, [model], k))
    return s.select("model", *[F.bround(c, 4).alias(n) for c, n in (
        ("acc_mean", "cv_accuracy_mean"), ("acc_std", "cv_accuracy_std"),
        ("f1_mean", "cv_f1_mean"), ("f1_std", "cv_f1_std"))])


def cross_validate_all(spark: SparkSession, data_dir: str, k: int = FOLDS,
                       out_dir: str | None = None) -> DataFrame:
    """Cross-validation of all five classifiers, ranked by unrounded mean F1.

    Each fold fits one featurizer that all five models share.  The result is
    written as a CSV table with a header.
    """
    s = cv_summary(fold_predictions(spark, data_dir, MODEL_NAMES, k)).collect()
    order = {n: i for i, n in enumerate(MODEL_NAMES)}
    s.sort(key=lambda r: (-r["f1_mean"], order[r["model"]]))
    data = [(r["model"], i + 1, *[round_half_even(r[c]) for c in
                                  ("acc_mean", "acc_std", "f1_mean", "f1_std")])
            for i, r in enumerate(s)]
    result = spark.createDataFrame(
        data, "model string, rank int, cv_accuracy_mean double, cv_accuracy_std double, "
              "cv_f1_mean double, cv_f1_std double")
    out_dir = out_dir or job_dir(spark, data_dir, "reports", "cv_results")
    result.coalesce(1).write.mode("overwrite").option("header", True).csv(out_dir)
    return result


def round_half_even(x: float, places: int = 4) -> float:
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN))


# Train, compare and publish.

METRICS = ["accuracy", "precision", "recall", "f1"]
PUBLISHED_SCHEMA = "task string, model string, rank int, " + ", ".join(f"{m} double" for m in METRICS)


def _published_dir(spark: SparkSession, data_dir: str) -> str:
    tables = {*BINARY_MODEL_TABLES, *CATEGORY_MODEL_TABLES, *C.BINARY_SOURCES}
    return job_dir(spark, data_dir, "published", "models", tables=tuple(tables))


def train_and_publish(spark: SparkSession, data_dir: str, expanded: bool = False,
                      with_category: bool = True, out_dir: str | None = None,
                      settings: dict | None = None) -> DataFrame:
    """Validate, compare the five classifiers per task, publish metrics and keep the winners.

    Each task: validate the corpus (a failure stops the job before any fit),
    split 80/20, fit all five models on one shared feature table, score the
    test rows, rank, write the metric table as CSV with a header, and save the
    rank-1 model as fitted.  Without ``out_dir`` the output becomes the one
    that ``published_metrics`` reads, once it is complete.
    """
    def publish(folder: str) -> None:
        if expanded:
            corpus = C.binary_training_corpus(spark, data_dir).withColumnRenamed("first_line_no", "line_no")
        else:
            corpus = binary_rows(spark, data_dir)
        # An expanded corpus has line numbers of several sources.
        tasks = [("binary", corpus, C.binary_report, "text" if expanded else "line_no", "label")]
        if with_category:
            tasks.append(("category", C.category_training_corpus(spark, data_dir), C.category_report, "text", "category"))
        for task, rows, report, _, _ in tasks:
            C.require_passed(report(rows), task)
        for task, rows, _, key, label in tasks:
            split = sampling.stratified_split(rows.select(*dict.fromkeys((key, "text", label))), label, key, SEED)
            models, preds = fit_on_split(spark, data_dir, split, MODEL_NAMES, key, label, settings)
            measure = M.binary_metrics if task == "binary" else M.macro_metrics
            ranked = _rank_by(measure(preds, label, "predicted", ["model"]).drop("n_rows"), "f1")
            ranked.select(F.lit(task).alias("task"), "model", "rank", *METRICS).coalesce(1).write.mode("overwrite").option(
                "header", True).csv(f"{folder}/{task}/metrics")
            save_model(models[ranked.where("rank = 1").first()["model"]], f"{folder}/{task}/model")

    if out_dir:
        publish(out_dir)
    else:
        out_dir = stored(spark, _published_dir(spark, data_dir), publish, again=True)
    return read_published(spark, out_dir)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The metric tables in a folder that ``train_and_publish`` has written.

    The category table may be missing, as its stage can be switched off; the binary one may not.
    """
    tables = [f"{folder}/{task}/metrics" for task in ("binary", "category")]
    if not path_exists(spark, tables[0]):
        raise FileNotFoundError(f"no binary metric table in {folder}")
    return spark.read.schema(PUBLISHED_SCHEMA).option("header", True).csv([t for t in tables if path_exists(spark, t)])


def published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published metrics, one value a row; models are trained only if nothing is published yet."""
    folder = stored(spark, _published_dir(spark, data_dir), lambda folder: train_and_publish(spark, data_dir, out_dir=folder))
    return read_published(spark, folder).unpivot(["task", "model", "rank"], METRICS, "metric", "value").select(
        "task", "model", "metric", "rank", "value")


def top_features(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Terms with the ``k`` most negative and ``k`` most positive logistic-regression weights."""
    model = binary_model(spark, data_dir)
    terms = vocabulary_of(model.pipeline)
    lr = next(s for s in model.pipeline.stages if hasattr(s, "coefficients"))
    weights = lr.coefficients.toArray().tolist()
    pairs = list(zip(terms, weights))
    low = sorted(pairs, key=lambda p: (p[1], p[0]))[:k]
    high = sorted(pairs, key=lambda p: (-p[1], p[0]))[:k]
    rows = [("negative", t, float(w)) for t, w in low] + [("positive", t, float(w)) for t, w in high]
    return spark.createDataFrame(rows, "side string, term string, coefficient double")

