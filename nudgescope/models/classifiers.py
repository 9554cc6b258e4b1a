"""The five classifiers, each fitted into a saveable scoring pipeline.

Every fitted model is a ``PipelineModel`` that reads a ``text`` column and adds
``probability`` (a vector over the classes, in class-index order) and
``prediction`` (the index of the most likely class; ties go to the lower
index).  Binary models use the labels 0 and 1 as indexes.  Category models
index the category names in alphabetical order, so a probability tie goes to
the alphabetically first category.

* Logistic Regression: L2 penalty with C = 1 on the weights of unscaled
  features, unpenalised intercept.  All classes are fitted together in few passes.
* Naive Bayes: multinomial on TF-IDF weights with add-one smoothing; the class
  prior is the plain share ``n_c / n`` (MLlib smooths it, so the scores are
  shifted back in a small stage).
* Linear SVM: squared hinge loss with C = 1.  Five fold models on the training
  rows, each with a Platt sigmoid fitted on its held-out margins; probabilities
  are averaged over folds.  All folds and classes are fitted together.
* Decision Tree: Gini, depth at most 25.
* Random Forest: 150 bootstrap trees, square-root feature sampling, depth at
  most 30 (MLlib's limit), seed 42.  Trees grow in time and memory that follow the
  terms of the texts, not the vocabulary.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgescope.models.features import TfidfFeaturizer
from nudgescope.models.linear import fit_logistic, fit_softmax, fit_squared_hinge, linear_model
from nudgescope.models.trees import fit_trees
from nudgescope.operators.sampling import stratified_folds

MODEL_NAMES = ["Logistic Regression", "Linear SVM", "Naive Bayes", "Decision Tree", "Random Forest"]
SEED = 42

MAX_CONCURRENT_FITS = 8


def run_concurrently(fn, items, max_workers: int = MAX_CONCURRENT_FITS) -> list:
    """``[fn(x) for x in items]``, with the calls running in driver threads.

    Each call submits its own Spark jobs; model fits over small feature tables
    are chains of short jobs, so running independent fits side by side keeps
    the executors busy instead of idling between one fit's iterations.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def _argmax(prob: Column) -> Column:
    """Index of the first largest element of an array column, as a double."""
    return (F.array_position(prob, F.array_max(prob)) - 1).cast("double")


class ScoreCalibration(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns classifier scores into class probabilities and a prediction.

    ``mode='shifted_softmax'``: softmax of ``rawCols[0] + shift`` (per class).
    ``mode='platt'``: ``rawCols[0]`` holds a margin for each fold and class; each
    has a sigmoid ``1 / (1 + exp(A * margin + B))``.  With several classes the
    fold's sigmoids are normalised to sum to one; the folds are then averaged.
    A class that the fold has not seen has a B so large that its sigmoid is 0.
    All of it is built-in array arithmetic, so it runs inside the JVM.
    """

    mode = Param(Params._dummy(), "mode", "shifted_softmax or platt", TypeConverters.toString)
    rawCols = Param(Params._dummy(), "rawCols", "score columns", TypeConverters.toListString)
    shift = Param(Params._dummy(), "shift", "per-class score shift", TypeConverters.toListFloat)
    slopes = Param(Params._dummy(), "slopes", "Platt A per fold and class",
                   TypeConverters.toListFloat)
    intercepts = Param(Params._dummy(), "intercepts", "Platt B per fold and class",
                       TypeConverters.toListFloat)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, mode="shifted_softmax", rawCols=None, shift=None, slopes=None,
                 intercepts=None, numClasses=2):
        super().__init__()
        self._setDefault(mode="shifted_softmax", rawCols=[], shift=[], slopes=[],
                         intercepts=[], numClasses=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mode = self.getOrDefault(self.mode)
        cols = self.getOrDefault(self.rawCols)
        k = self.getOrDefault(self.numClasses)
        if mode == "shifted_softmax":
            shift = F.array(*[F.lit(float(s)) for s in self.getOrDefault(self.shift)])
            scores = F.zip_with(vector_to_array(F.col(cols[0])), shift, lambda a, b: a + b)
            top = F.array_max(scores)
            exps = F.transform(scores, lambda x: F.exp(x - top))
            total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
            prob = F.transform(exps, lambda x: x / total)
        elif mode == "platt":
            # Two classes have one margin per fold, that of class 1.
            a = self.getOrDefault(self.slopes)
            b = self.getOrDefault(self.intercepts)
            per_class = 1 if k == 2 else k
            margins = vector_to_array(F.col(cols[0]))
            per_fold = []
            for f in range(len(a) // per_class):
                q = F.array(*[1.0 / (1.0 + F.exp(margins[i] * a[i] + b[i]))
                              for i in range(f * per_class, (f + 1) * per_class)])
                if k == 2:
                    per_fold.append(F.array(1.0 - q[0], q[0]))
                else:
                    s = F.aggregate(q, F.lit(0.0), lambda acc, x: acc + x)
                    per_fold.append(F.transform(
                        q, lambda x: F.when(s > 0, x / s).otherwise(F.lit(1.0 / k))))
            acc = per_fold[0]
            for q in per_fold[1:]:
                acc = F.zip_with(acc, q, lambda x, y: x + y)
            n = float(len(per_fold))
            prob = F.transform(acc, lambda x: x / n)
        else:
            raise ValueError(f"unknown mode {mode!r}")
        out = dataset.withColumn("_cal_prob", prob)
        return (out.withColumn("probability", array_to_vector(F.col("_cal_prob")))
                .withColumn("prediction", _argmax(F.col("_cal_prob")))
                .drop("_cal_prob"))


def _fit_sigmoids(scored: DataFrame, max_iter: int = 50) -> dict:
    """Platt sigmoids for all groups at once, by Newton steps on grouped sums.

    ``scored`` has ``group`` (a (fold, class) pair), ``margin`` and ``target``
    in {0, 1}.  Targets are smoothed as in Platt (1999).  Each Newton step is
    one grouped aggregate, so every sigmoid is fitted together in a handful of
    small jobs; only two numbers per group reach the driver.
    """
    counts = {r["group"]: (int(r["pos"]), int(r["neg"])) for r in scored.groupBy("group").agg(
        F.sum("target").alias("pos"), F.sum(1 - F.col("target")).alias("neg")).collect()}
    hi = {g: (p + 1.0) / (p + 2.0) for g, (p, _) in counts.items()}
    lo = {g: 1.0 / (n + 2.0) for g, (_, n) in counts.items()}
    params = {g: (0.0, math.log((n + 1.0) / (p + 1.0))) for g, (p, n) in counts.items()}
    groups = sorted(params)
    data = scored.select("group", "margin", "target").cache()
    try:
        for _ in range(max_iter):
            a_map = F.create_map(*[x for g in groups for x in (F.lit(g), F.lit(params[g][0]))])
            b_map = F.create_map(*[x for g in groups for x in (F.lit(g), F.lit(params[g][1]))])
            hi_map = F.create_map(*[x for g in groups for x in (F.lit(g), F.lit(hi[g]))])
            lo_map = F.create_map(*[x for g in groups for x in (F.lit(g), F.lit(lo[g]))])
            t = F.when(F.col("target") == 1, hi_map[F.col("group")]).otherwise(lo_map[F.col("group")])
            z = a_map[F.col("group")] * F.col("margin") + b_map[F.col("group")]
            p = 1.0 / (1.0 + F.exp(z))
            w = p * (1.0 - p)
            stats = data.select("group", "margin", t.alias("t"), p.alias("p"), w.alias("w")).groupBy(
                "group").agg(
                F.sum((F.col("t") - F.col("p")) * F.col("margin")).alias("ga"),
                F.sum(F.col("t") - F.col("p")).alias("gb"),
                F.sum(F.col("w") * F.col("margin") * F.col("margin")).alias("haa"),
                F.sum(F.col("w") * F.col("margin")).alias("hab"),
                F.sum(F.col("w")).alias("hbb"),
            ).collect()
            biggest = 0.0
            for r in stats:
                g = r["group"]
                haa, hab, hbb = r["haa"] + 1e-12, r["hab"], r["hbb"] + 1e-12
                det = haa * hbb - hab * hab
                if det <= 0:
                    continue
                da = (hbb * r["ga"] - hab * r["gb"]) / det
                db = (haa * r["gb"] - hab * r["ga"]) / det
                step = max(abs(da), abs(db))
                if step > 10.0:
                    da, db = da * 10.0 / step, db * 10.0 / step
                params[g] = (params[g][0] - da, params[g][1] - db)
                biggest = max(biggest, step)
            if biggest < 1e-7:
                break
    finally:
        data.unpersist()
    return params


PROBLEMS_AT_ONCE = 11


def _fit_calibrated_svm(train: DataFrame, n_classes: int, key: str, n_folds: int = 5) -> list:
    """Fold models of a one-vs-rest linear SVM, each with a Platt sigmoid per class.

    A class absent from a fold's training rows has no model in that fold and
    gets probability 0 there.
    """
    # Dealing out folds shuffles the rows; every pass of the solver would start a task for each of those partitions.
    folded = training_table(stratified_folds(train, "label_index", key, k=n_folds, seed=SEED), key)
    classes = [1] if n_classes == 2 else list(range(n_classes))
    problems = [(f, c) for f in range(n_folds) for c in classes]
    try:
        sizes = {(int(r["fold"]), int(r["label_index"])): r["count"] for r in
                 folded.groupBy("fold", "label_index").count().collect()}
        outside = lambda f, wanted: sum(n for (fold, c), n in sizes.items() if fold != f and wanted(c))
        seen = [p for p in problems if outside(p[0], lambda c: c == p[1]) and outside(p[0], lambda c: c != p[1])]
        if not seen:
            raise ValueError("an SVM needs rows of two classes at least")
        # A pass over few rows with many problems is much work for few tasks, so parts of the problems are solved side by side.
        parts = [seen[i:i + PROBLEMS_AT_ONCE] for i in range(0, len(seen), PROBLEMS_AT_ONCE)]
        fitted = np.vstack(run_concurrently(lambda part: fit_squared_hinge(folded, part), parts))
        weights = np.zeros((len(problems), fitted.shape[1]))
        weights[[problems.index(p) for p in seen]] = fitted
        # Only the margins are wanted of this stage.
        margins = linear_model(train.sparkSession, weights).setRawPredictionCol("_svm_margins").setProbabilityCol("").setPredictionCol("")
        held_out = margins.transform(folded).select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("group"), F.lit(f).alias("held_out"), F.col("fold"),
                     vector_to_array(F.col("_svm_margins"))[i].alias("margin"),
                     (F.col("label_index") == c).cast("int").alias("target"))
            for i, (f, c) in enumerate(problems) if (f, c) in seen])).alias("s")).select("s.*").where("held_out = fold")
        sigmoids = _fit_sigmoids(held_out)
    finally:
        folded.unpersist()
    missing = (0.0, 1e300)
    slopes, intercepts = zip(*[sigmoids.get(i, missing) for i in range(len(problems))])
    return [margins, ScoreCalibration(mode="platt", rawCols=["_svm_margins"], slopes=list(slopes),
                                      intercepts=list(intercepts), numClasses=n_classes)]


def _fit_naive_bayes(train: DataFrame, n_classes: int) -> list:
    model = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=1.0,
                       modelType="multinomial").fit(train)
    model.setRawPredictionCol("_nb_raw").setProbabilityCol("_nb_prob").setPredictionCol("_nb_pred")
    counts = {int(r["label_index"]): int(r["n"]) for r in
              train.groupBy("label_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    pi = model.pi.toArray()
    shift = []
    for c in range(len(pi)):
        n_c = counts.get(c, 0)
        wanted = math.log(n_c / n) if n_c > 0 else -1e300
        shift.append(wanted - float(pi[c]))
    return [model, ScoreCalibration(mode="shifted_softmax", rawCols=["_nb_raw"], shift=shift,
                                    numClasses=len(pi))]


# Growing trees is heavier work per row than a solver's pass, so small tables are dealt out further for it.
# Each partition also sends on its own counts for the open nodes, so fewer rows in each mean more of them in all.
ROWS_PER_TREE_PARTITION = 500
SMALL_TREE_PARTITIONS = 8


def _tree_table(train: DataFrame, key: str) -> DataFrame:
    """The training rows in partitions for growing trees; these too depend on the rows alone."""
    n = train.count()
    wanted = max(-(-n // ROWS_PER_TRAINING_PARTITION), min(SMALL_TREE_PARTITIONS, -(-n // ROWS_PER_TREE_PARTITION)), 1)
    return train.repartition(wanted, key).sortWithinPartitions(key)


def fit_classifier(name: str, train: DataFrame, n_classes: int, key: str,
                   settings: dict | None = None) -> list:
    """Fit one named classifier on ``(features, label_index)``; returns its stages.

    Of the settings, ``lr_c`` is the inverse regularisation of a logistic
    regression and ``class_costs`` what each class's rows count in it.
    """
    s = settings or {}
    if name == "Logistic Regression":
        costs = s.get("lr_c", 1.0) * np.array(s.get("class_costs", [1.0] * n_classes))
        rows = train.withColumn("fold", F.lit(0))
        if n_classes == 2:
            if "class_costs" in s:
                # The loss is averaged over the total weight, while the penalty follows the number of rows.
                cost = F.get(F.array(*map(F.lit, s["class_costs"])), F.col("label_index").cast("int"))
                costs = costs / train.agg(F.avg(cost)).first()[0]
            return [linear_model(train.sparkSession, fit_logistic(rows, costs), two_classes=True)]
        return [linear_model(train.sparkSession, fit_softmax(rows, n_classes, costs))]
    if name == "Naive Bayes":
        return _fit_naive_bayes(train, n_classes)
    if name == "Linear SVM":
        return _fit_calibrated_svm(train, n_classes, key, n_folds=s.get("svm_folds", 5))
    if name == "Decision Tree":
        return [fit_trees(_tree_table(train, key), n_classes, key, s.get("tree_depth", 25))]
    if name == "Random Forest":
        return [fit_trees(_tree_table(train, key), n_classes, key, s.get("forest_depth", 30), s.get("forest_trees", 150), SEED)]
    raise ValueError(f"unknown model name {name!r}; expected one of {MODEL_NAMES}")


class TextModel:
    """A fitted scoring pipeline plus the names of its classes in index order."""

    def __init__(self, pipeline: PipelineModel, classes: list[str]):
        self.pipeline = pipeline
        self.classes = classes

    @property
    def is_binary(self) -> bool:
        return self.classes == ["0", "1"]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)

    def on_features(self) -> TextModel:
        """The same model without its text stages, for rows that have their ``features`` already."""
        last = max((i for i, s in enumerate(self.pipeline.stages) if isinstance(s, Normalizer)), default=-1)
        return TextModel(PipelineModel(stages=self.pipeline.stages[last + 1:]), self.classes)

    def after(self, features: PipelineModel) -> TextModel:
        """The same model with the given stages before it."""
        return TextModel(PipelineModel(stages=[*features.stages, *self.pipeline.stages]), self.classes)

    def scores(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """``df`` plus ``predicted``, ``confidence`` and ``p1`` (binary) or ``predicted_class``.

        ``confidence`` is the probability of the predicted class; ``prefix``
        renames the added columns so that several models can score one frame.
        """
        out = self.transform(df)
        prob = vector_to_array(F.col("probability"))
        pred = F.col("prediction").cast("int")
        out = out.withColumn("_prob", prob)
        extra = [pred.alias(prefix + "predicted"),
                 F.element_at(F.col("_prob"), pred + 1).alias(prefix + "confidence")]
        if self.is_binary:
            extra.append(F.col("_prob").getItem(1).alias(prefix + "p1"))
        else:
            labels = F.array(*[F.lit(c) for c in self.classes])
            extra.append(F.element_at(labels, pred + 1).alias(prefix + "predicted_class"))
        return out.select(*[F.col(c) for c in df.columns], *extra)


ROWS_PER_TRAINING_PARTITION = 20000


def training_table(vectors: DataFrame, key: str) -> DataFrame:
    """Cache feature rows in partitions that depend on the rows alone.

    Iterative fits run one distributed pass per iteration; with a handful of
    rows per partition the pass is all task overhead, with millions of rows it
    must still spread over the cluster.  Sums of fractions depend on their order,
    so rows are dealt by ``key`` and sorted: the same rows give the same model on
    any cluster.
    """
    wanted = -(-vectors.count() // ROWS_PER_TRAINING_PARTITION)
    return vectors.repartition(max(1, wanted), key).sortWithinPartitions(key).cache()


def label_classes(rows: DataFrame, label_col: str) -> list:
    """The labels of a table in ascending order; a label's place is its class index."""
    return sorted(r[0] for r in rows.select(label_col).distinct().collect() if r[0] is not None)


def fit_classifiers(names: list[str], vectors: DataFrame, classes: list, key: str, label_col: str = "label",
                    settings: dict | None = None) -> dict[str, TextModel]:
    """Fit several classifiers on one table of ``key``, ``features`` and a label.

    The models score rows that have ``features``.  Labels 0 and 1 are their own
    class indexes; other labels have the index of their place in ``classes``.
    """
    unknown = [n for n in names if n not in MODEL_NAMES]
    if unknown:
        raise ValueError(f"unknown model name {unknown[0]!r}; expected one of {MODEL_NAMES}")
    binary = classes == [0, 1]
    index = F.col(label_col) if binary else F.array_position(F.array(*map(F.lit, classes)), F.col(label_col)) - 1
    table = training_table(vectors.select(key, "features", index.cast("double").alias("label_index")), key)
    to_label = [] if binary else [IndexToString(inputCol="prediction", outputCol="predicted_label", labels=classes)]

    def fit_named(name):
        stages = fit_classifier(name, table, len(classes), key, settings)
        return name, TextModel(PipelineModel(stages=stages + to_label), [str(c) for c in classes])

    try:
        return dict(run_concurrently(fit_named, names))
    finally:
        table.unpersist()


def fit_text_models(names: list[str], train: DataFrame, key: str, label_col: str = "label",
                    settings: dict | None = None) -> dict[str, TextModel]:
    """Fit one featurizer and several classifiers on texts; the models score rows that have a ``text``."""
    features = TfidfFeaturizer(max_words=(settings or {}).get("max_words", 2)).fit(train, key)
    classes = [0, 1] if label_col == "label" else label_classes(train, label_col)
    models = fit_classifiers(names, features.transform(train), classes, key, label_col, settings)
    return {name: m.after(features) for name, m in models.items()}


def save_model(model: TextModel, path: str) -> None:
    model.pipeline.write().overwrite().save(path)


def load_model(path: str) -> TextModel:
    pipeline = PipelineModel.load(path)
    last = pipeline.stages[-1]
    if isinstance(last, IndexToString):
        classes = list(last.getLabels())
    else:
        classes = ["0", "1"]
    return TextModel(pipeline, classes)

