"""Scoring jobs over submitted texts: predictions, suppression, bands and types.

The binary model is logistic regression on the whole primary corpus and the
type model is logistic regression on the category training corpus.  Both are
fitted once, stored under the shared work folder and reused by every later
job (``get_or_train``).  Scoring is a narrow pass: the fitted pipelines are
plain JVM stages whose parameters travel with the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.functions import rules as R
from nudgescope.models.classifiers import MODEL_NAMES, TextModel, fit_text_models, run_concurrently
from nudgescope.models.store import get_or_train
from nudgescope.plans import corpora as C
from nudgescope.session import job_dir, run_dir
from nudgescope.sources.exports import binary_rows
from nudgescope.sources.pages import read_submissions

LABEL_NAMES = {1: "Dark Pattern", 0: "Not Dark Pattern"}
STRONG = 0.85
MODERATE = 0.65
NOT_FLAGGED = "Not flagged"
NOT_APPLICABLE = "Not applicable"

# A stored model is used as long as the tables it was fitted on stay as they are.
BINARY_MODEL_TABLES = ("labeled_texts",)
CATEGORY_MODEL_TABLES = tuple(C.CATEGORY_SOURCES)


# Models.

def binary_model(spark: SparkSession, data_dir: str, name: str = "Logistic Regression") -> TextModel:
    """The stored binary model of ``name`` fitted on every primary row labelled 0 or 1."""
    path = job_dir(spark, data_dir, "models", "binary_" + name.lower().replace(" ", "_"), tables=BINARY_MODEL_TABLES)
    return get_or_train(spark, path, lambda: fit_text_models(
        [name], binary_rows(spark, data_dir), "line_no")[name])


def category_model(spark: SparkSession, data_dir: str) -> TextModel:
    """The stored category model: logistic regression on the category training corpus."""
    path = job_dir(spark, data_dir, "models", "category_logistic_regression", tables=CATEGORY_MODEL_TABLES)
    corpus = C.category_training_corpus(spark, data_dir).select("text", "category")
    return get_or_train(spark, path, lambda: fit_text_models(
        ["Logistic Regression"], corpus, "text", label_col="category")["Logistic Regression"])


def scan_models(spark: SparkSession, data_dir: str) -> tuple[TextModel, TextModel]:
    """The stored binary and category models, fitted side by side when absent."""
    scorer, typer = run_concurrently(lambda load: load(spark, data_dir),
                                     [binary_model, category_model])
    return scorer, typer


# Column helpers.

def status_of(text: Column) -> Column:
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit("empty_text")).otherwise(F.lit("ok"))


def label_name(label: Column) -> Column:
    return F.when(label == 1, F.lit(LABEL_NAMES[1])).when(label == 0, F.lit(LABEL_NAMES[0]))


def band(confidence: Column) -> Column:
    """'strong' from 0.85, 'moderate' from 0.65, else 'weak'; null is 'unknown'."""
    return (F.when(confidence.isNull(), F.lit("unknown"))
            .when(confidence >= STRONG, F.lit("strong"))
            .when(confidence >= MODERATE, F.lit("moderate"))
            .otherwise(F.lit("weak")))


def percent(confidence: Column) -> Column:
    """100 x confidence rounded half to even to one decimal, as text with '%'."""
    return F.when(confidence.isNotNull(),
                  F.format_string("%.1f%%", F.bround(confidence * 100.0, 1)))


def type_label(category: Column, confidence: Column, text: Column) -> Column:
    """'Category (91.2%)' from the type model, or the rule-based type when it has none."""
    from_model = F.when(category.isNotNull() & confidence.isNotNull(), F.format_string(
        "%s (%.1f%%)", category, F.bround(confidence * 100.0, 1)))
    return F.coalesce(from_model, R.rule_type(text))


def _mask(ok: Column, value: Column) -> Column:
    return F.when(ok, value)


# Binary predictions.

def scored_submissions(spark: SparkSession, data_dir: str, model: TextModel | None = None) -> DataFrame:
    """``(text_id, text, status, label, confidence)`` with null model columns for empty text."""
    model = model or binary_model(spark, data_dir)
    subs = read_submissions(spark, data_dir)
    scored = model.scores(subs)
    ok = F.col("text") != ""
    return scored.select(
        "text_id", "text", status_of(F.col("text")).alias("status"),
        _mask(ok, F.col("predicted")).alias("label"),
        _mask(ok, F.col("confidence")).alias("confidence"))


def predict_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission labelled manipulative or not, with the probability of that label."""
    s = scored_submissions(spark, data_dir)
    return s.select("text_id", "text", "status", "label", label_name(F.col("label")).alias(
        "label_name"), "confidence")


def get_or_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-empty submissions with the stored binary model (trained and stored when absent)."""
    model = binary_model(spark, data_dir)
    subs = read_submissions(spark, data_dir).where(F.col("text") != "")
    return model.scores(subs).select("text_id", "predicted", F.col("p1").alias("probability"))


def with_category(df: DataFrame, model: TextModel, only: Column | None = None,
                  text_col: str = "text") -> DataFrame:
    """``df`` plus ``category`` and ``category_confidence`` from the type model.

    With ``only``, the type is kept only where that condition holds.
    """
    source = df if text_col == "text" else df.withColumnRenamed(text_col, "text")
    scored = model.scores(source, prefix="_cat_")
    if text_col != "text":
        scored = scored.withColumnRenamed("text", text_col)
    keep = F.lit(True) if only is None else only
    return scored.select(*df.columns,
                         _mask(keep, F.col("_cat_predicted_class")).alias("category"),
                         _mask(keep, F.col("_cat_confidence")).alias("category_confidence"))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely manipulation category of every submission with its probability."""
    subs = read_submissions(spark, data_dir)
    ok = F.col("text") != ""
    out = with_category(subs, category_model(spark, data_dir))
    return out.select("text_id", "text", status_of(F.col("text")).alias("status"),
                      _mask(ok, F.col("category")).alias("category"),
                      _mask(ok, F.col("category_confidence")).alias("confidence"))


# Suppression.

def suppressed(df: DataFrame, label: str = "label", text: str = "text", price: bool = True,
               product: bool = True, low_context: bool = True, benign: bool = True) -> DataFrame:
    """``df`` with ``model_label``, the relabelled ``label``, ``suppressed`` and ``reason``.

    A positive whose text matches a switched-on false-positive rule becomes a
    negative, naming the first rule in the order price, product, low context,
    benign.  Negatives are never changed; confidence is kept as it is.
    """
    with_p = df.withColumn("_pressure", R.pressure(F.col(text)))
    reason = R.suppression_reason(F.col(text), price, product, low_context, benign,
                                  F.col("_pressure"))
    positive = F.col(label) == 1
    out = with_p.withColumn("reason", F.when(positive, reason))
    hit = F.col("reason").isNotNull()
    return (out.withColumn("model_label", F.col(label))
            .withColumn(label, F.when(hit, F.lit(0)).otherwise(F.col(label)))
            .withColumn("suppressed", hit)
            .drop("_pressure"))


def suppress_relabel(spark: SparkSession, data_dir: str, price: bool = True, product: bool = True,
                     low_context: bool = True, benign: bool = True) -> DataFrame:
    """Predicted positives matching a false-positive rule relabelled as negatives."""
    s = suppressed(scored_submissions(spark, data_dir), "label", "text", price, product,
                   low_context, benign)
    return s.select("text_id", "text", "status", "model_label", "label", "confidence",
                    "suppressed", "reason")


def two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label for every submission, then a category only for the positives."""
    s = scored_submissions(spark, data_dir)
    positive = F.col("label") == 1
    out = with_category(s, category_model(spark, data_dir), positive)
    return out.select(
        "text_id", "text", "status", "label", F.bround("confidence", 4).alias("confidence"),
        F.when(F.col("status") == "ok", F.coalesce(F.col("category"), F.lit(NOT_APPLICABLE)))
        .alias("category"))


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission in a strong, moderate or weak band with a percentage and a verdict."""
    s = scored_submissions(spark, data_dir)
    c = F.col("confidence")
    return s.select(
        "text_id", "status", "label", "confidence", band(c).alias("band"),
        percent(c).alias("percent"),
        F.when(F.col("label") == 1, F.lit("suspicious")).when(F.col("label") == 0, F.lit("okay"))
        .alias("verdict"))


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer, typer = scan_models(spark, data_dir)
    s = suppressed(scored_submissions(spark, data_dir, scorer))
    flagged = F.col("label") == 1
    typed = with_category(s, typer, flagged)
    return typed.withColumn("type_label", F.when(F.col("status") == "ok", F.when(
        flagged, type_label(F.col("category"), F.col("category_confidence"), F.col("text")))
        .otherwise(F.lit(NOT_FLAGGED))))


def type_or_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely type of each flagged submission: category with percentage, else the rule type."""
    t = _checked(spark, data_dir).where(F.col("label") == 1)
    return t.select("text_id", "text", "category", F.col("category_confidence").alias("confidence"),
                    R.rule_type(F.col("text")).alias("rule_type"), "type_label")


def check_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score, suppress, band and type every submission; write the predictions table."""
    out_dir = out_dir or run_dir(spark, data_dir, "published", "submission_checks")
    t = _checked(spark, data_dir)
    result = t.select(
        "text_id", "text", "status", "label", label_name(F.col("label")).alias("label_name"),
        "confidence", F.coalesce(F.col("suppressed"), F.lit(False)).alias("suppressed"),
        "reason", F.when(F.col("status") == "ok", band(F.col("confidence"))).alias("band"),
        "type_label")
    result.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def model_panel(spark: SparkSession, data_dir: str, apply_filters: bool = True) -> DataFrame:
    """For every non-empty submission, the verdict of each of the five classifiers.

    The per-text work shared by all models (cleaning, suppression reason, type)
    is done once and written as a table; each model then scores that table.
    """
    subs = read_submissions(spark, data_dir).where(F.col("text") != "")
    with_p = subs.withColumn("_pressure", R.pressure(F.col("text")))
    base = with_category(with_p.withColumn("rule_reason", R.suppression_reason(
        F.col("text"), pressure_col=F.col("_pressure"))).drop("_pressure"),
        category_model(spark, data_dir))
    path = run_dir(spark, data_dir, "tables", "panel_base")
    base.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    # The five stored models are independent: load or fit them side by side.
    models = run_concurrently(lambda name: binary_model(spark, data_dir, name), MODEL_NAMES)
    out = None
    for name, model in zip(MODEL_NAMES, models):
        scored = model.scores(stored)
        raw = F.col("predicted")
        hit = (raw == 1) & F.col("rule_reason").isNotNull()
        if apply_filters:
            label = F.when(hit, F.lit(0)).otherwise(raw)
            state = F.when(hit, F.lit("adjusted")).otherwise(F.lit("unadjusted"))
        else:
            label, state = raw, F.lit("off")
        part = scored.select(
            "text_id", F.lit(name).alias("model"), label.alias("label"), "confidence",
            band(F.col("confidence")).alias("band"),
            F.when(label == 1, F.col("category")).otherwise(F.lit(NOT_FLAGGED)).alias("type_label"),
            state.alias("filter_state"))
        out = part if out is None else out.unionByName(part)
    return out
