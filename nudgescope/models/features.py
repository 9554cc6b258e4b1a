"""TF-IDF features over unigrams and bigrams.

Terms of a text: lower-case it, take maximal runs of two or more word
characters (letters, digits, underscore), drop stop words, then add each pair
of adjacent remaining tokens.  The vocabulary keeps terms found in at least
``min_df`` rows, capped at the ``max_features`` most frequent (ties by term).
A term's weight is its count times the smoothed IDF ``ln((1+n)/(1+df)) + 1``,
and each row is scaled to unit L2 norm.

The fitted featurizer is a plain ``PipelineModel`` of built-in JVM stages
(tokenizer, stop words, n-grams, count vectorizer, element-wise IDF product,
normaliser), so scoring never leaves the JVM and the vocabulary travels with
the model.  Only the vocabulary (at most ``max_features`` terms) is collected.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MIN_DF = 2
MAX_FEATURES = 8000


def default_stop_words() -> list[str]:
    """Spark's English stop-word list, the default for every fit."""
    return StopWordsRemover.loadDefaultStopWords("english")


def term_stages(text_col: str = "text", stop_words: list[str] | None = None, max_words: int = 2) -> list:
    """Stages that add ``_terms``: unigrams then bigrams of the filtered tokens; with ``max_words`` 1, unigrams alone."""
    words = stop_words if stop_words is not None else default_stop_words()
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN,
                       gaps=False, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="_tokens", outputCol="_words", stopWords=words,
                         caseSensitive=False, locale="en_US"),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        SQLTransformer(statement=f"SELECT *, {'concat(_words, _bigrams)' if max_words == 2 else '_words'} AS _terms FROM __THIS__"),
    ]


def with_terms(df: DataFrame, text_col: str = "text",
               stop_words: list[str] | None = None, max_words: int = 2) -> DataFrame:
    """``df`` with an array column ``_terms``."""
    return PipelineModel(stages=term_stages(text_col, stop_words, max_words)).transform(df)


def term_counts(df: DataFrame, key: str, text_col: str = "text",
                stop_words: list[str] | None = None, max_words: int = 2) -> DataFrame:
    """Long form ``(key, term, n)``: how often each term occurs in each row."""
    cols = [key] if key == text_col else [key, text_col]
    terms = with_terms(df.select(*cols), text_col, stop_words, max_words)
    return (terms.select(key, F.explode("_terms").alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).cast("int").alias("n")))


def vocabulary_table(counts: DataFrame, key: str, min_df: int = MIN_DF,
                     max_features: int = MAX_FEATURES) -> DataFrame:
    """``(term, idx, df, total)`` for the kept terms, ``idx`` in rank order from 0.

    The cap is a top-k: each partition keeps its best ``max_features`` terms
    before the final merge, and the driver sees at most that many in all.
    """
    stats = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("n").cast("long").alias("total"))
    rows = top_terms(stats, min_df, max_features)
    spark = counts.sparkSession
    data = [(r["term"], i, int(r["df"]), int(r["total"])) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "term string, idx int, df long, total long")


def top_terms(stats: DataFrame, min_df: int, max_features: int) -> list:
    """Rows ``(term, df, total)`` of the most frequent terms found in enough texts, best first."""
    # Without the last step, every partition would send the driver its own best terms.
    return (stats.where(F.col("df") >= min_df).orderBy(F.col("total").desc(), F.col("term").asc())
            .limit(max_features).coalesce(1).collect())


def idf_weight(n_rows: int, df: int) -> float:
    return math.log((1.0 + n_rows) / (1.0 + df)) + 1.0


class TfidfFeaturizer:
    """Fits the vocabulary and IDF on training rows and returns a ``PipelineModel``.

    Leakage is avoided by construction: the model only knows the rows it was
    fitted on, and a fold or a split fits its own featurizer.
    """

    def __init__(self, text_col: str = "text", output_col: str = "features",
                 stop_words: list[str] | None = None, min_df: int = MIN_DF,
                 max_features: int = MAX_FEATURES, max_words: int = 2):
        self.max_words = max_words
        self.text_col = text_col
        self.output_col = output_col
        self.stop_words = stop_words
        self.min_df = min_df
        self.max_features = max_features

    def fit(self, df: DataFrame, key: str) -> PipelineModel:
        """The featurizer of some rows; ``key`` tells them apart.

        A task holds the terms it has met and their counts, not the terms of each row.
        """
        terms = with_terms(df.select(*dict.fromkeys((key, self.text_col))), self.text_col, self.stop_words, self.max_words)
        # Each row gives a term once for every time it has it, and once more for having it.
        marked = lambda found, rows: F.transform(found, lambda t: F.struct(t.alias("term"), F.lit(rows).alias("rows")))
        seen = terms.select(F.explode(F.concat(marked(F.col("_terms"), 0), marked(F.array_distinct("_terms"), 1))).alias("t")).select("t.*")
        stats = seen.groupBy("term").agg(F.sum("rows").alias("df"), F.count_if(F.col("rows") == 0).alias("total"))
        rows = top_terms(stats, self.min_df, self.max_features)
        return self.model_from_vocabulary([r["term"] for r in rows], [int(r["df"]) for r in rows], df.count())

    def fit_without_folds(self, terms: DataFrame, key: str, k: int) -> list[PipelineModel]:
        """For each of ``k`` folds, a model fitted on the rows of all others.

        ``terms`` has ``_terms`` and ``fold``.  Terms are counted once per fold;
        taken from the total, a fold's counts leave those of the others.  The
        models start from ``_terms``, so texts are not cut into words again.
        """
        counts = (terms.select(key, "fold", F.explode("_terms").alias("term")).groupBy(key, "fold", "term")
                  .agg(F.count(F.lit(1)).alias("n")))
        in_fold = lambda f, value: F.sum(F.when(F.col("fold") == f, value).otherwise(0))
        stats = counts.groupBy("term").agg(
            F.count(F.lit(1)).alias("df"), F.sum("n").alias("total"), *[in_fold(f, F.lit(1)).alias(f"df{f}") for f in range(k)],
            *[in_fold(f, F.col("n")).alias(f"total{f}") for f in range(k)]).checkpoint()
        sizes = {r["fold"]: r["count"] for r in terms.groupBy("fold").count().collect()}
        models = []
        for f in range(k):
            others = stats.select("term", (F.col("df") - F.col(f"df{f}")).alias("df"), (F.col("total") - F.col(f"total{f}")).alias("total"))
            rows = top_terms(others, self.min_df, self.max_features)
            models.append(PipelineModel(stages=self.weight_stages(
                [r["term"] for r in rows], [int(r["df"]) for r in rows], sum(sizes.values()) - sizes.get(f, 0))))
        return models

    def model_from_vocabulary(self, terms: list[str], dfs: list[int], n_rows: int) -> PipelineModel:
        return PipelineModel(stages=term_stages(self.text_col, self.stop_words, self.max_words) + self.weight_stages(terms, dfs, n_rows))

    def weight_stages(self, terms: list[str], dfs: list[int], n_rows: int) -> list:
        """Stages from ``_terms`` to the TF-IDF vector."""
        if not terms:
            raise ValueError("the training rows share no term; the vocabulary is empty")
        idf = Vectors.dense([idf_weight(n_rows, d) for d in dfs])
        return [
            CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf"),
            ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf"),
            Normalizer(p=2.0, inputCol="_tfidf", outputCol=self.output_col),
        ]


def vocabulary_of(model: PipelineModel) -> list[str]:
    """The terms of a fitted featurizer (or of a scoring pipeline that starts with one)."""
    for stage in model.stages:
        if isinstance(stage, CountVectorizerModel):
            return list(stage.vocabulary)
    raise ValueError("no vocabulary stage in this model")


def tfidf_long(counts: DataFrame, vocab: DataFrame, n_rows: int, key: str) -> DataFrame:
    """``(key, term, weight)`` with unit L2 norm per row, from long-form counts.

    The vocabulary side is bounded by ``max_features`` rows, so it is broadcast.
    Counts are repartitioned by ``key`` once; the aggregation and the norm both
    reuse that partitioning.
    """
    idf = vocab.select(
        "term",
        (F.log((F.lit(1.0) + n_rows) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))
    raw = (counts.join(F.broadcast(idf), "term")
           .select(key, "term", (F.col("n") * F.col("idf")).alias("raw")))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return (raw.join(norms, key)
            .select(key, "term", (F.col("raw") / F.col("norm")).alias("weight"))
            .where(F.col("weight") > 0))
