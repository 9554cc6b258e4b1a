"""Readers and loaders for the five labelled exports.

Each export is read with a declared schema and harmonised into corpus rows
``(line_no, text, label, category, source[, pattern_type, page_location,
deceptive_flag])``.  Loading is a narrow projection and filter; nothing is
deduplicated here.  ``line_no`` carries the export order, which later decides
which copy of a text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nudgescope.functions.text import clean_field

NEGATIVE_CATEGORY = "Not Dark Pattern"
POSITIVE_CLASS_CATEGORY = "Dark Pattern"

_ANNOTATED = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("pattern_string", T.StringType()),
    T.StructField("pattern_category", T.StringType()),
    T.StructField("pattern_type", T.StringType()),
    T.StructField("where_in_website", T.StringType()),
    T.StructField("deceptive", T.StringType()),
])

SCHEMAS = {
    "labeled_texts": T.StructType([
        T.StructField("line_no", T.LongType(), False),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("pattern_category", T.StringType()),
    ]),
    "category_titles": T.StructType([
        T.StructField("line_no", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
    ]),
    "pattern_catalog": _ANNOTATED,
    "deceptive_strings": _ANNOTATED,
    "classified_strings": T.StructType([
        T.StructField("line_no", T.LongType(), False),
        T.StructField("pattern_string", T.StringType()),
        T.StructField("classification", T.DoubleType()),
    ]),
    "submitted_texts": T.StructType([
        T.StructField("text_id", T.LongType(), False),
        T.StructField("text", T.StringType()),
        T.StructField("submitted_at", T.TimestampType(), False),
    ]),
    "crawled_pages": T.StructType([
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("html", T.StringType()),
    ]),
}

CORPUS_COLUMNS = ["line_no", "text", "label", "category", "source"]
ANNOTATION_COLUMNS = ["pattern_type", "page_location", "deceptive_flag"]

# A label cell that reads as a whole number, such as '1', ' 1', '1.0' or '-1'.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _number_rows(raw: DataFrame, name: str) -> DataFrame:
    """Adds the row number, from 0, over all files in order of their names.

    Spark reads large files first, so the order of reading says nothing across
    files.  A first pass counts the rows that each task reads of each file; that
    small table says how many rows stand before them.
    """
    read = raw.withColumns({"_file": F.col("_metadata.file_path"), "_task": F.spark_partition_id(),
                            "_row": F.monotonically_increasing_id()})
    parts = read.groupBy("_file", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file", "_first").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (read.join(parts, ["_file", "_task"])
            .withColumn(name, F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_file", "_task", "_row", "_first", "_before"))


def read_export_csv(spark: SparkSession, path: str, name: str, multi_line: bool = True,
                    order_col: str = "line_no") -> DataFrame:
    """Read one export written as CSV with a header, typed like its parquet table.

    Cells are read as text and cast with ``try_cast`` to the declared types,
    so a malformed number becomes null instead of failing the job; null-like
    tokens stay text and the loaders treat them as missing.  Quoted cells may
    hold line breaks, which needs ``multi_line`` (a multi-line file is read by
    one task; split large exports into several files).  When the file has no
    ``order_col``, the rows are numbered by file name and then by their place in
    the file.
    """
    schema = SCHEMAS[name]
    raw = (spark.read.option("header", True).option("multiLine", multi_line)
           .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    if order_col not in raw.columns:
        raw = _number_rows(raw, order_col)
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            c = F.col(field.name)
            if field.dataType != T.StringType():
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _label_from_category(category: Column) -> Column:
    return F.when(category == NEGATIVE_CATEGORY, F.lit(0)).otherwise(F.lit(1))


def _parsed_label(raw: Column) -> Column:
    cell = clean_field(raw)
    whole = F.regexp_extract(cell, r"^([+-]?[0-9]+)", 1)
    return F.when(cell.rlike(WHOLE_NUMBER), whole.try_cast("int"))


def labeled_rows(raw: DataFrame, source: str = "labeled_texts") -> DataFrame:
    """Every raw row of the primary export with its cleaned fields and a reason.

    ``reason`` is null for a usable row, 'empty_text' when the text is blank or
    missing, 'bad_label' when the label does not read as a whole number.
    """
    text = clean_field(F.col("text"))
    label = _parsed_label(F.col("label"))
    return raw.select(
        "line_no",
        text.alias("text"),
        label.alias("label"),
        clean_field(F.col("pattern_category")).alias("category"),
        F.lit(source).alias("source"),
        F.when(text == "", F.lit("empty_text"))
        .when(label.isNull(), F.lit("bad_label"))
        .alias("reason"),
        F.col("label").alias("raw_label"),
    )


def load_labeled(raw: DataFrame, source: str = "labeled_texts") -> DataFrame:
    """Primary binary export: cleaned text, whole-number label, category, source."""
    rows = labeled_rows(raw, source)
    return rows.where(F.col("reason").isNull()).select(*CORPUS_COLUMNS)


def labeled_quarantine(raw: DataFrame, source: str = "labeled_texts") -> DataFrame:
    """Rows of the primary export that ``load_labeled`` leaves out, with the reason."""
    rows = labeled_rows(raw, source)
    return rows.where(F.col("reason").isNotNull()).select(
        F.col("source"), "line_no", "reason", F.col("raw_label").alias("value"))


def load_categorized(raw: DataFrame, source: str = "category_titles") -> DataFrame:
    """Category export: label 1 unless the cleaned category is exactly the negative one."""
    category = clean_field(F.col("category"))
    return raw.select(
        "line_no",
        clean_field(F.col("title")).alias("text"),
        _label_from_category(category).alias("label"),
        category.alias("category"),
        F.lit(source).alias("source"),
    ).where(F.col("text") != "")


def load_annotated(raw: DataFrame, source: str = "pattern_catalog",
                   force_positive: bool = False) -> DataFrame:
    """Annotated export, keeping pattern type, page location and deceptive flag.

    With ``force_positive`` every row gets label 1 whatever its category says,
    for exports that hold only examples of manipulative wording.
    """
    category = clean_field(F.col("pattern_category"))
    label = F.lit(1) if force_positive else _label_from_category(category)
    return raw.select(
        "line_no",
        clean_field(F.col("pattern_string")).alias("text"),
        label.alias("label"),
        category.alias("category"),
        F.lit(source).alias("source"),
        clean_field(F.col("pattern_type")).alias("pattern_type"),
        clean_field(F.col("where_in_website")).alias("page_location"),
        clean_field(F.col("deceptive")).alias("deceptive_flag"),
    ).where(F.col("text") != "")


def load_positives(raw: DataFrame, source: str = "deceptive_strings") -> DataFrame:
    """Export of deceptive strings as extra positives: every kept row has label 1."""
    return load_annotated(raw, source, force_positive=True)


def load_classified(raw: DataFrame, source: str = "classified_strings") -> DataFrame:
    """Numerically classified export; the class names the category."""
    cls = F.col("classification")
    label = cls.try_cast("int")
    return raw.where(cls.isNotNull() & ~F.isnan(cls)).select(
        "line_no",
        clean_field(F.col("pattern_string")).alias("text"),
        label.alias("label"),
        F.when(label == 0, F.lit(NEGATIVE_CATEGORY))
        .when(label == 1, F.lit(POSITIVE_CLASS_CATEGORY))
        .alias("category"),
        F.lit(source).alias("source"),
    ).where(F.col("text") != "")


def read_loaded(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export and harmonise it with its loader."""
    raw = read_table(spark, data_dir, name)
    if name == "labeled_texts":
        return load_labeled(raw)
    if name == "category_titles":
        return load_categorized(raw)
    if name == "pattern_catalog":
        return load_annotated(raw)
    if name == "deceptive_strings":
        return load_positives(raw)
    if name == "classified_strings":
        return load_classified(raw)
    raise ValueError(f"no loader for {name!r}")


def binary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-corpus rows with label 0 or 1: the input of the binary models."""
    return read_loaded(spark, data_dir, "labeled_texts").where(F.col("label").isin(0, 1))
