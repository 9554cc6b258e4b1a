"""Jobs over the submission log: cleaning and phrase-rule tags.

Each tag job returns ``(text_id, text, flag)`` for every distinct submission,
with the rule read on the cleaned text.  Pressure wording is computed once per
row and shared by every guarded rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.functions import rules as R
from nudgescope.sources.pages import read_submissions


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission with white space cleaned: null to '', runs to one space, trimmed."""
    return read_submissions(spark, data_dir)


def drop_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions whose cleaned text is non-empty."""
    return read_submissions(spark, data_dir).where(F.col("text") != "")


def with_pressure(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("_pressure", R.pressure(F.col(text)))


def tag_table(df: DataFrame, rule: str, text: str = "text") -> DataFrame:
    """``df`` plus ``flag`` for the named rule."""
    tagged = with_pressure(df, text)
    fn = R.RULES[rule]
    flag = tagged["_pressure"] if rule == "pressure" else fn(F.col(text), F.col("_pressure"))
    return tagged.withColumn("flag", flag).drop("_pressure")


def _tag_query(rule: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return tag_table(read_submissions(spark, data_dir), rule).select("text_id", "text", "flag")
    query.__name__ = f"tag_{rule}"
    query.__doc__ = f"Submissions tagged by the {rule.replace('_', ' ')} rule."
    return query


tag_pressure = _tag_query("pressure")
tag_plain_price = _tag_query("plain_price")
tag_product_spec = _tag_query("product_spec")
tag_low_context = _tag_query("low_context")
tag_comparison = _tag_query("comparison")
tag_review_meta = _tag_query("review_meta")
tag_course_meta = _tag_query("course_meta")
tag_order_status = _tag_query("order_status")
tag_availability = _tag_query("availability")
tag_educational = _tag_query("educational")
tag_benign = _tag_query("benign")


def tag_rule_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manipulation type whose phrase rules match each submission."""
    subs = read_submissions(spark, data_dir)
    return subs.select("text_id", "text", R.rule_type(F.col("text")).alias("rule_type"))


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price, product, low-context and type rules side by side for every submission."""
    subs = with_pressure(read_submissions(spark, data_dir))
    p = F.col("_pressure")
    t = F.col("text")
    return subs.select(
        "text_id", "text",
        R.plain_price(t, p).alias("plain_price"),
        R.product_spec(t, p).alias("product_spec"),
        R.low_context(t, p).alias("low_context"),
        R.rule_type(t).alias("rule_type"),
    )
