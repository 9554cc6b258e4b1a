"""Suppression with fixed predictions, so every branch runs without a model.

The example sentences are made up for the tests.
"""

from __future__ import annotations

from nudgescope.plans.scoring import suppressed


def _rows(spark):
    data = [
        (1, "Now $19.99", 1, 0.91),
        (2, "Refurbished phone with 128GB storage", 1, 0.80),
        (3, "Buy it now", 1, 0.70),
        (4, "Verified Purchase on our store", 1, 0.66),
        (5, "Hurry, only 2 left in stock", 1, 0.95),
        (6, "Now $19.99", 0, 0.88),
        (7, "", None, None),
    ]
    return spark.createDataFrame(data, "text_id long, text string, label int, confidence double")


def test_positives_relabelled_with_first_reason(spark):
    got = {r["text_id"]: r for r in suppressed(_rows(spark)).collect()}
    assert [got[i]["reason"] for i in range(1, 6)] == ["price", "product", "low_context", "benign", None]
    assert [got[i]["label"] for i in range(1, 6)] == [0, 0, 0, 0, 1]
    assert [got[i]["model_label"] for i in range(1, 6)] == [1, 1, 1, 1, 1]
    assert got[1]["confidence"] == 0.91  # confidence is kept as it was
    # negatives and unscored rows are never changed
    assert (got[6]["label"], got[6]["suppressed"], got[6]["reason"]) == (0, False, None)
    assert got[7]["label"] is None and got[7]["suppressed"] is False


def test_switches_leave_rules_out(spark):
    got = {r["text_id"]: r for r in
           suppressed(_rows(spark), price=False, low_context=False).collect()}
    assert got[1]["label"] == 1 and got[1]["reason"] is None
    assert got[3]["label"] == 1
    assert got[2]["reason"] == "product" and got[4]["reason"] == "benign"
