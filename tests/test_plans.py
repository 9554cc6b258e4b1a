"""Plan shape of the flagship scan: JVM-only expressions, one exchange, per-page windows."""

from __future__ import annotations

from nudgescope.plans.pages import snippet_pages
from nudgescope.plans.scan import ranked_flags, score_pages
from nudgescope.plans.scoring import binary_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_table_has_one_exchange_and_no_python(spark, small_dir):
    plan = _plan(snippet_pages(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flags_rank_within_pages_without_python(spark, small_dir):
    flags = ranked_flags(score_pages(snippet_pages(spark, small_dir), binary_model(spark, small_dir)), threshold=0.65)
    plan = _plan(flags)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    window_lines = [line for line in plan.splitlines() if "Window " in line or "Window[" in line]
    assert window_lines and all("page_id" in line for line in window_lines)
