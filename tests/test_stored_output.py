"""Stored models and results outlast the run, and the session, that wrote them."""

import os

import pytest
from pyspark.sql import functions as F

from nudgescope import session
from nudgescope.models import store


def test_work_folder_is_the_configured_one(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert session.work_dir(spark) == configured.rstrip("/")


def test_changed_tables_get_another_folder(spark, tmp_path):
    data = str(tmp_path / "data")
    spark.range(5).write.parquet(f"{data}/a.parquet")
    first = session.job_dir(spark, data, "models")
    assert session.job_dir(spark, data, "models") == first
    spark.range(50).write.parquet(f"{data}/b.parquet")
    assert session.job_dir(spark, data, "models") != first


def test_runs_do_not_share_folders(spark, tmp_path):
    assert session.run_dir(spark, str(tmp_path), "x") != session.run_dir(spark, str(tmp_path), "x")


def test_half_saved_model_is_trained_again(spark, tmp_path, monkeypatch):
    path, trained = str(tmp_path / "model"), []
    monkeypatch.setattr(store, "load_model", lambda p: p)

    def save_in_part(model, p):
        os.makedirs(f"{p}/metadata", exist_ok=True)
        if len(trained) == 1:
            raise OSError("the disk is full")

    monkeypatch.setattr(store, "save_model", save_in_part)
    with pytest.raises(OSError):
        store.get_or_train(spark, path, lambda: trained.append(1))
    store.get_or_train(spark, path, lambda: trained.append(2))
    store.get_or_train(spark, path, lambda: trained.append(3))
    assert trained == [1, 2]


def test_pages_in_a_folder_are_streamed(spark, small_dir, tmp_path):
    from nudgescope.plans.scan import scan
    from nudgescope.streaming.scan_stream import scan_stream
    data = str(tmp_path / "tables")
    for name in os.listdir(small_dir):
        table = spark.read.parquet(f"{small_dir}/{name}")
        (table.repartition(3) if name == "crawled_pages.parquet" else table.coalesce(1)).write.parquet(f"{data}/{name}")
    streamed = scan_stream(spark, data)
    flags = spark.read.parquet(f"{scan(spark, data)}/flags")
    key = lambda df: {(r.page_id, r["rank"], r.snippet) for r in df.select("page_id", F.col("rank"), "snippet").collect()}
    assert key(streamed) == key(flags) and key(flags)
    # A second scan leaves the first one's result readable.
    scan(spark, data)
    assert key(flags)
