"""The streaming page scan equals the batch scan, also across a stop and restart."""

from __future__ import annotations

from nudgescope.plans.pages import snippet_table
from nudgescope.plans.scan import scan_flags, score_pages
from nudgescope.plans.scoring import binary_model, category_model
from nudgescope.sources.exports import read_table
from nudgescope.streaming import scan_stream as S
from nudgescope.streaming.scan_stream import read_stream_flags, start_scan_stream


def test_stream_resumes_and_equals_batch(spark, small_dir, tmp_path):
    scorer = binary_model(spark, small_dir)
    typer = category_model(spark, small_dir)
    pages = read_table(spark, small_dir, "crawled_pages")
    arrivals = pages.randomSplit([1.0, 1.0, 1.0], seed=7)
    src, out, ckpt = str(tmp_path / "pages"), str(tmp_path / "flags"), str(tmp_path / "ckpt")

    for part in arrivals[:2]:
        part.coalesce(1).write.mode("append").parquet(src)
    first = start_scan_stream(spark, src, out, ckpt, scorer, typer, max_files_per_trigger=1)
    first.awaitTermination()
    batches_before = first.lastProgress["batchId"]

    # more fetches arrive after the stop; the restart picks up only those
    arrivals[2].coalesce(1).write.mode("append").parquet(src)
    second = start_scan_stream(spark, src, out, ckpt, scorer, typer, max_files_per_trigger=1)
    second.awaitTermination()
    # one file per trigger: the restart runs only the new file's batch
    assert batches_before == 1
    assert second.lastProgress["batchId"] == 2

    streamed = sorted(read_stream_flags(spark, out).collect())
    batch = sorted(scan_flags(score_pages(snippet_table(pages.select("page_id", "url", "html")), scorer), typer).collect())
    assert streamed == batch
    assert streamed
    keys = [(r["page_id"], r["rank"]) for r in streamed]
    assert len(keys) == len(set(keys))


def test_a_new_file_is_all_that_a_restart_reads(spark, small_dir, tmp_path, monkeypatch):
    data = str(tmp_path / "tables")
    for name in ("labeled_texts", "category_titles", "pattern_catalog", "deceptive_strings"):
        read_table(spark, small_dir, name).coalesce(1).write.parquet(f"{data}/{name}.parquet")
    old, new = read_table(spark, small_dir, "crawled_pages").randomSplit([3.0, 1.0], seed=3)
    old.coalesce(1).write.parquet(f"{data}/crawled_pages.parquet")
    before = {r["page_id"] for r in S.scan_stream(spark, data).collect()}

    read = []
    snippets = S.snippet_table

    def counted(batch):
        read.extend(r["page_id"] for r in batch.select("page_id").collect())
        return snippets(batch)

    monkeypatch.setattr(S, "snippet_table", counted)
    monkeypatch.setattr("nudgescope.plans.scoring.fit_text_models", None)  # nothing is to be fitted again
    new.coalesce(1).write.mode("append").parquet(f"{data}/crawled_pages.parquet")
    after = {r["page_id"] for r in S.scan_stream(spark, data).collect()}
    assert sorted(read) == sorted(r["page_id"] for r in new.select("page_id").collect())
    assert before < after
