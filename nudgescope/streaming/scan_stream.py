"""The page scan as a Structured Streaming job.

Fetches arrive as files of the page store.  Each micro-batch runs the same
per-page plan as the batch scan (``plans.scan.scan_flags``) with models that
are fixed for the run, and writes its flags to ``batches/batch_id=<id>`` in
overwrite mode: a replayed batch after a restart rewrites the same folder, so
nothing is lost or doubled.  A page is one row and needs no state or
watermark, so late fetches are simply scanned when they arrive.

A fetch delivered twice in one batch is folded by the page table; copies in
different batches give identical rows, which the reader folds on
``(page_id, rank)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nudgescope.plans.pages import snippet_table
from nudgescope.plans.scan import SCAN_LIMIT, SCAN_THRESHOLD, scan_flags, score_pages
from nudgescope.plans.scoring import BINARY_MODEL_TABLES, CATEGORY_MODEL_TABLES, scan_models
from nudgescope.session import is_folder, job_dir
from nudgescope.sources.exports import SCHEMAS

FLAG_COLUMNS = ["page_id", "url", "rank", "snippet", "confidence", "type_label"]


def start_scan_stream(spark: SparkSession, pages_dir: str, out_dir: str, checkpoint_dir: str,
                      scorer, typer, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None,
                      threshold: float = SCAN_THRESHOLD, limit: int = SCAN_LIMIT,
                      available_now: bool = True):
    """Start the stream over parquet files in ``pages_dir``; returns the ``StreamingQuery``."""
    reader = (spark.readStream.schema(SCHEMAS["crawled_pages"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(pages_dir).select("page_id", "url", "html")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flags = scan_flags(score_pages(snippet_table(batch), scorer), typer, threshold, limit)
        flags.write.mode("overwrite").parquet(f"{out_dir}/batches/batch_id={batch_id}")

    writer = (pages.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flags written so far, with copies from different batches folded."""
    schema = "page_id bigint, url string, rank int, snippet string, confidence double, " \
             "type_label string, batch_id bigint"
    rows = spark.read.schema(schema).parquet(f"{out_dir}/batches")
    return rows.dropDuplicates(["page_id", "rank"]).select(*FLAG_COLUMNS)


def scan_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                checkpoint_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan the page store as a stream until everything available is done; return the flags.

    Models come from the store (trained and stored when absent).  Progress
    lives in the checkpoint, so a rerun resumes where the last one stopped and
    reads only what has arrived since.  A stream belongs to its page store and
    to the tables behind its models: if those change, all pages are scanned
    again, so that one output never mixes the flags of different models.
    """
    # The page store is one file or, as large tables are, a folder of files.
    table = f"{data_dir.rstrip('/')}/crawled_pages.parquet"
    grows = is_folder(spark, table)
    files = (table, "*.parquet") if grows else (data_dir, "crawled_pages.parquet")
    # A folder takes in new files; a single file that is replaced is another store.
    tables = (*BINARY_MODEL_TABLES, *CATEGORY_MODEL_TABLES, *([] if grows else ["crawled_pages"]))
    base = job_dir(spark, data_dir, "stream", tables=tables)
    out_dir = out_dir or f"{base}/flags"
    checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    scorer, typer = scan_models(spark, data_dir)
    query = start_scan_stream(spark, files[0], out_dir, checkpoint_dir, scorer, typer, file_glob=files[1],
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_stream_flags(spark, out_dir)
