"""Structured Streaming version of the incremental load.

The page archive is read as a file stream (whole files, any order, any
batching). Micro-batches only keep their files; once the stream has read all
that is there, every run is judged whole, in extraction order, by the batch
loader. So validation, first-copy deduplication and the order of writes are
those of a batch load, and a rejected run adds nothing, however its files were
spread over batches. Runs without their last pages wait for a later trigger, and
so do runs that go on from them. A table whose pages come only after the rest of
its run was loaded reopens the run: they are loaded as a further batch of it. A
batch replayed after a failure rewrites its own folder, and no page is loaded
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.plans import ingest as I
from tarnlake.sources import archive as A


def _complete_runs(pages: DataFrame) -> list[str]:
    """Runs whose tables all have pages 1..n present and a final page with has_more false."""
    per_table = pages.groupBy("run_id", "key_table").agg(
        F.countDistinct("page_number").alias("n"), F.max("page_number").alias("top"),
        F.max_by("has_more", "page_number").alias("last_more"))
    per_run = per_table.groupBy("run_id").agg(F.bool_and(
        (F.col("n") == F.col("top")) & F.coalesce(~F.col("last_more"), F.lit(False))).alias("complete"))
    return sorted(r.run_id for r in per_run.where("complete").select("run_id").collect())


class StreamLoader:
    """``foreachBatch`` handler that keeps the files of each batch, and loads runs when the input has ended."""

    def __init__(self, store: I.StagingStore, loaded_at, pending_root: str):
        self.store = store
        self.loaded_at = loaded_at
        self.pending_root = pending_root
        self.rejected: list[tuple[str, str]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("s3_key", "body").write.mode("overwrite").parquet(f"{self.pending_root}/epoch={batch_id}")

    def load_complete_runs(self) -> None:
        """Judge and load every complete run that has pages to load, the oldest first.

        Only files of such runs are parsed; those of loaded runs are told by their keys.
        """
        spark = self.store.spark
        if not I._exists(spark, self.pending_root):
            return
        files = spark.read.schema("s3_key string, body string, epoch bigint").parquet(self.pending_root)
        files = files.drop("epoch").dropDuplicates(["s3_key"])
        keyed = A.parse_key(files).where("key_ok AND s3_key LIKE 'raw/incremental/%'")
        loaded = self.store.manifest().select(F.col("source_s3_key").alias("s3_key"))
        waiting = keyed.join(loaded, "s3_key", "left_anti").select("run_id").distinct()
        pages = A.parse_pages(keyed.join(waiting, "run_id", "left_semi"))
        for run in _complete_runs(pages.where("is_object")):
            try:
                I.daily_incremental_load(files, self.store, run, self.loaded_at, self._batch_name(run))
            except I.LoadRejected as problem:
                self.rejected.append((run, str(problem)))

    def _batch_name(self, run: str) -> str:
        """The run's own name, or that of its next further batch once it is committed."""
        name, number = run, 1
        while self.store.committed(name):
            number += 1
            name = f"{run}-part{number}"
        return name


def archive_stream(spark: SparkSession, archive_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive as a stream of (s3_key, body), one row per file.

    Files either sit at their key below ``archive_root`` or inside
    ``s3_key=<key>`` folders;
    the key comes from the folder when present, else from the file path.
    """
    reader = spark.readStream.format("text").schema("value string, s3_key string").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(archive_root)
    prefix = A._strip_scheme(archive_root.rstrip("/")) + "/"
    path = F.regexp_replace(F.col("_metadata.file_path"), r"\Afile:", "")
    key = F.coalesce(F.col("s3_key"), F.substring_index(path, prefix, -1))
    return raw.select(key.alias("s3_key"), F.regexp_replace("value", r"\n\z", "").alias("body"))


def stream_staging_ingest(spark: SparkSession, archive_root: str, store: I.StagingStore, checkpoint: str,
                          loaded_at, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the archive stream to completion (available-now) and report rows added per loaded page."""
    files = archive_stream(spark, archive_root, max_files_per_trigger)
    loader = StreamLoader(store, loaded_at, f"{checkpoint}/held_back")
    query = (files.writeStream.foreachBatch(loader).option("checkpointLocation", f"{checkpoint}/stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    loader.load_complete_runs()
    loaded = store.added_manifest()
    added = None
    for t in T.SOURCE_TABLES:
        part = store.staging(t).join(loaded.select("source_s3_key"), "source_s3_key", "left_semi") \
            .groupBy("source_s3_key").agg(F.count(F.lit(1)).alias("rows_added"))
        added = part if added is None else added.unionByName(part)
    out = loaded.select("source_s3_key", "table_name").join(added, "source_s3_key", "left")
    return out.select("source_s3_key", "table_name",
                      F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"))
