"""Loading archived page runs into staging, idempotently.

Staging is append-only. A ``StagingStore`` is a base folder of staging and
manifest tables (possibly read-only) plus batches appended below its own
root, one folder per loaded run and table. A load writes the staging
batches first and the manifest batch last, each under a name fixed by the
run, with overwrite: a load stopped at any point and started again rewrites
the same folders with the same rows, and a replay of a fully loaded run
skips every page and writes nothing. Cursor watermarks are derived from the
manifest, never from raw row ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.sources import archive as A


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def written_report(found: DataFrame, folder: str, by: list[str]) -> str | None:
    """Write all of ``found`` to ``folder``; a line with its counts and the place, or None if it is empty."""
    found.write.mode("overwrite").parquet(folder)
    counts = found.sparkSession.read.schema(found.schema).parquet(folder).groupBy(*by).count().orderBy(*by).collect()
    return "; ".join(":".join(map(str, r)) for r in counts) + f" (all rows in {folder})" if counts else None


@dataclass
class StagingStore:
    """Staging tables and page manifest: an optional base folder plus appended batches.

    Rows of a batch count from when its manifest is written. A store without
    any manifest of its own (filled by other means than page loads) counts whole.
    """

    spark: SparkSession
    base: str | None
    root: str

    def _batches(self, name: str, ddl: str, exclude: str | None) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not _exists(self.spark, path):
            return None
        df = self.spark.read.schema(f"{ddl}, batch string").parquet(path)
        if exclude is not None:
            df = df.where(F.col("batch") != exclude)
        finished = self.committed_batches()
        return (df if finished is None else df.where(F.col("batch").isin(finished))).drop("batch")

    def committed_batches(self) -> list[str] | None:
        """Names of the batches whose manifest was written to its end; None for a store without manifests."""
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(f"{self.root}/etl_loaded_object/batch=*/_SUCCESS")
        files = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []
        if not len(files) and not _exists(self.spark, f"{self.root}/etl_loaded_object"):
            return None
        return [f.getPath().getParent().getName().removeprefix("batch=") for f in files]

    def staging(self, table: str, exclude_batch: str | None = None) -> DataFrame:
        parts = []
        if self.base and _exists(self.spark, f"{self.base}/stg_{table}.parquet"):
            parts.append(T.read_staging(self.spark, self.base, table))
        added = self._batches(f"stg_{table}", T.staging_ddl(table), exclude_batch)
        if added is not None:
            parts.append(added.select(*T.staging_columns(table)))
        if not parts:
            return self.spark.createDataFrame([], T.staging_ddl(table))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def all_staging(self) -> dict[str, DataFrame]:
        return {t: self.staging(t) for t in T.SOURCE_TABLES}

    def base_staging(self) -> dict[str, DataFrame]:
        """The base folder's staging tables alone, without appended batches."""
        return {t: T.read_staging(self.spark, self.base, t) for t in T.SOURCE_TABLES}

    def manifest(self, exclude_batch: str | None = None) -> DataFrame:
        parts = []
        if self.base and _exists(self.spark, f"{self.base}/etl_loaded_object.parquet"):
            parts.append(T.read_manifest(self.spark, self.base))
        added = self._batches("etl_loaded_object", T.manifest_ddl(), exclude_batch)
        if added is not None:
            parts.append(added.select(*T.MANIFEST_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], T.manifest_ddl())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def added_manifest(self) -> DataFrame:
        """Manifest rows written into this store's own batches (not the base)."""
        added = self._batches("etl_loaded_object", T.manifest_ddl(), None)
        if added is None:
            return self.spark.createDataFrame([], T.manifest_ddl())
        return added.select(*T.MANIFEST_COLUMNS)

    def write_staging(self, table: str, batch: str, rows: DataFrame) -> None:
        out = rows.select(*T.staging_columns(table))
        out.write.mode("overwrite").parquet(f"{self.root}/stg_{table}/batch={batch}")

    def committed(self, batch: str) -> bool:
        """Whether the batch's manifest was written to its end; the folder alone exists from the start of the write."""
        return _exists(self.spark, f"{self.root}/etl_loaded_object/batch={batch}/_SUCCESS")

    def write_manifest(self, batch: str, rows: DataFrame) -> None:
        rows.select(*T.MANIFEST_COLUMNS).write.mode("overwrite").parquet(
            f"{self.root}/etl_loaded_object/batch={batch}")


# ---------------------------------------------------------------- watermarks and summaries

def cursor_watermarks(manifest: DataFrame, tables=T.SOURCE_TABLES) -> DataFrame:
    """One committed cursor per source table: highest loaded cursor end, and what set it."""
    spark = manifest.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    best = manifest.groupBy("table_name").agg(F.max(F.struct(
        F.col("source_cursor_end").alias("c"), F.col("loaded_at").alias("l"), F.col("source_s3_key").alias("k"),
        F.col("source_run_id").alias("r"))).alias("__b"))
    return names.join(best, "table_name", "left").select(
        "table_name", F.coalesce(F.col("__b.c"), F.lit(0)).cast("bigint").alias("last_cursor"),
        F.col("__b.r").alias("last_successful_run_id"), F.col("__b.k").alias("last_successful_s3_key"))


def committed_before(manifest: DataFrame, run_id: str) -> DataFrame:
    """Watermarks from manifest rows of runs extracted before ``run_id``."""
    earlier = manifest.where(F.col("source_run_id") < run_id)
    return cursor_watermarks(earlier)


def load_summary(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per table and in total: discovered, loaded and not-yet-loaded pages and rows, first and final cursor."""
    loaded = manifest.select(F.col("source_s3_key").alias("s3_key"), F.lit(True).alias("__loaded")).distinct()
    j = pages.join(loaded, "s3_key", "left").withColumn("__loaded", F.coalesce(F.col("__loaded"), F.lit(False)))
    rows = F.coalesce(F.col("count"), F.lit(0))
    agg = j.rollup(F.col("key_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("discovered_pages"), F.sum(rows).alias("discovered_rows"),
        F.count_if("__loaded").alias("loaded_pages"), F.sum(F.when(F.col("__loaded"), rows).otherwise(0)).alias("loaded_rows"),
        F.count_if(~F.col("__loaded")).alias("skipped_pages"),
        F.sum(F.when(~F.col("__loaded"), rows).otherwise(0)).alias("skipped_rows"),
        F.min("since").alias("first_cursor"), F.max("next_since").alias("final_cursor"))
    return agg.select("table_name", *[F.col(c).cast("bigint").alias(c) for c in (
        "discovered_pages", "discovered_rows", "loaded_pages", "loaded_rows", "skipped_pages", "skipped_rows",
        "first_cursor", "final_cursor")])


def well_formed_pages(files: DataFrame) -> DataFrame:
    """Pages of every run whose key has the page shape and body is a JSON object."""
    return A.parse_pages(A.parse_key(files).where("key_ok")).where("is_object")


def replay_audit(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pages of already loaded runs that are missing from the manifest (a replay would load them)."""
    runs = manifest.select(F.col("source_run_id").alias("run_id")).distinct()
    keyed = A.parse_key(files).where(F.col("key_ok") & F.col("key_table").isin(list(T.SOURCE_TABLES)))
    pages = A.parse_pages(keyed).where("is_object").join(runs, "run_id", "left_semi")
    loaded = manifest.select(F.col("source_s3_key").alias("s3_key"))
    return pages.join(loaded, "s3_key", "left_anti").select("s3_key", F.col("key_table").alias("table_name"), "run_id")


def incremental_slice(files: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Delivered rows an extraction after each table's committed cursor would return."""
    pages = well_formed_pages(files).where(F.col("key_table").isin(list(T.SOURCE_TABLES)))
    rows = pages.select("key_table", "since", F.posexplode(
        F.try_variant_get(F.col("doc"), "$.response.data", "array<variant>")).alias("pos", "row"))
    rows = rows.select(F.col("key_table").alias("table_name"), "since",
                       F.try_variant_get(F.col("row"), "$._raw_row_id", "string").alias("raw_row_id"))
    wm = F.broadcast(watermarks.select("table_name", "last_cursor"))
    after = rows.join(wm, "table_name", "left").where(F.col("since") >= F.coalesce(F.col("last_cursor"), F.lit(0)))
    return after.where(F.col("raw_row_id").isNotNull()).groupBy("table_name", "raw_row_id").agg(
        F.min("since").alias("page_since"))


# ---------------------------------------------------------------- validation and append

class LoadRejected(RuntimeError):
    """A run failed validation; nothing was written."""


def run_violations(pages: DataFrame, load_type: str, committed: DataFrame) -> DataFrame:
    """Every violation of one run's pages as (s3_key, table_name, rule), unreadable files included."""
    bad_files = pages.where(~F.col("key_ok") | ~F.col("is_object")).select(
        "s3_key", F.col("key_table").alias("table_name"), F.lit("not_a_page").alias("rule"))
    good = pages.where(F.col("key_ok") & F.col("is_object"))
    env = A.page_envelope_check(good)
    inv = A.run_inventory_check(good, load_type).select(
        F.lit(None).cast("string").alias("s3_key"), "table_name", "rule")
    chain = A.cursor_chain_check(good, committed, incremental=(load_type == "incremental"))
    drift = A.schema_drift_check(good).join(good.select("s3_key", F.col("key_table").alias("table_name")), "s3_key") \
        .select("s3_key", "table_name", "rule")
    return bad_files.unionByName(env).unionByName(inv).unionByName(chain).unionByName(drift)


def first_copies(flat: DataFrame) -> DataFrame:
    """Keep one delivery per raw id: the lowest cursor start, then position in its page.

    An aggregate rather than a window, so a raw id repeated many times is
    reduced on the map side.
    """
    payload = [c for c in flat.columns if c != "_raw_row_id"]
    best = F.min(F.struct(F.col("source_cursor_start").alias("__c"), F.col("source_page_number").alias("__p"),
                          F.col("__position").alias("__o"), F.struct(*payload).alias("__r"))).alias("__b")
    won = flat.groupBy("_raw_row_id").agg(best)
    return won.select("_raw_row_id", *[F.col(f"__b.__r.{c}").alias(c) for c in payload])


def staging_append(pages: DataFrame, table: str, staged: DataFrame, manifest: DataFrame, loaded_at) -> DataFrame:
    """New deliveries of ``table`` from pages not yet in the manifest, first copy per raw id, not yet staged."""
    new_pages = pages.join(manifest.select(F.col("source_s3_key").alias("s3_key")), "s3_key", "left_anti")
    flat = first_copies(A.staging_flatten(new_pages, table))
    fresh = flat.join(staged.select("_raw_row_id"), "_raw_row_id", "left_anti")
    return fresh.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).drop("__position")


def manifest_rows(pages: DataFrame, loaded_at) -> DataFrame:
    return pages.select(
        F.col("s3_key").alias("source_s3_key"), F.col("key_table").alias("table_name"),
        F.col("key_load_type").alias("source_load_type"), F.col("run_id").alias("source_run_id"),
        F.col("page_number").alias("source_page_number"), F.col("since").alias("source_cursor_start"),
        F.col("next_since").alias("source_cursor_end"), F.col("data_rows").alias("source_row_count"),
        F.col("has_more").alias("source_has_more"),
        F.col("meta_extracted_at").try_cast("timestamp").alias("extracted_at"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def load_run(files: DataFrame, store: StagingStore, load_type: str, run_id: str, loaded_at,
             batch: str | None = None) -> DataFrame:
    """Validate one run and append its new pages to staging; returns a per-table summary.

    Any violation rejects the whole run before anything is written. Tables
    are written before the manifest, both under the batch name (the run id
    unless given), so repeating the same load rewrites the same folders.
    """
    spark = store.spark
    batch = batch or run_id
    pages = A.run_pages(files, load_type, run_id)
    committed_batch = store.committed(batch)
    # A batch whose manifest rows exist was committed: replaying it skips every page.
    # Otherwise a previous attempt may have stopped part way; its staging folders
    # are rewritten, so they must not count as already staged.
    manifest_before = store.manifest() if committed_batch else store.manifest(exclude_batch=batch)
    committed = committed_before(manifest_before, run_id)
    problems = written_report(run_violations(pages, load_type, committed), f"{store.root}/rejected/{batch}",
                              ["table_name", "rule"])
    if problems:
        raise LoadRejected(f"run {run_id} rejected: {problems}")
    good = pages.where("key_ok AND is_object")
    new_pages = good.join(manifest_before.select(F.col("source_s3_key").alias("s3_key")), "s3_key", "left_anti")
    added = {t: 0 for t in T.SOURCE_TABLES}
    if not committed_batch:
        for table in T.SOURCE_TABLES:
            rows = staging_append(good.where(F.col("key_table") == table), table,
                                  store.staging(table, exclude_batch=batch), manifest_before, loaded_at)
            store.write_staging(table, batch, rows)
            added[table] = spark.read.parquet(f"{store.root}/stg_{table}/batch={batch}").count()
        store.write_manifest(batch, manifest_rows(new_pages, loaded_at))
    after = cursor_watermarks(store.manifest())
    per_table = good.groupBy(F.col("key_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("discovered_pages"))
    skipped = good.join(manifest_before.select(F.col("source_s3_key").alias("s3_key")), "s3_key", "left_semi") \
        .groupBy(F.col("key_table").alias("table_name")).agg(F.count(F.lit(1)).alias("skipped_pages"))
    rows_added = spark.createDataFrame([(t, n) for t, n in added.items()], "table_name string, loaded_rows bigint")
    names = spark.createDataFrame([(t,) for t in T.SOURCE_TABLES], "table_name string")
    out = (names.join(per_table, "table_name", "left").join(skipped, "table_name", "left")
           .join(rows_added, "table_name", "left").join(after.select("table_name", "last_cursor"), "table_name", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "table_name",
        F.coalesce(F.col("discovered_pages"), zero).cast("bigint").alias("discovered_pages"),
        F.coalesce(F.col("skipped_pages"), zero).cast("bigint").alias("skipped_pages"),
        (F.coalesce(F.col("discovered_pages"), zero) - F.coalesce(F.col("skipped_pages"), zero))
        .cast("bigint").alias("loaded_pages"),
        F.coalesce(F.col("loaded_rows"), zero).cast("bigint").alias("loaded_rows"),
        F.coalesce(F.col("last_cursor"), zero).cast("bigint").alias("final_cursor"),
    )


def append_table(store: StagingStore, pages: DataFrame, table: str, run_id: str, loaded_at) -> DataFrame:
    """Append a run's new deliveries of one table once; a repeated call finds them committed and writes nothing."""
    batch = f"{run_id}-{table}"
    if not store.committed(batch):
        manifest = store.manifest(exclude_batch=batch)
        rows = staging_append(pages, table, store.staging(table, exclude_batch=batch), manifest, loaded_at)
        store.write_staging(table, batch, rows)
        new_pages = pages.join(manifest.select(F.col("source_s3_key").alias("s3_key")), "s3_key", "left_anti")
        store.write_manifest(batch, manifest_rows(new_pages, loaded_at))
    return store.spark.read.parquet(f"{store.root}/stg_{table}/batch={batch}")


def daily_incremental_load(files: DataFrame, store: StagingStore, run_id: str, loaded_at,
                           batch: str | None = None) -> DataFrame:
    return load_run(files, store, "incremental", run_id, loaded_at, batch)


def historical_backfill_load(files: DataFrame, store: StagingStore, run_id: str, loaded_at) -> DataFrame:
    """Load a complete historical run into a store; every table must be present and start at 0."""
    summary = load_run(files, store, "historical", run_id, loaded_at)
    staged = None
    for t in T.SOURCE_TABLES:
        part = store.staging(t).where(F.col("source_run_id") == run_id).groupBy().agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        staged = part if staged is None else staged.unionByName(part)
    return summary.join(staged, "table_name").select(
        "table_name", F.col("discovered_pages").alias("pages"), F.col("rows").cast("bigint"),
        F.lit(0).cast("bigint").alias("first_cursor"), "final_cursor")


def audit_staging(store_staging: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Staging invariants per table; one row per (table, failed rule)."""
    spark = manifest.sparkSession
    out = None
    for table in T.SOURCE_TABLES:
        stg = store_staging[table]
        man = manifest.where(F.col("table_name") == table)
        stats = stg.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_raw_row_id").alias("ids"),
                        F.max("source_cursor_end").alias("staged_end"))
        dup = stg.groupBy("_raw_row_id").count().where("count > 1").agg(F.count(F.lit(1)).alias("dups"))
        orphans = stg.join(man.select(F.col("source_s3_key")), "source_s3_key", "left_anti").agg(
            F.count(F.lit(1)).alias("orphans"))
        per_page = stg.groupBy("source_s3_key").agg(F.count(F.lit(1)).alias("staged"))
        under = per_page.join(man.select("source_s3_key", "source_row_count"), "source_s3_key") \
            .where(F.col("source_row_count") < F.col("staged")).agg(F.count(F.lit(1)).alias("under"))
        man_end = man.agg(F.max("source_cursor_end").alias("manifest_end"))
        row = stats.crossJoin(dup).crossJoin(orphans).crossJoin(under).crossJoin(man_end)
        rules = F.array(
            F.when(F.col("rows") == 0, F.struct(F.lit("empty").alias("rule"), F.lit("0").alias("detail"))),
            F.when(F.col("dups") > 0, F.struct(F.lit("duplicate_raw_id").alias("rule"),
                                               F.col("dups").cast("string").alias("detail"))),
            F.when(F.col("orphans") > 0, F.struct(F.lit("orphan_row").alias("rule"),
                                                  F.col("orphans").cast("string").alias("detail"))),
            F.when(F.col("under") > 0, F.struct(F.lit("undercounted_page").alias("rule"),
                                                F.col("under").cast("string").alias("detail"))),
            F.when(~F.col("manifest_end").eqNullSafe(F.col("staged_end")), F.struct(
                F.lit("watermark_mismatch").alias("rule"),
                F.concat_ws("/", F.coalesce(F.col("manifest_end").cast("string"), F.lit("null")),
                            F.coalesce(F.col("staged_end").cast("string"), F.lit("null"))).alias("detail"))),
        )
        part = row.select(F.explode(F.array_compact(rules)).alias("r")).select(
            F.lit(table).alias("table_name"), "r.rule", "r.detail")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "table_name string, rule string, detail string")
