"""Publishing runs: the analytics transform, the reporting refresh, the daily run, the BI export.

A transform writes all eight tables (seven typed tables and the quality
ledger) into a new run folder, audits the written files, and only then
publishes by writing a small pointer naming that folder; readers follow the
pointer, so the eight tables become visible together or not at all. A rerun
upserts into the previously published tables and changes only rows whose
values changed, so their fingerprints stay equal on unchanged staging.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.operators import audit as V
from tarnlake.operators.dedup import changed_row_upsert
from tarnlake.plans import ingest as I
from tarnlake.plans import quality as Q
from tarnlake.plans.models import SHARED_MODELS
from tarnlake.plans.typed import DEFAULT_RUN_TS, TYPED_KEYS, TypedModels

LEDGER_TABLE = "data_quality_issue"
PUBLISHED_TABLES = [*T.SOURCE_TABLES, LEDGER_TABLE]
BI_RELATIONS = [
    "dim_plan", "dim_campaign", "reporting_cutoff", "new_paid_customers_monthly", "monthly_paid_movement",
    "paid_cohort_retention", "payment_recovery", "customer_value", "paid_clv_monthly_component",
    "expected_12m_paid_clv", "campaign_daily_performance", "campaign_experiment_arm",
    "campaign_incremental_performance", "data_quality_summary",
]


class PublishBlocked(RuntimeError):
    """An audit failed; nothing was published."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Warehouse:
    """Published analytics tables below ``root``: run folders plus publish markers.

    Publishing adds an empty marker file ``_published/<sequence>-<run>``;
    the current run is the one with the greatest marker. Markers are only
    ever added, so a reader sees either the old run or the new one whole. A
    run folder holds the tables that the run changed; the others are still
    those of the newest earlier run that wrote them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> list[str]:
        """Published runs, the newest first."""
        p, fs = _fs(self.spark, f"{self.root}/_published")
        if not fs.exists(p):
            return []
        return [name.split("-", 1)[1] for name in sorted((st.getPath().getName() for st in fs.listStatus(p)), reverse=True)]

    def current_run(self) -> str | None:
        return next(iter(self.runs()), None)

    def table(self, name: str) -> DataFrame | None:
        """The current version of a table or report, or None where none is published."""
        for run in self.runs():
            if I._exists(self.spark, f"{self.root}/{run}/{name}/_SUCCESS"):
                return self.spark.read.parquet(f"{self.root}/{run}/{name}")
        return None

    def write(self, run: str, name: str, rows: DataFrame) -> DataFrame:
        """Write a table into a run folder that is not published yet; a repeated run writes it anew."""
        path = f"{self.root}/{run}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, run: str) -> None:
        p, fs = _fs(self.spark, f"{self.root}/_published/{time.time_ns():020d}-{run}")
        fs.create(p, False).close()


def side_by_side(steps) -> list:
    """Results of steps that don't depend on each other, several of which run at a time."""
    with ThreadPoolExecutor(4) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


#: Typed tables in the order of their references; those of one wave don't refer to each other.
WAVES = (("dim_plan", "dim_campaign"), ("dim_customer", "fact_campaign_daily"),
         ("fact_subscription_period", "fact_campaign_assignment"), ("fact_payment",))


def write_ledger(warehouse: Warehouse, run: str, staging: dict[str, DataFrame], typed, run_ts, campaigns: DataFrame | None = None) -> DataFrame:
    """The ledger with the issues of ``staging``, written to the run's folder; each rule's finds are written first."""
    found = side_by_side([lambda rule=rule, at=at: warehouse.write(run, f"issues/rule={at}", rule(staging, typed, campaigns))
                          for at, rule in enumerate(Q.RULES)])
    issues = found[0]
    for part in found[1:]:
        issues = issues.unionByName(part)
    return warehouse.write(run, LEDGER_TABLE, Q.dq_ledger(issues, warehouse.table(LEDGER_TABLE), run_ts))


def build_models(staging: dict[str, DataFrame], warehouse: Warehouse, run: str, run_ts=DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """Typed tables and ledger of this run, upserted into the published ones and written to the run's folder.

    Each table is written before the next one looks up its references in it,
    so no plan reads more than one staging table.
    """
    typed = TypedModels(staging, run_ts)

    def build(t: str) -> DataFrame:
        fresh, prior = typed[t], warehouse.table(t)
        if prior is not None:
            frozen = f"campaign_id = {T.UNKNOWN_CAMPAIGN_ID}" if t == "dim_campaign" else None
            fresh = changed_row_upsert(prior.select(*fresh.columns), fresh, TYPED_KEYS[t], run_ts, frozen=frozen).drop("changed")
        return warehouse.write(run, t, fresh)

    for wave in WAVES:
        for t, table in zip(wave, side_by_side([lambda t=t: build(t) for t in wave]), strict=True):
            typed.set(t, table)
    return {t: typed[t] for t in T.SOURCE_TABLES} | {LEDGER_TABLE: write_ledger(warehouse, run, staging, typed, run_ts)}


def analytics_transform(staging: dict[str, DataFrame], warehouse: Warehouse, run_ts=DEFAULT_RUN_TS,
                        built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write, audit and publish the typed tables and ledger; returns (table_name, row_count).

    ``built`` may hand in the eight tables already derived from this same
    staging and run time (for example a report snapshot's typed layer); they
    are used only when nothing is published yet, since a rerun must upsert.
    """
    spark = warehouse.spark
    run = f"run-{uuid.uuid4().hex[:12]}"
    if built is not None and warehouse.current_run() is None:
        written = {name: warehouse.write(run, name, df) for name, df in built.items()}
    else:
        written = build_models(staging, warehouse, run, run_ts)
    audits = {"constraints": V.audit_constraints(written),
              "lineage": V.audit_lineage(written, written[LEDGER_TABLE], staging)}
    failed = [f"{name}: {found}" for name, rows in audits.items()
              if (found := I.written_report(rows, f"{warehouse.root}/{run}/failed_{name}", rows.columns[:2]))]
    if failed:
        raise PublishBlocked("audits failed: " + "; ".join(failed))
    warehouse.publish(run)
    rows = [(name, written[name].count()) for name in PUBLISHED_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def snapshot_of(spark: SparkSession, tables: dict[str, DataFrame], staging: dict[str, DataFrame], run_ts=DEFAULT_RUN_TS):
    """A report snapshot over written typed tables and their ledger; the cutoff is looked up once."""
    from tarnlake.plans.jobs import Snapshot

    snap = Snapshot(spark, "", run_ts, staging=staging, materialize=False)
    for t in T.SOURCE_TABLES:
        snap.typed.set(t, tables[t])
    cutoff = snap.typed["reporting_cutoff"]
    snap.typed.set("reporting_cutoff", spark.createDataFrame(cutoff.collect(), cutoff.schema))
    snap.__dict__["ledger"] = tables[LEDGER_TABLE]
    return snap


def published_snapshot(spark: SparkSession, warehouse: Warehouse, staging: dict[str, DataFrame], run_ts=DEFAULT_RUN_TS):
    """A report snapshot over the published typed tables and ledger."""
    return snapshot_of(spark, {name: warehouse.table(name) for name in PUBLISHED_TABLES}, staging, run_ts)


def reporting_totals(snap) -> DataFrame:
    """The twelve reconciliation totals over the eleven reports, each of which is read once."""
    totals = {
        "new_paid_customers_monthly": {"new_paid_customers": F.sum("new_paid_customers")},
        "monthly_paid_movement": {"movement_opening_paid": F.sum("opening_paid_customers"), "movement_churned_paid": F.sum("churned_paid_customers")},
        "paid_cohort_retention": {"retention_eligible": F.sum("eligible_customers"), "retention_retained": F.sum("retained_customers")},
        "payment_recovery": {"failed_billing_episodes": F.sum("failed_billing_episodes"), "recovered_episodes": F.sum("recovered_episodes")},
        "campaign_daily_performance": {"campaign_daily_rows": F.count(F.lit(1))},
        "campaign_incremental_performance": {"incremental_windows": F.count(F.lit(1)),
                                             "final_90d_windows": F.count_if(F.col("is_measurement_window_final_90d"))},
        "data_quality_summary": {"quality_issues": F.sum("issue_records")},
        "expected_12m_paid_clv": {"sufficient_plan_clv_rows": F.count_if(
            (F.col("segment_level") == "plan") & F.col("is_sample_sufficient") & (F.col("expected_12m_paid_clv") > 0))},
    }
    out = None
    for report, sums in totals.items():
        row = snap.report(report).agg(*[F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in sums.items()])
        out = row if out is None else out.crossJoin(row)
    return out.select(*V.TOTALS)


#: Reports that read another report.
FROM_REPORTS = ("expected_12m_paid_clv", "campaign_incremental_performance")


def checked_reports(snap, warehouse: Warehouse, run: str) -> DataFrame:
    """Write the eleven reports into a run folder and return their totals; fails if a reconciliation law breaks.

    Nothing is published here. Reports don't depend on each other but for two,
    so several are written at a time.
    """
    from tarnlake.plans.jobs import REPORTS

    typed = snap.typed
    empty = [t for t in T.SOURCE_TABLES if typed[t].isEmpty()]
    if empty or typed["reporting_cutoff"].where("data_through_date IS NOT NULL").count() != 1:
        raise PublishBlocked(f"typed tables empty or no cutoff: {empty}")
    snap.models.store = lambda name, model: warehouse.write(run, f"models/{name}", model)
    for name in SHARED_MODELS:
        snap.models[name]  # written before the reports that read it run side by side
    for wave in ([name for name in REPORTS if name not in FROM_REPORTS], FROM_REPORTS):
        written = side_by_side([lambda name=name: warehouse.write(run, name, snap.report(name)) for name in wave])
        snap.__dict__.update({f"_r_{name}": report for name, report in zip(wave, written, strict=True)})
    totals = reporting_totals(snap)
    totals = snap.spark.createDataFrame(totals.collect(), totals.schema)  # one row
    counts = (typed["dim_customer"].agg(F.count(F.lit(1)).alias("customers"))
              .crossJoin(typed["fact_campaign_daily"].agg(F.count(F.lit(1)).alias("campaign_day_facts")))
              .crossJoin(snap.ledger.agg(F.count(F.lit(1)).alias("ledger_rows")))
              .crossJoin(typed["dim_plan"].agg(F.count(F.lit(1)).alias("plans"))))
    broken = V.audit_reporting(totals, counts).collect()
    if broken:
        raise PublishBlocked(f"reconciliation failed: {[tuple(r) for r in broken]}")
    return totals


def reporting_refresh(snap, warehouse: Warehouse) -> DataFrame:
    """Write the eleven reports and publish them together once the reconciliation laws hold; returns the totals.

    If a law breaks, the reports published before stay the current ones.
    """
    run = f"reports-{uuid.uuid4().hex[:12]}"
    totals = checked_reports(snap, warehouse, run)
    warehouse.publish(run)
    return totals


def daily_refresh(files: DataFrame, store: I.StagingStore, warehouse: Warehouse, run_id: str, loaded_at,
                  run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the pending run, verify staging, transform, refresh reports; returns the totals."""
    spark = store.spark
    I.daily_incremental_load(files, store, run_id, loaded_at).collect()
    staging = store.all_staging()
    problems = I.audit_staging(staging, store.manifest()).collect()
    if problems:
        raise PublishBlocked(f"staging audit failed: {[tuple(r) for r in problems]}")
    analytics_transform(staging, warehouse, run_ts).collect()
    return reporting_refresh(published_snapshot(spark, warehouse, staging, run_ts), warehouse)


def bi_snapshot_export(snap, root: str) -> DataFrame:
    """Write exactly the fourteen dashboard relations under ``root``; returns names and row counts."""
    spark = snap.spark
    rows = []
    for name in BI_RELATIONS:
        df = snap[name] if name in ("dim_plan", "dim_campaign", "reporting_cutoff") else snap.report(name)
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "relation_name string, row_count bigint")
