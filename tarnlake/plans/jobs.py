"""Runnable jobs: each takes a session and the folder holding the source tables.

A ``Snapshot`` reads the staging tables of a folder once and builds typed
tables, base models and reports lazily on top of each other, so a job only
plans what it needs and Catalyst sees the whole chain as one plan.
"""

from __future__ import annotations

from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.functions import conform as C
from tarnlake.operators import temporal as E
from tarnlake.sources import archive as A
from tarnlake.operators.dedup import delivery_counts, resolve_reference
from tarnlake.plans import churn, erasure, experiments
from tarnlake.plans import ingest as I
from tarnlake.plans import insights, lifecycle, restatement
from tarnlake.plans import measures as M
from tarnlake.plans import models as FM
from tarnlake.plans import quality as Q
from tarnlake.plans import refresh as P
from tarnlake.plans import reports as R
from tarnlake.operators import audit as V
from tarnlake.session import configure, run_folder
from tarnlake.plans.typed import (
    CONFORMERS,
    DEFAULT_RUN_TS,
    TYPED_COLUMNS,
    TypedModels,
    conformed_assignment,
    conformed_campaign,
    conformed_period,
    winners,
    winning_deliveries,
)

FIRST_BUSINESS_DAY = "2024-01-01"


class Snapshot:
    """Typed tables, models and reports of one staging folder.

    With ``materialize`` the typed tables and the cutoff are written once as
    Parquet below the session's shared checkpoint folder and read back, the
    way a transform run publishes them for reporting; every model and report
    then scans those files instead of re-deriving the whole cleaning chain.
    """

    def __init__(self, spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS,
                 staging: dict[str, DataFrame] | None = None, materialize: bool = True):
        self.spark = spark
        self.folder = folder
        self.run_ts = run_ts
        self.staging = staging if staging is not None else T.read_all_staging(spark, folder)
        self._out = run_folder(spark, "typed") if materialize else None
        self.typed = TypedModels(self.staging, run_ts, store=self._store if materialize else None)
        self.models = FM.BaseModels(self.typed, store=self._store if materialize else None)
        self._building = RLock()  # reports compared side by side share tables, each of which is written once

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self._out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        """A table that several others read: written once where the typed tables are."""
        return self._store(name, df) if self._out else df

    def __getitem__(self, name: str) -> DataFrame:
        with self._building:
            return self.typed[name] if name in TYPED_COLUMNS or name == "reporting_cutoff" else self.models[name]

    @cached_property
    def ledger(self) -> DataFrame:
        ledger = Q.dq_ledger(Q.quality_issues(self.staging, self.typed), None, self.run_ts)
        return self._kept("data_quality_issue", ledger)

    def report(self, name: str) -> DataFrame:
        with self._building:
            return getattr(self, f"_r_{name}")

    @cached_property
    def _r_new_paid_customers_monthly(self):
        return R.new_paid_customers_monthly(self["customer_paid_cohort"])

    @cached_property
    def _r_monthly_paid_movement(self):
        return R.monthly_paid_movement(self["monthly_subscription_state"])

    @cached_property
    def _r_paid_cohort_retention(self):
        return R.paid_cohort_retention(self["clv_checkpoints"], self["customer_paid_cohort"])

    @cached_property
    def _r_payment_recovery(self):
        return R.payment_recovery(self["payment_recovery_episodes"], self["dim_customer"])

    @cached_property
    def _r_customer_value(self):
        return R.customer_value(self["monthly_contribution"], self["dim_customer"])

    @cached_property
    def _r_paid_clv_monthly_component(self):
        return self._kept("paid_clv_monthly_component", R.paid_clv_monthly_component(self["clv_checkpoints"]))

    @cached_property
    def _r_expected_12m_paid_clv(self):
        return R.expected_12m_paid_clv(self.report("paid_clv_monthly_component"), self["customer_paid_cohort"])

    @cached_property
    def _r_campaign_daily_performance(self):
        return R.campaign_daily_performance(self["fact_campaign_daily"], self["dim_campaign"],
                                            self["reporting_cutoff"])

    @cached_property
    def _r_campaign_experiment_arm(self):
        return self._kept("campaign_experiment_arm", R.campaign_experiment_arm(self["assignment_outcomes"], self["dim_campaign"]))

    @cached_property
    def _r_campaign_incremental_performance(self):
        return R.campaign_incremental_performance(self.report("campaign_experiment_arm"),
                                                  self["fact_campaign_daily"])

    @cached_property
    def _r_data_quality_summary(self):
        return R.data_quality_summary(self.ledger)


REPORTS = [
    "new_paid_customers_monthly", "monthly_paid_movement", "paid_cohort_retention", "payment_recovery",
    "customer_value", "paid_clv_monthly_component", "expected_12m_paid_clv", "campaign_daily_performance",
    "campaign_experiment_arm", "campaign_incremental_performance", "data_quality_summary",
]


_SNAPSHOTS: dict[tuple, Snapshot] = {}


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Number of a folder's files and a sum over their names, sizes and times, on any file system Spark reads."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    return tuple(files.agg(F.count("*"), F.sum("file")).first())


def snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """The shared snapshot of ``folder`` for this session, rebuilt when its files change."""
    configure(spark)
    key = (spark.sparkContext.applicationId, folder, _fingerprint(spark, folder))
    snap = _SNAPSHOTS.get(key)
    if snap is None:
        snap = Snapshot(spark, folder)
        _SNAPSHOTS[key] = snap
    return snap


# ---------------------------------------------------------------- typed tables

def _typed(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return snapshot(spark, folder)[name]

    job.__name__ = name
    job.__doc__ = f"Typed table {name} built from all staged deliveries."
    return job


dim_plan = _typed("dim_plan")
dim_campaign = _typed("dim_campaign")
dim_customer = _typed("dim_customer")
fact_subscription_period = _typed("fact_subscription_period")
fact_payment = _typed("fact_payment")
fact_campaign_daily = _typed("fact_campaign_daily")
fact_campaign_assignment = _typed("fact_campaign_assignment")
reporting_cutoff = _typed("reporting_cutoff")


def unknown_campaign_member(spark: SparkSession, folder: str) -> DataFrame:
    """The unknown campaign row as it stands in the campaign dimension."""
    dim = snapshot(spark, folder)["dim_campaign"]
    return dim.where(F.col("campaign_id") == T.UNKNOWN_CAMPAIGN_ID).drop("transformed_at")


def latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Winning payment delivery per payment id, with the number of deliveries."""
    conformed = CONFORMERS["fact_payment"](T.read_staging(spark, folder, "fact_payment"))
    won = winners("fact_payment", conformed).select("payment_id", F.col("_raw_row_id").alias("selected_raw_row_id"))
    return won.join(delivery_counts(conformed, ["payment_id"]), "payment_id")


def resolve_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment campaign ids resolved by each of the three reference policies."""
    stg = T.read_staging(spark, folder, "fact_campaign_assignment")
    won = winning_deliveries("fact_campaign_assignment", stg).select(
        "assignment_id", F.col("campaign_id").alias("raw_campaign_id"))
    camps = snapshot(spark, folder)["dim_campaign"]
    out = won
    for policy, name in (("null", "by_null"), ("unknown", "by_unknown"), ("optional_unknown", "by_optional_unknown")):
        out = out.withColumn(name, F.col("raw_campaign_id"))
        out = resolve_reference(out, name, camps, "campaign_id", policy)
    return out.select("assignment_id", "raw_campaign_id", "by_null", "by_unknown", "by_optional_unknown")


# ---------------------------------------------------------------- conforming views

def _long(table: str, stg: DataFrame, pairs: list[tuple[str, object]], value_type: str) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                        v.cast(value_type).alias("value")) for c, v in pairs]
    return stg.select(F.lit(table).alias("source_table"), "_raw_row_id", F.explode(F.array(*structs)).alias("x")) \
        .select("source_table", "_raw_row_id", "x.column_name", "x.raw_value", "x.value")


def conform_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Integer conforming of ids and attempt numbers, one row per delivery and column."""
    pay = T.read_staging(spark, folder, "fact_payment")
    cust = T.read_staging(spark, folder, "dim_customer")
    asg = T.read_staging(spark, folder, "fact_campaign_assignment")
    return (_long("fact_payment", pay, [
        ("attempt_number", C.integer("attempt_number", 1, C.INT_MAX, "int")),
        ("customer_id", C.integer("customer_id", 1, C.BIGINT_MAX))], "bigint")
        .unionByName(_long("dim_customer", cust, [
            ("customer_id", C.integer("customer_id", 1, C.BIGINT_MAX)),
            ("first_campaign_id", C.integer("first_campaign_id", 1, C.INT_MAX, "int", allow_dot_zero=True))], "bigint"))
        .unionByName(_long("fact_campaign_assignment", asg, [
            ("campaign_id", C.integer("campaign_id", 1, C.INT_MAX, "int")),
            ("customer_id", C.integer("customer_id", 1, C.BIGINT_MAX, allow_dot_zero=True))], "bigint")))


def conform_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Money and share conforming, one row per delivery and column."""
    s = {t: T.read_staging(spark, folder, t) for t in ("fact_payment", "fact_campaign_daily", "dim_plan", "dim_campaign")}
    kind = "decimal(12,4)"
    return (_long("fact_payment", s["fact_payment"], [
        ("amount", C.money("amount", None, 1e8, signed_magnitude=True))], kind)
        .unionByName(_long("fact_campaign_daily", s["fact_campaign_daily"], [
            ("spend", C.money("spend", 0, 1e10, spark_type="decimal(12,2)"))], kind))
        .unionByName(_long("dim_plan", s["dim_plan"], [
            ("monthly_price", C.money("monthly_price", 0, 1e8)),
            ("estimated_monthly_variable_cost", C.money("estimated_monthly_variable_cost", 0, 1e8))], kind))
        .unionByName(_long("dim_campaign", s["dim_campaign"], [
            ("default_treatment_share", C.share("default_treatment_share"))], kind)))


def conform_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp and date conforming; instants in ``ts``, written dates in ``day``."""
    def rows(table, stg, instants, days):
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), C.instant(c).alias("ts"),
                            F.lit(None).cast("date").alias("day")) for c in instants]
        structs += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                             F.lit(None).cast("timestamp").alias("ts"), C.wall_date(c).alias("day")) for c in days]
        return stg.select(F.lit(table).alias("source_table"), "_raw_row_id", F.explode(F.array(*structs)).alias("x")) \
            .select("source_table", "_raw_row_id", "x.column_name", "x.raw_value", "x.ts", "x.day")

    per = T.read_staging(spark, folder, "fact_subscription_period")
    day = T.read_staging(spark, folder, "fact_campaign_daily")
    cam = T.read_staging(spark, folder, "dim_campaign")
    return (rows("fact_subscription_period", per, ["period_start_timestamp", "period_end_timestamp",
                                                   "source_updated_at"], ["_generated_for_date"])
            .unionByName(rows("fact_campaign_daily", day, [], ["metric_date", "_generated_for_date"]))
            .unionByName(rows("dim_campaign", cam, [], ["active_start_date", "active_end_date",
                                                        "_generated_for_date"])))


def conform_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text conforming of categories, booleans, emails, states, window ids and names."""
    def cat(c, allowed):
        return c, C.category(c, allowed)

    def boolean_text(c):
        b = C.boolean(c)
        return c, F.when(b, F.lit("true")).when(~b, F.lit("false"))

    cust = T.read_staging(spark, folder, "dim_customer")
    asg = T.read_staging(spark, folder, "fact_campaign_assignment")
    cam = T.read_staging(spark, folder, "dim_campaign")
    plan = T.read_staging(spark, folder, "dim_plan")
    return (_long("dim_customer", cust, [
        ("prospect_key", C.blank_to_null("prospect_key")), ("email", C.email("email")), ("state", C.state("state")),
        cat("experience_level", T.EXPERIENCE_LEVELS), cat("initial_acquisition_channel", T.ACQUISITION_CHANNELS)],
        "string")
        .unionByName(_long("fact_campaign_assignment", asg, [
            ("measurement_window_id", C.window_id("measurement_window_id")),
            ("prospect_key", C.blank_to_null("prospect_key")), cat("assignment_arm", T.ASSIGNMENT_ARMS)], "string"))
        .unionByName(_long("dim_campaign", cam, [
            ("campaign_name", C.blank_to_null("campaign_name")), cat("channel", T.CHANNELS),
            cat("objective", T.OBJECTIVES), cat("primary_conversion_event", T.CONVERSION_EVENTS),
            boolean_text("is_evergreen")], "string"))
        .unionByName(_long("dim_plan", plan, [
            ("plan_name", C.blank_to_null("plan_name")), boolean_text("is_paid_plan")], "string")))


def conform_cross_field(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-column rules per delivery: end pair, exposure after assignment, derived conversion event."""
    per = conformed_period(T.read_staging(spark, folder, "fact_subscription_period"))
    asg = conformed_assignment(T.read_staging(spark, folder, "fact_campaign_assignment"))
    cam = conformed_campaign(T.read_staging(spark, folder, "dim_campaign"))
    ts, s = "timestamp", "string"

    def shape(df, table, end=None, reason=None, exposed=None, event=None):
        return df.select(F.lit(table).alias("source_table"), "_raw_row_id",
                         (F.col(end) if end else F.lit(None)).cast(ts).alias("period_end_timestamp"),
                         (F.col(reason) if reason else F.lit(None)).cast(s).alias("end_reason"),
                         (F.col(exposed) if exposed else F.lit(None)).cast(ts).alias("first_exposed_at"),
                         (F.col(event) if event else F.lit(None)).cast(s).alias("primary_conversion_event"))

    return (shape(per, "fact_subscription_period", end="period_end_timestamp", reason="end_reason")
            .unionByName(shape(asg, "fact_campaign_assignment", exposed="first_exposed_at"))
            .unionByName(shape(cam, "dim_campaign", event="primary_conversion_event")))


# ---------------------------------------------------------------- base models and building blocks

def _model(name: str, columns: list[str] | None = None):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        df = snapshot(spark, folder)[name]
        return df.select(*columns) if columns else df

    job.__name__ = name
    return job


customer_paid_cohort = _model("customer_paid_cohort")
monthly_subscription_state = _model("monthly_subscription_state")
monthly_contribution = _model("monthly_contribution")
clv_checkpoints = _model("clv_checkpoints")
payment_recovery_episodes = _model("payment_recovery_episodes")
assignment_outcomes = _model("assignment_outcomes")


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Paid customer x month from cohort month through the cutoff month."""
    snap = snapshot(spark, folder)
    return FM.cohort_month_spine(snap["customer_paid_cohort"], snap["reporting_cutoff"]).select(
        "customer_id", "month_start")


def anniversary_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve monthly anniversaries of each paid customer's first paid start."""
    cohort = snapshot(spark, folder)["customer_paid_cohort"]
    return E.anniversary_checkpoints(cohort.select("customer_id", "first_paid_at"), "first_paid_at").select(
        "customer_id", "month_number", "checkpoint_at")


def interval_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing paid period of each customer-month."""
    snap = snapshot(spark, folder)
    spine = FM.month_bounds(FM.cohort_month_spine(snap["customer_paid_cohort"].select(
        "customer_id", "paid_cohort_month"), snap["reporting_cutoff"]), snap["reporting_cutoff"])
    out = FM.opening_closing(spine, snap["fact_subscription_period"], snap["dim_plan"])
    return out.select("customer_id", "month_start", "opening_period_id", "opening_plan_id",
                      "closing_period_id", "closing_plan_id")


def _resolved_assignments(snap: Snapshot) -> DataFrame:
    return E.resolve_identity(snap["fact_campaign_assignment"],
                              snap["dim_customer"].select("customer_id", "prospect_key", "signup_timestamp"))


def next_event_join(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest paid period start of each assignment's customer at or after assignment."""
    snap = snapshot(spark, folder)
    a = _resolved_assignments(snap)
    starts = FM.paid_periods(snap["fact_subscription_period"], snap["dim_plan"])
    nxt = E.next_event_join(a, "assignment_id", "resolved_customer_id", "assigned_at", starts, "customer_id",
                            "period_start_timestamp", "next_paid_start")
    return a.select("assignment_id", F.col("resolved_customer_id").alias("customer_id")).join(
        nxt, "assignment_id", "left")


def range_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Each assignment's customer's priced payments in the 90 days from assignment."""
    snap = snapshot(spark, folder)
    a = _resolved_assignments(snap)
    priced = E.impute_payments(snap["fact_payment"], snap["fact_subscription_period"], snap["dim_plan"]).select(
        F.col("customer_id").alias("__pc"), F.col("payment_timestamp").alias("__pt"), "effective_amount",
        "is_imputed")
    agg = E.range_window_aggregate(
        a, "assignment_id", "resolved_customer_id", "assigned_at", priced, "__pc", "__pt",
        F.expr("INTERVAL 0 DAYS"), F.expr(f"INTERVAL {FM.VALUE_DAYS} DAYS"),
        [F.count("__pt").alias("payments"), F.sum("effective_amount").alias("__net"),
         F.count_if(F.col("is_imputed")).alias("imputed")])
    known = a.select("assignment_id", (F.col("resolved_customer_id").isNotNull()
                                       & F.col("assigned_at").isNotNull()).alias("__known"))
    j = agg.join(known, "assignment_id")
    return j.select("assignment_id", F.col("payments").cast("bigint"),
                    F.when(F.col("__known"), F.coalesce(F.col("__net"), F.lit(0))).cast("decimal(20,2)")
                    .alias("net_amount"),
                    F.col("imputed").cast("bigint"))


def prorate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prorated service cost per customer and month, rounded once to cents."""
    snap = snapshot(spark, folder)
    return FM.service_cost_monthly(snap["fact_subscription_period"], snap["dim_plan"], snap["reporting_cutoff"])


def reactivation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Paid period starts after a previous cancellation."""
    snap = snapshot(spark, folder)
    return E.reactivation_events(snap["fact_subscription_period"], FM.paid_plan_ids(snap["dim_plan"]))


def billing_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Billing episode number of each charge and retry within its period."""
    snap = snapshot(spark, folder)
    return E.billing_episodes(snap["fact_payment"]).select("payment_id", "subscription_period_id",
                                                           "episode_number")


def resolve_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Customer resolved for each assignment, directly or through its prospect key."""
    snap = snapshot(spark, folder)
    return _resolved_assignments(snap).select("assignment_id", "resolved_customer_id", "prospect_customer_id",
                                              "prospect_signup_at")


def impute_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Succeeded payments with a priced effective amount."""
    snap = snapshot(spark, folder)
    return E.impute_payments(snap["fact_payment"], snap["fact_subscription_period"], snap["dim_plan"]).select(
        "payment_id", "customer_id", "payment_timestamp", "effective_amount", "is_imputed")


# ---------------------------------------------------------------- reports

def _report(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return snapshot(spark, folder).report(name)

    job.__name__ = name
    job.__doc__ = f"Report {name}."
    return job


new_paid_customers_monthly = _report("new_paid_customers_monthly")
monthly_paid_movement = _report("monthly_paid_movement")
paid_cohort_retention = _report("paid_cohort_retention")
payment_recovery = _report("payment_recovery")
customer_value = _report("customer_value")
paid_clv_monthly_component = _report("paid_clv_monthly_component")
expected_12m_paid_clv = _report("expected_12m_paid_clv")
campaign_daily_performance = _report("campaign_daily_performance")
campaign_experiment_arm = _report("campaign_experiment_arm")
campaign_incremental_performance = _report("campaign_incremental_performance")
data_quality_summary = _report("data_quality_summary")


# ---------------------------------------------------------------- drill-downs

def payment_recovery_by_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """Payment recovery by failure month and retry attempt number."""
    snap = snapshot(spark, folder)
    return insights.payment_recovery_by_attempt(snap["fact_payment"], snap["payment_recovery_episodes"], snap["dim_customer"])


def signup_to_paid_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of new customers who start paying within 7, 30 and 90 days."""
    snap = snapshot(spark, folder)
    return insights.signup_to_paid_conversion(snap["dim_customer"], snap["customer_paid_cohort"], snap["reporting_cutoff"])


def recurring_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly recurring revenue from opening to closing."""
    snap = snapshot(spark, folder)
    return insights.recurring_revenue_bridge(snap["customer_paid_cohort"], snap["fact_subscription_period"],
                                             snap["dim_plan"], snap["reporting_cutoff"])


def audit_metric_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of what churn, value and lift figures take for granted."""
    snap = snapshot(spark, folder)
    return insights.audit_metric_assumptions(snap["fact_subscription_period"], snap["fact_payment"], snap["dim_plan"],
                                             snap["fact_campaign_assignment"], snap["dim_campaign"])


def campaign_experiment_readout(spark: SparkSession, folder: str) -> DataFrame:
    """How certain each campaign's lift and contribution gain are, and whether its split is as planned."""
    snap = snapshot(spark, folder)
    return experiments.campaign_experiment_readout(snap["assignment_outcomes"], snap["dim_campaign"])


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each paying customer to leave within a month, for retention campaigns."""
    return churn.churn_risk(snapshot(spark, folder)["monthly_subscription_state"])


def reporting_restatement(spark: SparkSession, folder: str, known_at: str = "2026-09-02 00:00:00") -> DataFrame:
    """Monthly figures as known at ``known_at`` and as known now, and what late deliveries changed."""
    after = snapshot(spark, folder)
    then = {t: rows.where(F.col("loaded_at") < F.lit(known_at).cast("timestamp")) for t, rows in after.staging.items()}
    before = Snapshot(spark, folder, staging=then)
    return restatement.reporting_restatement(restatement.monthly_figures(before.report), restatement.monthly_figures(after.report),
                                             before["reporting_cutoff"])


def plan_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly moves of customers from one plan to another."""
    snap = snapshot(spark, folder)
    return lifecycle.plan_movements(snap["fact_subscription_period"], snap["dim_plan"], snap["reporting_cutoff"])


def reactivation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers gone by cancellation who return within a month."""
    snap = snapshot(spark, folder)
    return lifecycle.reactivation_rate(snap["fact_subscription_period"], snap["dim_plan"], snap["customer_paid_cohort"],
                                       snap["reporting_cutoff"])


def recurring_revenue_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """What today's paying customers will bring in each of the next twelve months."""
    snap = snapshot(spark, folder)
    return lifecycle.recurring_revenue_outlook(snap["monthly_subscription_state"], snap["dim_plan"], snap["reporting_cutoff"])


def unpaid_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who owe for failed charges, for collections."""
    snap = snapshot(spark, folder)
    return lifecycle.unpaid_accounts(snap["payment_recovery_episodes"], snap["fact_subscription_period"], snap["dim_plan"],
                                     snap["reporting_cutoff"])


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each customer's attributes with the time it held."""
    snap = snapshot(spark, folder)
    return lifecycle.customer_history(snap.staging["dim_customer"], snap["dim_campaign"])


def customer_erasure(spark: SparkSession, folder: str, inactive_since: str = "2025-09-08 00:00:00") -> DataFrame:
    """Staging and page files rewritten without the personal data of customers gone since ``inactive_since``.

    The typed tables that this session wrote before still hold that data.
    """
    same = {name: keys for name, keys in REPORT_KEYS.items() if name != "data_quality_summary"}
    return erasure.erase_customers(snapshot(spark, folder), lambda staging: Snapshot(spark, folder, staging=staging), _archive(spark, folder),
                                   run_folder(spark, "erased"), inactive_since, same)


# ---------------------------------------------------------------- quality

def _issues_job(fn, needs_typed: bool = True):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        snap = snapshot(spark, folder)
        return fn(snap.staging, snap.typed) if needs_typed else fn(snap.staging)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


dq_missing_blank = _issues_job(Q.dq_missing_blank)
dq_invalid_numeric = _issues_job(Q.dq_invalid_numeric)
dq_unknown_reference = _issues_job(Q.dq_unknown_reference)
dq_null_pair = _issues_job(Q.dq_null_pair)
dq_lost_values = _issues_job(Q.dq_lost_values)
dq_exact_duplicates = _issues_job(Q.dq_exact_duplicates, needs_typed=False)
dq_superseded = _issues_job(Q.dq_superseded, needs_typed=False)


def dq_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quality ledger of one transform run over an empty prior ledger."""
    return snapshot(spark, folder).ledger


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row, key, duplicate and label profile of every staging table and column."""
    return Q.staging_profile(T.read_all_staging(spark, folder))


# ---------------------------------------------------------------- measures

def m_data_through_date(spark, folder):
    return M.data_through_date(snapshot(spark, folder)["reporting_cutoff"])


def m_paid_churn_rate(spark, folder):
    return M.paid_churn_rate(snapshot(spark, folder).report("monthly_paid_movement"))


def m_opening_paid_snapshot(spark, folder):
    return M.opening_paid_snapshot(snapshot(spark, folder).report("monthly_paid_movement"))


def m_cohort_retention_rate(spark, folder):
    ret = snapshot(spark, folder).report("paid_cohort_retention")
    by_month = M.cohort_retention_rate(ret, ["initial_paid_plan_id", "month_number"])
    by_plan = M.cohort_retention_rate(ret, ["initial_paid_plan_id"]).select(
        "initial_paid_plan_id", F.lit(None).cast("int").alias("month_number"), "cohort_retention_rate")
    return by_month.unionByName(by_plan)


def m_payment_recovery_rate(spark, folder):
    return M.payment_recovery_rate(snapshot(spark, folder).report("payment_recovery"))


def m_expected_clv(spark, folder):
    clv = snapshot(spark, folder).report("expected_12m_paid_clv")
    overall = M.expected_clv(clv, by_channel=False).select(
        F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("initial_acquisition_channel"), "expected_clv")
    by_channel = M.expected_clv(clv, by_channel=True).select(
        F.lit("by_channel").alias("grouping"), "initial_acquisition_channel", "expected_clv")
    return overall.unionByName(by_channel)


def m_realized_contribution(spark, folder):
    return M.realized_contribution(snapshot(spark, folder).report("customer_value"))


def m_ctr(spark, folder):
    return M.ctr(snapshot(spark, folder).report("campaign_daily_performance"))


def m_cpc(spark, folder):
    return M.cpc(snapshot(spark, folder).report("campaign_daily_performance"))


def m_platform_cpa(spark, folder):
    return M.platform_cpa(snapshot(spark, folder).report("campaign_daily_performance"))


def m_conversion_lift(spark, folder):
    return M.conversion_lift(snapshot(spark, folder).report("campaign_incremental_performance"))


def m_incremental_customers(spark, folder):
    return M.incremental_customers(snapshot(spark, folder).report("campaign_incremental_performance"))


def m_incremental_cac(spark, folder):
    return M.incremental_cac(snapshot(spark, folder).report("campaign_incremental_performance"))


def m_incremental_roas(spark, folder):
    snap = snapshot(spark, folder)
    return M.incremental_roas(snap.report("campaign_experiment_arm"), snap.report("campaign_incremental_performance"))


def m_incremental_roi(spark, folder):
    snap = snapshot(spark, folder)
    return M.incremental_roi(snap.report("campaign_experiment_arm"), snap.report("campaign_incremental_performance"))


def calendar_dimensions(spark, folder):
    """Day calendar from the first business day to the end of the cutoff month."""
    return M.calendar_dimensions(spark, FIRST_BUSINESS_DAY, snapshot(spark, folder)["reporting_cutoff"])


# ---------------------------------------------------------------- ingestion

DEFAULT_RUN_ID = "20260909T080241660314Z"
DEFAULT_LOADED_AT = "2026-09-10 00:00:00"


def _archive(spark, folder):
    return T.read_archive(spark, folder)


def page_archive_scan(spark, folder, load_type="incremental", run_id=DEFAULT_RUN_ID):
    """Typed envelope rows of one archived run; fails on files that are not pages."""
    return A.scan_columns(A.page_archive_scan(_archive(spark, folder), load_type, run_id))


def run_inventory_check(spark, folder, load_type="incremental", run_id=DEFAULT_RUN_ID):
    """Page numbering and table set violations of one run."""
    pages = A.run_pages(_archive(spark, folder), load_type, run_id).where("key_ok")
    return A.run_inventory_check(pages, load_type)


def page_envelope_check(spark, folder, load_type="incremental", run_id=DEFAULT_RUN_ID):
    """Envelope rule violations of one run's pages."""
    pages = A.run_pages(_archive(spark, folder), load_type, run_id).where("key_ok")
    return A.page_envelope_check(pages)


def cursor_chain_check(spark, folder, run_id=DEFAULT_RUN_ID):
    """Cursor chain violations of one run against the watermark committed before it."""
    pages = A.run_pages(_archive(spark, folder), None, run_id).where("key_ok AND is_object")
    committed = I.committed_before(T.read_manifest(spark, folder), run_id)
    incremental = pages.where(F.col("key_load_type") == "historical").limit(1).count() == 0
    return A.cursor_chain_check(pages, committed, incremental=incremental)


def schema_drift_check(spark, folder, run_id=DEFAULT_RUN_ID):
    """Data rows whose columns or value types break their table's contract."""
    pages = A.run_pages(_archive(spark, folder), None, run_id).where("key_ok AND is_object")
    return A.schema_drift_check(pages)


def staging_flatten(spark, folder, table="fact_payment", run_id=DEFAULT_RUN_ID):
    """Delivered rows of one table and run as staging text rows with lineage."""
    pages = A.run_pages(_archive(spark, folder), None, run_id).where("key_ok AND is_object")
    return A.staging_flatten(pages, table).drop("__position")


def _store(spark, folder) -> I.StagingStore:
    return I.StagingStore(spark, folder, run_folder(spark, "staging"))


def staging_append(spark, folder, table="fact_payment", run_id=DEFAULT_RUN_ID, loaded_at=DEFAULT_LOADED_AT):
    """Append one run's new deliveries of a table to a store; returns the appended rows."""
    store = _store(spark, folder)
    pages = A.run_pages(_archive(spark, folder), None, run_id).where("key_ok AND is_object AND key_table = '%s'" % table)
    written = I.append_table(store, pages, table, run_id, loaded_at)
    return written.select("_raw_row_id", "source_s3_key", "source_cursor_start")


def cursor_watermarks(spark, folder):
    """Committed cursor per source table from the page manifest."""
    return I.cursor_watermarks(T.read_manifest(spark, folder))


def incremental_slice(spark, folder):
    """Rows of the archive an extraction after the committed cursors would return."""
    return I.incremental_slice(_archive(spark, folder), I.cursor_watermarks(T.read_manifest(spark, folder)))


def load_summary(spark, folder, run_id=DEFAULT_RUN_ID):
    """Discovered, loaded and pending pages and rows of one run, per table and in total."""
    pages = A.run_pages(_archive(spark, folder), None, run_id).where("key_ok AND is_object")
    return I.load_summary(pages, T.read_manifest(spark, folder))


def replay_audit(spark, folder):
    """Pages of loaded runs that are missing from the manifest."""
    return I.replay_audit(_archive(spark, folder), T.read_manifest(spark, folder))


def audit_staging(spark, folder):
    """Staging invariants against the manifest; empty when staging is sound."""
    return I.audit_staging(T.read_all_staging(spark, folder), T.read_manifest(spark, folder))


def daily_incremental_load(spark, folder, run_id=DEFAULT_RUN_ID, loaded_at=DEFAULT_LOADED_AT):
    """Validate and load one incremental run into a new store over this folder's staging."""
    return I.daily_incremental_load(_archive(spark, folder), _store(spark, folder), run_id, loaded_at)


def page_archive_write(spark, folder):
    """Write every staged page back out as a JSON page file; returns one row per page."""
    manifest, root, written = T.read_manifest(spark, folder), run_folder(spark, "archive"), None
    for t in T.SOURCE_TABLES:
        part = A.page_archive_write(T.read_staging(spark, folder, t), manifest, root, t)
        written = part if written is None else written.unionByName(part)
    return written


# ---------------------------------------------------------------- audits and publishing

def _models_and_ledger(snap: Snapshot) -> dict[str, DataFrame]:
    out = {t: snap[t] for t in T.SOURCE_TABLES}
    out[P.LEDGER_TABLE] = snap.ledger
    return out


def table_fingerprint(spark, folder):
    """Row count and order-free fingerprint of every transform output."""
    snap = snapshot(spark, folder)
    out = None
    for name, df in _models_and_ledger(snap).items():
        part = V.table_fingerprint(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def audit_constraints(spark, folder):
    """Broken key, not-null, value and foreign-key rules of the typed tables and ledger."""
    return V.audit_constraints(_models_and_ledger(snapshot(spark, folder)))


def audit_lineage(spark, folder):
    """Typed and ledger rows whose lineage points at no staged delivery."""
    snap = snapshot(spark, folder)
    return V.audit_lineage({t: snap[t] for t in T.SOURCE_TABLES}, snap.ledger, snap.staging)


REPORT_KEYS = {
    "new_paid_customers_monthly": ["month_start", "initial_acquisition_channel", "first_campaign_id",
                                   "initial_paid_plan_id"],
    "monthly_paid_movement": R.MOVEMENT_KEYS,
    "paid_cohort_retention": ["paid_cohort_month", "month_number", "initial_paid_plan_id", *T.SEGMENTS],
    "payment_recovery": ["failure_month", "plan_id", "starting_payment_type", *T.SEGMENTS],
    "customer_value": ["customer_id", "month_start"],
    "paid_clv_monthly_component": ["segment_level", "initial_paid_plan_id", "initial_acquisition_channel",
                                   "month_number"],
    "expected_12m_paid_clv": ["segment_level", "initial_paid_plan_id", "initial_acquisition_channel"],
    "campaign_daily_performance": ["metric_date", "campaign_id"],
    "campaign_experiment_arm": ["campaign_id", "measurement_window_id", "assignment_arm"],
    "campaign_incremental_performance": ["campaign_id", "measurement_window_id"],
    "data_quality_summary": ["source_table", "issue_code", "is_selected_delivery"],
}


def audit_grain(spark, folder):
    """Duplicate grains of typed tables and reports, and report totals against their parents."""
    snap = snapshot(spark, folder)
    from tarnlake.operators.audit import PRIMARY_KEYS

    relations = {t: (snap[t], PRIMARY_KEYS[t]) for t in T.SOURCE_TABLES}
    relations.update({r: (snap.report(r), keys) for r, keys in REPORT_KEYS.items()})
    outcomes = snap["assignment_outcomes"].where(
        (F.col("campaign_id") != T.UNKNOWN_CAMPAIGN_ID) & F.col("assignment_arm").isNotNull())
    laws = [
        ("new_paid_customers_monthly", "sum_equals_cohort",
         snap.report("new_paid_customers_monthly").agg(F.sum("new_paid_customers")),
         snap["customer_paid_cohort"].agg(F.count(F.lit(1)))),
        ("monthly_paid_movement", "opening_equals_state",
         snap.report("monthly_paid_movement").agg(F.sum("opening_paid_customers")),
         snap["monthly_subscription_state"].agg(F.count_if("is_opening_paid"))),
        ("campaign_experiment_arm", "assigned_equals_outcomes",
         snap.report("campaign_experiment_arm").agg(F.sum("assigned_eligible_people")),
         outcomes.agg(F.count(F.lit(1)))),
    ]
    return V.audit_grain(relations, laws)


def audit_relationships(spark, folder):
    """Report rows that the dashboard's date, plan, campaign and tenure filters would lose."""
    snap = snapshot(spark, folder)
    dimensions = {"date": M.calendar_dimensions(spark, FIRST_BUSINESS_DAY, snap["reporting_cutoff"]).select("date"),
                  "plan": snap["dim_plan"].select("plan_id"), "campaign": snap["dim_campaign"].select("campaign_id"),
                  "tenure": M.tenure_months(spark)}
    return V.audit_relationships({name: snap.report(name) for name in REPORTS}, dimensions)


def _counts_row(snap: Snapshot) -> DataFrame:
    t = snap.typed
    return (t["dim_customer"].agg(F.count(F.lit(1)).alias("customers"))
            .crossJoin(t["fact_campaign_daily"].agg(F.count(F.lit(1)).alias("campaign_day_facts")))
            .crossJoin(snap.ledger.agg(F.count(F.lit(1)).alias("ledger_rows")))
            .crossJoin(t["dim_plan"].agg(F.count(F.lit(1)).alias("plans"))))


def audit_reporting(spark, folder):
    """Broken reconciliation laws over the report totals."""
    snap = snapshot(spark, folder)
    return V.audit_reporting(P.reporting_totals(snap), _counts_row(snap))


def analytics_transform(spark, folder, run_ts=DEFAULT_RUN_TS):
    """Build, audit and publish the seven typed tables and the ledger into a new warehouse."""
    warehouse = P.Warehouse(spark, run_folder(spark, "warehouse"))
    snap = snapshot(spark, folder)
    built = _models_and_ledger(snap) if run_ts == snap.run_ts else None
    return P.analytics_transform(snap.staging, warehouse, run_ts, built)


def reporting_refresh(spark, folder):
    """Materialize the eleven reports and return the twelve reconciliation totals."""
    snap = snapshot(spark, folder)
    return P.reporting_refresh(P.snapshot_of(spark, _models_and_ledger(snap), snap.staging, snap.run_ts),
                               P.Warehouse(spark, run_folder(spark, "reports")))


def daily_refresh(spark, folder, run_id=DEFAULT_RUN_ID, loaded_at=DEFAULT_LOADED_AT, run_ts=DEFAULT_RUN_TS):
    """Daily run: load the pending run, audit staging, transform, refresh; returns the totals."""
    store = _store(spark, folder)
    warehouse = P.Warehouse(spark, run_folder(spark, "warehouse"))
    return P.daily_refresh(_archive(spark, folder), store, warehouse, run_id, loaded_at, run_ts)


def bi_snapshot_export(spark, folder):
    """Export the fourteen dashboard relations into a new snapshot folder."""
    return P.bi_snapshot_export(snapshot(spark, folder), run_folder(spark, "bi-snapshot"))


def star_slice(spark, folder):
    """Monthly paid movement over complete calendar months, labelled with the opening plan's name."""
    snap = snapshot(spark, folder)
    movement = snap.report("monthly_paid_movement")
    calendar = M.calendar_dimensions(spark, FIRST_BUSINESS_DAY, snap["reporting_cutoff"]).where(
        F.col("date") == F.col("month_start"))
    complete = M.star_slice(movement, calendar, "month_start", "month_start", where="is_complete_month",
                            labels=["month_label"])
    plans = snap["dim_plan"].select("plan_id", F.col("plan_name").alias("opening_plan_name"))
    return M.star_slice(complete, plans, "opening_plan_id", "plan_id", labels=["opening_plan_name"]) \
        .unionByName(complete.where(F.col("opening_plan_id").isNull())
                     .withColumn("opening_plan_name", F.lit(None).cast("string")))
