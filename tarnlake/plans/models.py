"""Customer-, month- and assignment-level models over the typed tables.

``X`` below is ``data_through_exclusive`` of the reporting cutoff, a one-row
frame that is broadcast into every plan that needs it. Every model reduces
facts to its own grain before joining (payments and costs per customer and
month, conversions and value per assignment), so no join multiplies money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.operators.temporal import (
    anniversary_checkpoints,
    billing_episodes,
    impute_payments,
    interval_asof_join,
    month_spine,
    next_event_join,
    one_row,
    prorate_intervals,
    range_window_aggregate,
    reactivation_events,
    resolve_identity,
)
from tarnlake.plans.typed import TypedModels
from tarnlake.tables import SEGMENTS

CHURN_REASONS = ["cancellation", "move to free"]
CONVERSION_DAYS = 30
VALUE_DAYS = 90
RECOVERY_DAYS = 7


def paid_plan_ids(plans: DataFrame) -> DataFrame:
    return plans.where(F.col("is_paid_plan")).select("plan_id")


def paid_periods(periods: DataFrame, plans: DataFrame) -> DataFrame:
    """Periods on a paid plan, with a known customer."""
    return periods.where(F.col("customer_id").isNotNull()).join(
        F.broadcast(paid_plan_ids(plans)), "plan_id", "left_semi")


def customer_paid_cohort(periods: DataFrame, plans: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer with a paid period: the first one by start, then id."""
    paid = paid_periods(periods, plans).where(F.col("period_start_timestamp").isNotNull())
    first = paid.groupBy("customer_id").agg(F.min(F.struct(
        F.col("period_start_timestamp").alias("s"), F.col("subscription_period_id").alias("id"),
        F.col("plan_id").alias("p"))).alias("__f"))
    cust = customers.select("customer_id", "signup_timestamp", *SEGMENTS)
    return first.join(cust, "customer_id").select(
        "customer_id",
        F.col("__f.s").alias("first_paid_at"),
        F.trunc(F.col("__f.s").cast("date"), "month").alias("paid_cohort_month"),
        F.col("__f.p").alias("initial_paid_plan_id"),
        F.col("__f.id").alias("first_paid_period_id"),
        "signup_timestamp", *SEGMENTS,
    )


def by_customer(cohort: DataFrame) -> DataFrame:
    """Known customers, placed as joins by customer need them."""
    return cohort.where(F.col("customer_id").isNotNull()).repartition("customer_id")


def cohort_month_spine(cohort: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Customer x month from the paid cohort month through the cutoff month.

    Customers are shuffled before they get their months, as each has many.
    """
    c = by_customer(cohort).crossJoin(one_row(cutoff.select("data_through_date")))
    return month_spine(c, "paid_cohort_month", "data_through_date").drop("data_through_date")


def month_bounds(df: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Adds month start/next-month instants and the closing bound least(next month, X)."""
    c = df.crossJoin(one_row(cutoff.select("data_through_exclusive")))
    return (c.withColumn("__month_at", F.to_timestamp("month_start"))
            .withColumn("__next_at", F.to_timestamp(F.add_months("month_start", 1)))
            .withColumn("__close_at", F.least(F.col("__next_at"), F.col("data_through_exclusive"))))


def opening_closing(points: DataFrame, periods: DataFrame, plans: DataFrame) -> DataFrame:
    """Paid period active at month start, and the one active just before the closing bound."""
    paid = paid_periods(periods, plans)
    opened = interval_asof_join(points, paid, "customer_id", F.col("__month_at"),
                                start="period_start_timestamp", end="period_end_timestamp",
                                interval_id="subscription_period_id", take=["plan_id"], side="at",
                                prefix="opening_")
    closed = interval_asof_join(opened, paid, "customer_id", F.col("__close_at"),
                                start="period_start_timestamp", end="period_end_timestamp",
                                interval_id="subscription_period_id", take=["plan_id"], side="before",
                                prefix="closing_")
    return closed.withColumnRenamed("opening_subscription_period_id", "opening_period_id") \
        .withColumnRenamed("closing_subscription_period_id", "closing_period_id")


def tenure_band(months):
    return (F.when(months < 3, "0-2 months").when(months < 6, "3-5 months")
            .when(months < 12, "6-11 months").otherwise("12+ months"))


def monthly_subscription_state(cohort: DataFrame, periods: DataFrame, plans: DataFrame,
                               cutoff: DataFrame) -> DataFrame:
    spine = month_bounds(cohort_month_spine(cohort, cutoff), cutoff)
    state = opening_closing(spine, periods, plans)
    paid = paid_periods(periods, plans)
    ends = paid.where(F.col("period_end_timestamp").isNotNull()).groupBy(
        "customer_id", F.trunc(F.col("period_end_timestamp").cast("date"), "month").alias("month_start")).agg(
        F.count_if(F.col("end_reason").isin(CHURN_REASONS)).alias("__churn_ends"),
        F.count_if(F.col("end_reason") == "upgrade").alias("__up"),
        F.count_if(F.col("end_reason") == "downgrade").alias("__down"))
    react = reactivation_events(periods, paid_plan_ids(plans)).groupBy(
        "customer_id", F.trunc(F.col("reactivated_at").cast("date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("__react"))
    counts = ["__churn_ends", "__up", "__down", "__react"]
    months = ends.unionByName(react, allowMissingColumns=True).groupBy("customer_id", "month_start").agg(*[F.sum(c).alias(c) for c in counts])
    # One row a customer, so that their months stay where they are.
    changes = months.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("month_start", F.struct(*counts)))).alias("__changes"))
    j = state.join(changes, "customer_id", "left").withColumn("__of_month", F.col("__changes")[F.col("month_start")]).select("*", "__of_month.*")
    tenure = F.months_between("month_start", "paid_cohort_month").cast("int")
    opening_paid = F.col("opening_period_id").isNotNull()
    return j.select(
        "customer_id", "month_start", "paid_cohort_month",
        F.col("opening_plan_id"), F.col("closing_plan_id"),
        opening_paid.alias("is_opening_paid"),
        F.col("closing_period_id").isNotNull().alias("is_closing_paid"),
        (opening_paid & (F.coalesce(F.col("__churn_ends"), F.lit(0)) > 0)).alias("is_churned"),
        F.coalesce(F.col("__up"), F.lit(0)).cast("bigint").alias("upgrade_events"),
        F.coalesce(F.col("__down"), F.lit(0)).cast("bigint").alias("downgrade_events"),
        F.coalesce(F.col("__react"), F.lit(0)).cast("bigint").alias("reactivation_events"),
        (F.col("__next_at") <= F.col("data_through_exclusive")).alias("is_complete_month"),
        tenure.alias("paid_tenure_months"),
        tenure_band(tenure).alias("paid_tenure_band"),
        *SEGMENTS,
    )


def service_cost_monthly(periods: DataFrame, plans: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Plan variable cost prorated over period-month overlaps up to X (Free included)."""
    pl = F.broadcast(plans.select("plan_id", F.col("estimated_monthly_variable_cost").alias("__rate")))
    per = periods.where(F.col("customer_id").isNotNull()).join(pl, "plan_id") \
        .crossJoin(one_row(cutoff.select("data_through_exclusive")))
    return prorate_intervals(per, "__rate", "period_start_timestamp", "period_end_timestamp", None,
                             F.col("data_through_exclusive"), ["customer_id"], "prorated_service_cost")


def monthly_contribution(periods: DataFrame, payments: DataFrame, plans: DataFrame,
                         cutoff: DataFrame) -> DataFrame:
    priced = impute_payments(payments, periods, plans)
    pay = priced.groupBy("customer_id", F.trunc(F.col("payment_timestamp").cast("date"), "month").alias("month_start")).agg(
        F.sum("amount").alias("reported_net_revenue"),
        F.sum(F.when(F.col("payment_type").isin("initial", "renewal", "retry"), F.col("effective_amount")))
        .alias("effective_charge_revenue"),
        F.sum(F.when(F.col("payment_type") == "refund", F.col("effective_amount"))).alias("effective_refund_amount"),
        F.sum("effective_amount").alias("effective_net_revenue"),
        F.count_if(F.col("amount").isNull()).alias("imputed_amount_events"),
        F.count(F.lit(1)).alias("succeeded_payment_events"),
    )
    cost = service_cost_monthly(periods, plans, cutoff)
    j = pay.join(cost, ["customer_id", "month_start"], "full")
    money = "decimal(20,2)"

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast(money)

    return j.select(
        "customer_id", "month_start",
        z("reported_net_revenue").alias("reported_net_revenue"),
        z("effective_charge_revenue").alias("effective_charge_revenue"),
        z("effective_refund_amount").alias("effective_refund_amount"),
        z("effective_net_revenue").alias("effective_net_revenue"),
        z("prorated_service_cost").alias("prorated_service_cost"),
        (z("effective_net_revenue") - z("prorated_service_cost")).cast(money).alias("realized_contribution"),
        F.coalesce(F.col("imputed_amount_events"), F.lit(0)).cast("bigint").alias("imputed_amount_events"),
        F.coalesce(F.col("succeeded_payment_events"), F.lit(0)).cast("bigint").alias("succeeded_payment_events"),
    )


def clv_checkpoints(cohort: DataFrame, periods: DataFrame, plans: DataFrame, cutoff: DataFrame,
                    months: int = 12) -> DataFrame:
    points = anniversary_checkpoints(
        by_customer(cohort.select("customer_id", "first_paid_at", "initial_paid_plan_id", "paid_cohort_month",
                                  "initial_acquisition_channel")), "first_paid_at", months)
    points = points.crossJoin(one_row(cutoff.select("data_through_exclusive")))
    active = interval_asof_join(points, paid_periods(periods, plans),
                                "customer_id", F.col("checkpoint_at"), start="period_start_timestamp",
                                end="period_end_timestamp", interval_id="subscription_period_id",
                                take=["plan_id"], side="at", prefix="active_")
    pl = F.broadcast(plans.select(F.col("plan_id").alias("active_plan_id"),
                                  (F.col("monthly_price") - F.col("estimated_monthly_variable_cost"))
                                  .cast("decimal(11,2)").alias("__margin")))
    j = active.join(pl, "active_plan_id", "left")
    retained = F.col("active_subscription_period_id").isNotNull()
    return j.select(
        "customer_id", "month_number", "checkpoint_at",
        (F.col("checkpoint_at") <= F.col("data_through_exclusive")).alias("is_mature"),
        "active_plan_id", retained.alias("is_retained"),
        F.when(retained, F.col("__margin")).alias("standard_contribution_margin"),
        "initial_paid_plan_id", "paid_cohort_month", "initial_acquisition_channel",
    )


def payment_recovery_episodes(payments: DataFrame, periods: DataFrame) -> DataFrame:
    ep = billing_episodes(payments)
    keys = ["subscription_period_id", "episode_number"]
    start = F.col("payment_type").isin("initial", "renewal")
    failed = F.col("payment_status") == "failed"
    summary = ep.groupBy(*keys).agg(
        F.min("customer_id").alias("customer_id"),
        F.min(F.when(start, F.struct(F.col("payment_timestamp").alias("t"), F.col("payment_type").alias("ty"))))
        .alias("__start"),
        F.min(F.when(failed, F.col("payment_timestamp"))).alias("first_failed_at"),
        F.count_if(failed).alias("failed_attempt_count"),
    ).where(F.col("first_failed_at").isNotNull())
    succ = ep.where(F.col("payment_status") == "succeeded").select(*keys, F.col("payment_timestamp").alias("__ok_at"))
    rec = summary.select(*keys, "first_failed_at").join(succ, keys).where(F.col("__ok_at") >= F.col("first_failed_at")) \
        .groupBy(*keys).agg(F.min("__ok_at").alias("recovered_at"))
    per = periods.select("subscription_period_id", "plan_id")
    j = summary.join(per, "subscription_period_id").join(rec, keys, "left")
    hours = (F.unix_micros("recovered_at") - F.unix_micros("first_failed_at")) / F.lit(3_600_000_000.0)
    within = F.coalesce(F.col("recovered_at") <= F.col("first_failed_at") + F.expr(f"INTERVAL {RECOVERY_DAYS} DAYS"),
                        F.lit(False))
    return j.select(
        F.concat_ws(":", "subscription_period_id", F.col("episode_number").cast("string")).alias("payment_episode_id"),
        "subscription_period_id", "customer_id", "plan_id",
        F.col("__start.ty").alias("starting_payment_type"),
        F.col("__start.t").alias("episode_started_at"),
        "first_failed_at", F.col("failed_attempt_count").cast("bigint").alias("failed_attempt_count"),
        "recovered_at", hours.cast("double").alias("recovery_hours"),
        within.alias("recovered_within_7_days"),
    )


def window_bounds(window_id):
    """Quarter start and exclusive end from a ``YYYY_Qn`` window id."""
    year = F.substring(window_id, 1, 4).cast("int")
    quarter = F.substring(window_id, 7, 1).cast("int")
    start = F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))
    return start, F.add_months(start, 3)


def assignment_outcomes(assignments: DataFrame, campaigns: DataFrame, customers: DataFrame,
                        periods: DataFrame, payments: DataFrame, plans: DataFrame,
                        cutoff: DataFrame) -> DataFrame:
    camp = campaigns.select("campaign_id", "primary_conversion_event")
    a = resolve_identity(assignments.join(camp, "campaign_id"),
                         customers.select("customer_id", "prospect_key", "signup_timestamp"))
    a = a.select("assignment_id", "campaign_id", "measurement_window_id", "assignment_arm", "assigned_at",
                 "first_exposed_at", "primary_conversion_event", "resolved_customer_id", "prospect_signup_at")

    paid_starts = paid_periods(periods, plans).select("customer_id", "period_start_timestamp")
    nxt = next_event_join(a, "assignment_id", "resolved_customer_id", "assigned_at", paid_starts,
                          "customer_id", "period_start_timestamp", "__next_paid")

    priced = impute_payments(payments, periods, plans).select(
        F.col("customer_id").alias("__pc"), F.col("payment_timestamp").alias("__pt"),
        "effective_amount", "is_imputed")
    value = range_window_aggregate(
        a, "assignment_id", "resolved_customer_id", "assigned_at", priced, "__pc", "__pt",
        F.expr("INTERVAL 0 DAYS"), F.expr(f"INTERVAL {VALUE_DAYS} DAYS"),
        [F.sum("effective_amount").alias("__rev"), F.count_if(F.col("is_imputed")).alias("__imp")])

    x = one_row(cutoff.select("data_through_exclusive"))
    cost = assignment_value_cost(a, periods, plans, x)

    j = (a.join(nxt, "assignment_id", "left").join(value, "assignment_id", "left")
         .join(cost, "assignment_id", "left").crossJoin(x))
    conversion_at = (F.when(F.col("primary_conversion_event") == "registration", F.col("prospect_signup_at"))
                     .when(F.col("primary_conversion_event") == "first_paid_start", F.col("__next_paid")))
    conv_end = F.col("assigned_at") + F.expr(f"INTERVAL {CONVERSION_DAYS} DAYS")
    value_end = F.col("assigned_at") + F.expr(f"INTERVAL {VALUE_DAYS} DAYS")
    mature_90 = value_end <= F.col("data_through_exclusive")
    rev = F.coalesce(F.col("__rev"), F.lit(0)).cast("decimal(20,2)")
    cst = F.coalesce(F.col("__cost"), F.lit(0)).cast("decimal(20,2)")
    w_start, w_end = window_bounds(F.col("measurement_window_id"))
    x_ts = F.col("data_through_exclusive")
    return j.select(
        "assignment_id", "campaign_id", "measurement_window_id", "assignment_arm", "resolved_customer_id",
        conversion_at.alias("conversion_at"),
        F.coalesce((conversion_at >= F.col("assigned_at")) & (conversion_at < conv_end), F.lit(False))
        .alias("is_converted_30d"),
        F.col("first_exposed_at").isNotNull().alias("is_exposed"),
        (conv_end <= x_ts).alias("is_mature_30d"),
        mature_90.alias("is_mature_90d"),
        F.when(mature_90, rev).alias("effective_net_revenue_90d"),
        F.when(mature_90, cst).alias("prorated_service_cost_90d"),
        F.when(mature_90, (rev - cst).cast("decimal(20,2)")).alias("realized_contribution_90d"),
        F.when(mature_90, F.coalesce(F.col("__imp"), F.lit(0)).cast("bigint")).alias("imputed_amount_events_90d"),
        w_start.alias("measurement_window_start"),
        w_end.alias("measurement_window_end_exclusive"),
        (F.to_timestamp(F.date_add(w_end, CONVERSION_DAYS)) <= x_ts).alias("is_measurement_window_final_30d"),
        (F.to_timestamp(F.date_add(w_end, VALUE_DAYS)) <= x_ts).alias("is_measurement_window_final_90d"),
    )


def assignment_value_cost(anchors: DataFrame, periods: DataFrame, plans: DataFrame, x: DataFrame) -> DataFrame:
    """Service cost of the resolved customer's periods inside each assignment's 90-day window.

    Periods are clipped to ``[assigned_at, least(assigned_at + 90 days, X))``
    and prorated by calendar month; the window total is rounded once.
    """
    pl = F.broadcast(plans.select("plan_id", F.col("estimated_monthly_variable_cost").alias("__rate")))
    per = periods.where(F.col("customer_id").isNotNull()).join(pl, "plan_id").select(
        F.col("customer_id").alias("__c"), "period_start_timestamp", "period_end_timestamp", "__rate")
    a = anchors.where(F.col("resolved_customer_id").isNotNull() & F.col("assigned_at").isNotNull()) \
        .select("assignment_id", "resolved_customer_id", "assigned_at").crossJoin(x)
    hi = F.least(F.col("assigned_at") + F.expr(f"INTERVAL {VALUE_DAYS} DAYS"), F.col("data_through_exclusive"))
    pairs = a.join(per, (F.col("resolved_customer_id") == F.col("__c"))
                   & (F.col("period_start_timestamp") < hi)
                   & (F.coalesce(F.col("period_end_timestamp"), hi) > F.col("assigned_at")))
    pairs = pairs.withColumn("__hi", hi)
    return prorate_intervals(pairs, "__rate", "period_start_timestamp", "period_end_timestamp",
                             F.col("assigned_at"), F.col("__hi"), ["assignment_id"], "__cost", month=None)


#: Models that several others or several reports read, in the order of their references.
SHARED_MODELS = ("customer_paid_cohort", "clv_checkpoints")


class BaseModels:
    """Lazily built base models over one set of typed tables.

    ``store``, when given, is called as ``store(name, df)`` for each of the
    ``SHARED_MODELS`` and returns the frame to use from then on.
    """

    def __init__(self, typed: TypedModels, store=None):
        self.t = typed
        self.store = store
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            model = self._build(name)
            self._built[name] = self.store(name, model) if self.store is not None and name in SHARED_MODELS else model
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        t = self.t
        cutoff = t["reporting_cutoff"]
        if name == "customer_paid_cohort":
            return customer_paid_cohort(t["fact_subscription_period"], t["dim_plan"], t["dim_customer"])
        if name == "monthly_subscription_state":
            return monthly_subscription_state(self["customer_paid_cohort"], t["fact_subscription_period"],
                                              t["dim_plan"], cutoff)
        if name == "monthly_contribution":
            return monthly_contribution(t["fact_subscription_period"], t["fact_payment"], t["dim_plan"], cutoff)
        if name == "clv_checkpoints":
            return clv_checkpoints(self["customer_paid_cohort"], t["fact_subscription_period"], t["dim_plan"], cutoff)
        if name == "payment_recovery_episodes":
            return payment_recovery_episodes(t["fact_payment"], t["fact_subscription_period"])
        if name == "assignment_outcomes":
            return assignment_outcomes(t["fact_campaign_assignment"], t["dim_campaign"], t["dim_customer"],
                                       t["fact_subscription_period"], t["fact_payment"], t["dim_plan"], cutoff)
        raise KeyError(name)
