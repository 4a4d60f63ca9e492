"""Boundary cases of the temporal operators, on small typed rows built here."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tarnlake.operators import temporal as E
from tarnlake.plans import models as FM

PLANS = [(1, "Free", Decimal("0.00"), Decimal("0.50"), False), (2, "Pro", Decimal("20.00"), Decimal("4.00"), True),
         (3, "Master", Decimal("60.00"), Decimal("25.00"), True)]
PLAN_SCHEMA = ("plan_id smallint, plan_name string, monthly_price decimal(10,2), "
               "estimated_monthly_variable_cost decimal(10,2), is_paid_plan boolean")
PERIOD_SCHEMA = ("subscription_period_id string, customer_id bigint, plan_id smallint, "
                 "period_start_timestamp timestamp, period_end_timestamp timestamp, end_reason string")


def ts(s):
    return datetime.fromisoformat(s)


def plans(spark):
    return spark.createDataFrame(PLANS, PLAN_SCHEMA)


def cutoff(spark, day="2024-06-30"):
    return spark.createDataFrame([(day,)], "d string").select(
        F.col("d").cast("date").alias("data_through_date"),
        F.to_timestamp(F.date_add(F.col("d").cast("date"), 1)).alias("data_through_exclusive"))


def test_anniversaries_clamp_to_month_end_and_keep_time(spark):
    df = spark.createDataFrame([(1, ts("2024-01-31 10:00:00"))], "customer_id bigint, first_paid_at timestamp")
    got = [str(r.checkpoint_at) for r in E.anniversary_checkpoints(df, "first_paid_at", 3).orderBy("month_number").collect()]
    assert got == ["2024-02-29 10:00:00", "2024-03-31 10:00:00", "2024-04-30 10:00:00"]


def test_month_spine_is_empty_when_start_is_later(spark):
    df = spark.createDataFrame([(1, "2024-05-10", "2024-03-01"), (2, "2024-01-15", "2024-03-02")],
                               "id int, s string, e string")
    out = E.month_spine(df, F.col("s").cast("date"), F.col("e").cast("date"))
    assert [(r.id, str(r.month_start)) for r in out.orderBy("id", "month_start").collect()] == [
        (2, "2024-01-01"), (2, "2024-02-01"), (2, "2024-03-01")]


def prorate(spark, rows, x="2024-12-31"):
    periods = spark.createDataFrame(rows, PERIOD_SCHEMA)
    return {(r.customer_id, str(r.month_start)): r.prorated_service_cost
            for r in FM.service_cost_monthly(periods, plans(spark), cutoff(spark, x)).collect()}


def test_prorated_cost_is_exact_and_rounded_once(spark):
    got = prorate(spark, [("a", 1, 2, ts("2024-02-01 00:00:00"), ts("2024-02-16 00:00:00"), "cancellation")])
    assert got == {(1, "2024-02-01"): Decimal("2.07")}
    got = prorate(spark, [("a", 1, 2, ts("2024-01-01 00:00:00"), ts("2024-01-16 00:00:00"), "upgrade"),
                          ("b", 1, 3, ts("2024-01-16 00:00:00"), ts("2024-02-01 00:00:00"), "cancellation")])
    assert got == {(1, "2024-01-01"): Decimal("14.84")}


def test_half_cent_rounds_up(spark):
    tiny = spark.createDataFrame([(9, "Tiny", Decimal("1.00"), Decimal("0.01"), True)], PLAN_SCHEMA)
    periods = spark.createDataFrame([("a", 1, 9, ts("2024-04-01 00:00:00"), ts("2024-04-16 00:00:00"), "cancellation")],
                                    PERIOD_SCHEMA)
    row = FM.service_cost_monthly(periods, tiny, cutoff(spark)).first()
    assert row.prorated_service_cost == Decimal("0.01")


def test_open_periods_are_cut_at_the_cutoff(spark):
    got = prorate(spark, [("a", 1, 2, ts("2024-06-16 00:00:00"), None, None)], x="2024-06-30")
    assert got == {(1, "2024-06-01"): Decimal("2.00")}


def test_reactivation_needs_a_gap_after_cancellation(spark):
    periods = spark.createDataFrame([
        ("a", 1, 2, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"), "cancellation"),
        ("b", 1, 2, ts("2024-02-01 00:00:00"), ts("2024-03-01 00:00:00"), "cancellation"),
        ("c", 1, 3, ts("2024-03-05 00:00:00"), None, None),
        ("d", 2, 1, ts("2024-01-01 00:00:00"), ts("2024-01-10 00:00:00"), "cancellation"),
        ("e", 2, 2, ts("2024-01-11 00:00:00"), None, None),
    ], PERIOD_SCHEMA)
    out = E.reactivation_events(periods, FM.paid_plan_ids(plans(spark)))
    assert sorted((r.subscription_period_id, r.previous_period_id) for r in out.collect()) == [("c", "b"), ("e", "d")]


def state(spark, rows, x="2024-06-30"):
    periods = spark.createDataFrame(rows, PERIOD_SCHEMA)
    customers = spark.createDataFrame([(c, ts("2024-01-01 00:00:00"), "organic", None, "CA", "beginner")
                                       for c in sorted({r[1] for r in rows})],
                                      "customer_id bigint, signup_timestamp timestamp, initial_acquisition_channel string, "
                                      "first_campaign_id int, state string, experience_level string")
    cohort = FM.customer_paid_cohort(periods, plans(spark), customers)
    return {str(r.month_start): r for r in FM.monthly_subscription_state(cohort, periods, plans(spark),
                                                                          cutoff(spark, x)).collect()}


def test_churn_in_the_month_of_cancellation(spark):
    s = state(spark, [("a", 1, 2, ts("2024-01-10 00:00:00"), ts("2024-03-15 00:00:00"), "cancellation")], "2024-03-31")
    jan, feb, mar = s["2024-01-01"], s["2024-02-01"], s["2024-03-01"]
    assert (jan.is_opening_paid, jan.is_closing_paid, jan.is_churned) == (False, True, False)
    assert (feb.is_opening_paid, feb.is_closing_paid, feb.is_churned) == (True, True, False)
    assert (mar.is_opening_paid, mar.is_closing_paid, mar.is_churned) == (True, False, True)
    assert jan.paid_tenure_band == "0-2 months" and mar.is_complete_month


def test_cancellation_at_midnight_on_the_first_is_churn_in_neither_month(spark):
    s = state(spark, [("a", 1, 2, ts("2024-01-10 00:00:00"), ts("2024-03-01 00:00:00"), "cancellation")], "2024-03-31")
    assert s["2024-02-01"].is_closing_paid and not s["2024-02-01"].is_churned
    assert not s["2024-03-01"].is_opening_paid and not s["2024-03-01"].is_churned


def test_recovery_window_is_inclusive_of_seven_days(spark):
    schema = ("payment_id string, subscription_period_id string, customer_id bigint, payment_timestamp timestamp, "
              "amount decimal(10,2), payment_type string, payment_status string, attempt_number int")
    periods = spark.createDataFrame([("p", 1, 2, ts("2023-12-01 00:00:00"), None, None)], PERIOD_SCHEMA)

    def episode(success_at):
        pays = spark.createDataFrame([
            ("x1", "p", 1, ts("2024-01-01 00:00:00"), Decimal("20.00"), "renewal", "failed", 1),
            ("x2", "p", 1, ts("2024-01-03 00:00:00"), Decimal("20.00"), "retry", "failed", 2),
            ("x3", "p", 1, ts(success_at), Decimal("20.00"), "retry", "succeeded", 3)], schema)
        return FM.payment_recovery_episodes(pays, periods).first()

    on_time = episode("2024-01-08 00:00:00")
    assert on_time.failed_attempt_count == 2 and on_time.recovery_hours == 168.0 and on_time.recovered_within_7_days
    late = episode("2024-01-08 00:00:00.000001")
    assert late.recovered_at is not None and not late.recovered_within_7_days


def test_billing_episodes_number_by_start_markers(spark):
    schema = ("payment_id string, subscription_period_id string, payment_timestamp timestamp, payment_type string, "
              "attempt_number int")
    pays = spark.createDataFrame([
        ("r0", "p", ts("2024-01-01 00:00:00"), "retry", 1),
        ("i1", "p", ts("2024-01-02 00:00:00"), "initial", 1),
        ("r1", "p", ts("2024-01-03 00:00:00"), "retry", 2),
        ("f1", "p", ts("2024-01-04 00:00:00"), "refund", 1),
        ("n2", "p", ts("2024-02-02 00:00:00"), "renewal", 1),
        ("z", None, ts("2024-02-02 00:00:00"), "renewal", 1)], schema)
    got = {r.payment_id: r.episode_number for r in E.billing_episodes(pays).collect()}
    assert got == {"i1": 1, "r1": 1, "n2": 2}


def test_identity_prefers_own_id_and_earliest_prospect_signup(spark):
    asg = spark.createDataFrame([("a1", "pk1", None), ("a2", "pk1", 7), ("a3", None, None), ("a4", "pk9", None)],
                                "assignment_id string, prospect_key string, customer_id bigint")
    cust = spark.createDataFrame([(5, "pk1", ts("2024-02-01 00:00:00")), (4, "pk1", ts("2024-03-01 00:00:00")),
                                  (6, "pk1", None)], "customer_id bigint, prospect_key string, signup_timestamp timestamp")
    got = {r.assignment_id: (r.resolved_customer_id, r.prospect_customer_id)
           for r in E.resolve_identity(asg, cust).collect()}
    assert got == {"a1": (5, 5), "a2": (7, 5), "a3": (None, None), "a4": (None, None)}


def test_payments_are_priced_only_when_missing(spark):
    schema = ("payment_id string, subscription_period_id string, customer_id bigint, payment_timestamp timestamp, "
              "amount decimal(10,2), payment_type string, payment_status string")
    periods = spark.createDataFrame([("p", 1, 3, ts("2024-01-01 00:00:00"), None, None)], PERIOD_SCHEMA)
    pays = spark.createDataFrame([
        ("a", "p", 1, ts("2024-01-01 00:00:00"), None, "renewal", "succeeded"),
        ("b", "p", 1, ts("2024-01-02 00:00:00"), None, "refund", "succeeded"),
        ("c", "p", 1, ts("2024-01-03 00:00:00"), Decimal("-5.00"), "refund", "succeeded"),
        ("d", "p", 1, ts("2024-01-04 00:00:00"), None, None, "succeeded"),
        ("e", "p", 1, ts("2024-01-05 00:00:00"), None, "renewal", "failed"),
        ("f", "q", 1, ts("2024-01-05 00:00:00"), None, "renewal", "succeeded")], schema)
    got = {r.payment_id: (r.effective_amount, r.is_imputed) for r in E.impute_payments(pays, periods, plans(spark)).collect()}
    assert got == {"a": (Decimal("60.00"), True), "b": (Decimal("-60.00"), True), "c": (Decimal("-5.00"), False),
                   "d": (None, False)}


def test_window_bounds_and_finality(spark):
    df = spark.createDataFrame([("2024_Q1",), ("2024_Q4",)], "w string")
    s, e = FM.window_bounds(F.col("w"))
    rows = df.select(s.cast("string").alias("s"), e.cast("string").alias("e")).collect()
    assert [(r.s, r.e) for r in rows] == [("2024-01-01", "2024-04-01"), ("2024-10-01", "2025-01-01")]


def test_interval_lookup_neither_multiplies_nor_shuffles_points_again(spark):
    """Ties go to the latest start, then the lowest id; a second lookup finds the points where the first left them."""
    intervals = spark.sql("""SELECT * FROM VALUES (1L, 'b', 10, TIMESTAMP'2026-01-01', NULL), (1L, 'a', 20, TIMESTAMP'2026-01-01', NULL),
        (1L, 'c', 30, TIMESTAMP'2026-02-01', TIMESTAMP'2026-03-01') AS t(customer, id, plan, s, e)""").repartition(3)
    points = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP'2026-01-15'), (1L, TIMESTAMP'2026-02-01'), (1L, TIMESTAMP'2026-03-01'),
        (1L, TIMESTAMP'2025-12-31'), (2L, TIMESTAMP'2026-01-15'), (NULL, TIMESTAMP'2026-01-15') AS t(customer, t)""").repartition(3)
    opened = E.interval_asof_join(points, intervals, "customer", F.col("t"), start="s", end="e", interval_id="id", take=["plan"], prefix="open_")
    both = E.interval_asof_join(opened, intervals, "customer", F.col("t"), start="s", end="e", interval_id="id", take=[], side="before", prefix="close_")
    assert {(r.customer, str(r.t)[:10], r.open_id, r.open_plan, r.close_id) for r in both.collect()} == {
        (1, "2026-01-15", "a", 20, "a"), (1, "2026-02-01", "c", 30, "a"), (1, "2026-03-01", "a", 20, "c"),
        (1, "2025-12-31", None, None, None), (2, "2026-01-15", None, None, None), (None, "2026-01-15", None, None, None)}
    assert "Window" not in both._jdf.queryExecution().optimizedPlan().toString()
