"""Experiment readout, churn risk, restated figures and lost values, on small tables with figures worked out by hand."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnlake.plans import churn, jobs, restatement
from tarnlake.plans import quality as Q
from tarnlake.plans.experiments import campaign_experiment_readout
from tarnlake.plans.typed import CONFORMERS, TypedModels
from test_quality import empty_staging, staging

OUTCOME = ("campaign_id int, measurement_window_id string, assignment_arm string, is_mature_30d boolean, is_converted_30d boolean, "
           "is_mature_90d boolean, realized_contribution_90d decimal(20,2), is_measurement_window_final_30d boolean, is_measurement_window_final_90d boolean")


def people(window, arm, converted, count, values=(), campaign=1, final=(True, True)):
    return [(campaign, window, arm, True, i < converted, i < len(values), Decimal(values[i]) if i < len(values) else None, *final) for i in range(count)]


def test_experiment_readout(spark):
    rows = people("a", "treatment", 20, 100, (10, 14, 12)) + people("a", "holdout", 5, 50, (3, 5))
    rows += people("b", "treatment", 1, 4, (7,)) + people("b", "holdout", 0, 1, (2,)) + people("c", "treatment", 1, 9)
    rows += people("d", "treatment", 1, 2, (1, 2), 2, (False, False)) + people("d", "holdout", 1, 2, (1, 2), 2, (False, False))
    campaigns = spark.createDataFrame([(1, Decimal("0.6000")), (2, None)], "campaign_id int, default_treatment_share decimal(5,4)")
    got = {r.measurement_window_id: tuple(r)[2:] for r in campaign_experiment_readout(spark.createDataFrame(rows, OUTCOME), campaigns).collect()}
    gain = 1.959964 * (4 / 3 + 2 / 2) ** 0.5
    assert got["a"] == pytest.approx((0.1, -0.0143, 0.2143, 8, 8 - gain, 8 + gain, 2 / 3, 0.6, (2 / 3 - 0.6) / (0.24 / 150) ** 0.5), abs=5e-5)
    assert got["b"][:7] == (0.25, None, None, 5.0, None, None, 0.8)
    assert got["c"] == (None,) * 7 + (0.6, None)
    assert got["d"] == (None,) * 6 + (0.5, None, None)


STATE = ("customer_id bigint, month_start date, opening_plan_id smallint, closing_plan_id smallint, is_opening_paid boolean, is_closing_paid boolean, "
         "is_churned boolean, is_complete_month boolean, paid_tenure_months int")


def test_churn_risk_learns_from_earlier_months_only(spark):
    draw, rows = np.random.default_rng(1), []
    months = [date(2025, m, 1) for m in range(1, 10)]
    for month in months:
        for i in range(1200):
            plan, complete = 2 + i % 2, month != months[-1]
            left = bool(draw.random() < (0.04, 0.2)[plan - 2]) and complete
            rows.append((i, month, plan, None if left else plan, True, not left, left, complete, i % 14))
    state = spark.createDataFrame(rows, STATE)
    scored = churn.churn_risk(state).collect()
    assert len(scored) == len({r.customer_id for r in scored}) == 1200
    rates = {plan: np.mean([r.churn_probability for r in scored if r.plan_id == plan]) for plan in (2, 3)}
    assert rates[2] < 0.09 and rates[3] > 0.14
    recent = np.mean([r[6] for r in rows if date(2025, 3, 1) <= r[1] < months[-1]])
    assert np.mean([r.churn_probability for r in scored]) == pytest.approx(recent, rel=0.25)
    model, everyone = churn.held_out_loss(churn.opening_customers(state))
    assert model <= 1.02 * everyone
    # What happens in the month itself is not seen when its customers are judged.
    swapped = state.withColumn("is_churned", F.when(F.col("month_start") == "2025-08-01", F.col("customer_id") % 2 == 0).otherwise(F.col("is_churned")))
    assert churn.held_out_loss(churn.opening_customers(swapped))[0] > model
    assert churn.churn_risk(state.limit(0)).count() == 0


def test_late_delivery_shows_in_its_month(spark):
    kind = "month_start date, measure string, value decimal(20,2)"
    before = spark.createDataFrame([(date(2025, 1, 1), "x", Decimal(5)), (date(2025, 2, 1), "x", Decimal(7)), (date(2025, 3, 1), "x", Decimal(1))], kind)
    after = spark.createDataFrame([(date(2025, 1, 1), "x", Decimal(5)), (date(2025, 2, 1), "x", Decimal(9)), (date(2025, 2, 1), "y", Decimal(2))], kind)
    cutoff = spark.sql("SELECT timestamp'2025-03-01 00:00:00' AS data_through_exclusive")
    got = {(r.month_start.month, r.measure): tuple(map(int, r[2:])) for r in restatement.reporting_restatement(before, after, cutoff).collect()}
    assert got == {(1, "x"): (5, 5, 0), (2, "x"): (7, 9, 2), (2, "y"): (0, 2, 2)}


def test_monthly_figures_are_the_sums_of_their_reports(spark, small):
    snap = jobs.snapshot(spark, small)
    got = restatement.monthly_figures(snap.report).groupBy("measure").agg(F.sum("value").alias("value")).collect()
    sums = {r.measure: r.value for r in got}
    assert len(sums) == 7
    assert sums["realized_contribution"] == snap.report("customer_value").agg(F.sum("realized_contribution")).first()[0]
    assert sums["new_paid_customers"] == snap["customer_paid_cohort"].count()


def test_lost_values(spark):
    stg = empty_staging(spark)
    stg["dim_campaign"] = staging(spark, "dim_campaign", [{"_raw_row_id": "1", "campaign_id": "101", "active_start_date": "2025-13-01"}])
    stg["dim_customer"] = staging(spark, "dim_customer", [
        {"_raw_row_id": "2", "customer_id": "5", "initial_acquisition_channel": "referral", "first_campaign_id": "9", "signup_timestamp": "soon"},
        {"_raw_row_id": "3", "customer_id": "6", "initial_acquisition_channel": " Organic ", "first_campaign_id": "101.0", "email": ""}])
    stg["fact_payment"] = staging(spark, "fact_payment", [
        {"_raw_row_id": "4", "payment_id": "p", "amount": "n/a", "subscription_period_id": "gone", "attempt_number": "1.0"}])
    # An end without its reason is dropped by a rule across columns, so it is not lost here.
    stg["fact_subscription_period"] = staging(spark, "fact_subscription_period", [
        {"_raw_row_id": "5", "subscription_period_id": "s", "period_end_timestamp": "2025-01-01 00:00:00+00:00"}])
    stg["fact_campaign_assignment"] = staging(spark, "fact_campaign_assignment", [
        {"_raw_row_id": "6", "assignment_id": "a", "campaign_id": "9999"}, {"_raw_row_id": "7", "assignment_id": "b", "campaign_id": "x9"},
        {"_raw_row_id": "8", "assignment_id": "c", "campaign_id": "99999999999"}])
    got = {(r.raw_row_id, r.column_name, r.issue_code, r.raw_value, r.is_selected_delivery) for r in Q.dq_lost_values(stg, TypedModels(stg)).collect()}
    assert got == {
        ("1", "active_start_date", "invalid_date", "2025-13-01", True), ("2", "initial_acquisition_channel", "invalid_category", "referral", True),
        ("2", "first_campaign_id", "unknown_reference", "9", True), ("2", "signup_timestamp", "invalid_timestamp", "soon", True),
        ("4", "subscription_period_id", "unknown_reference", "gone", True), ("4", "attempt_number", "invalid_numeric", "1.0", True),
        ("7", "campaign_id", "invalid_numeric", "x9", True)}


def test_lost_values_conform_like_the_typed_tables(spark, small):
    across = {"period_end_timestamp", "end_reason", "first_exposed_at", "primary_conversion_event"}
    for table, columns in Q.conforming().items():
        rows = jobs.snapshot(spark, small).staging[table]
        names = [c for c in columns if c not in across and c != "_generated_for_date"]
        assert rows.agg(*(F.count(columns[c][1]) for c in names)).first()[:] == CONFORMERS[table](rows).agg(*map(F.count, names)).first()[:]
        assert set(rows.columns) > set(columns)
