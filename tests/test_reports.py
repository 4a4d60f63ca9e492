"""Report and measure arithmetic on small report rows built here."""

from pyspark.sql import functions as F

from tarnlake.operators.audit import TOTALS
from tarnlake.plans import jobs
from tarnlake.plans import measures as M
from tarnlake.plans import reports as R
from tarnlake.plans.refresh import reporting_totals, side_by_side

ARM_SCHEMA = ("campaign_id int, measurement_window_id string, assignment_arm string, campaign_name string, "
              "objective string, primary_conversion_event string, measurement_window_start date, "
              "measurement_window_end_exclusive date, is_measurement_window_final_30d boolean, "
              "is_measurement_window_final_90d boolean, mature_conversion_assignments bigint, conversions_30d bigint, "
              "mature_value_assignments bigint, effective_net_revenue_90d decimal(20,2), "
              "realized_contribution_90d decimal(20,2)")


def arms(spark, holdout=True):
    rows = [(1, "2024_Q1", "treatment", "c", "acquisition", "registration", None, None, True, True, 100, 20, 100,
             3000, 2000)]
    if holdout:
        rows.append((1, "2024_Q1", "holdout", "c", "acquisition", "registration", None, None, True, True, 50, 5, 50,
                     1000, 700))
    df = spark.createDataFrame(rows, ARM_SCHEMA.replace("decimal(20,2)", "int"))
    money = ("effective_net_revenue_90d", "realized_contribution_90d")
    return df.select(*[F.col(c).cast("decimal(20,2)").alias(c) if c in money else F.col(c) for c in df.columns]).withColumn("measurement_window_start", F.lit("2024-01-01").cast("date")) \
        .withColumn("measurement_window_end_exclusive", F.lit("2024-04-01").cast("date"))


def days(spark, spends):
    return spark.createDataFrame([(1, f"2024-01-{i + 1:02d}", s) for i, s in enumerate(spends)],
                                 "campaign_id int, metric_date string, spend string") \
        .select("campaign_id", F.col("metric_date").cast("date"), F.col("spend").cast("decimal(12,2)").alias("spend"))


def test_incremental_lift_cac_roas_roi(spark):
    row = R.campaign_incremental_performance(arms(spark), days(spark, ["250", "250"])).first()
    assert abs(row.incremental_conversion_lift - 0.10) < 1e-12
    assert abs(row.estimated_incremental_customers_30d - 10.0) < 1e-9
    assert abs(row.incremental_customer_acquisition_cost - 50.0) < 1e-9
    assert abs(row.incremental_roas_90d - 2.0) < 1e-9
    assert abs(row.incremental_roi_90d - 0.2) < 1e-9


def test_a_null_spend_day_nulls_the_spend_ratios(spark):
    row = R.campaign_incremental_performance(arms(spark), days(spark, ["500", None])).first()
    assert row.missing_spend_days == 1
    assert row.incremental_customer_acquisition_cost is None and row.incremental_roas_90d is None
    assert row.incremental_roi_90d is None and row.incremental_conversion_lift is not None


def test_a_missing_arm_gives_null_lift(spark):
    row = R.campaign_incremental_performance(arms(spark, holdout=False), days(spark, ["500"])).first()
    assert row.incremental_conversion_lift is None and row.holdout_eligible_30d is None


def test_pooled_lift_matches_published_example(spark):
    inc = spark.createDataFrame([(True, 5014, 69117, 718, 12303, 0, 0, None, 0)],
                                "is_measurement_window_final_30d boolean, treatment_conversions_30d bigint, "
                                "treatment_eligible_30d bigint, holdout_conversions_30d bigint, holdout_eligible_30d bigint, "
                                "treatment_eligible_90d bigint, holdout_eligible_90d bigint, spend decimal(20,2), "
                                "missing_spend_days bigint")
    lift = M.conversion_lift(inc).first().conversion_lift
    customers = M.incremental_customers(inc).first().incremental_customers
    assert abs(lift - 0.014183908) < 1e-9
    assert abs(customers - 980.3492) < 1e-3
    assert M.incremental_cac(inc).first().incremental_cac is None


def test_clv_needs_thirty_eligible_in_every_month(spark):
    def component(minimum):
        rows = [("plan", 2, None, m, minimum if m == 6 else 40, 1.0) for m in range(1, 13)]
        return spark.createDataFrame(rows, "segment_level string, initial_paid_plan_id smallint, "
                                           "initial_acquisition_channel string, month_number int, "
                                           "eligible_customers bigint, expected_monthly_contribution double")

    cohort = spark.createDataFrame([(2, "organic")], "initial_paid_plan_id smallint, initial_acquisition_channel string")
    low = R.expected_12m_paid_clv(component(29), cohort).where("segment_level = 'plan'").first()
    ok = R.expected_12m_paid_clv(component(30), cohort).where("segment_level = 'plan'").first()
    assert low.expected_12m_paid_clv is None and not low.is_sample_sufficient
    assert ok.expected_12m_paid_clv == 12.0 and ok.is_sample_sufficient and ok.new_paid_weight == 1


def test_retention_rate_needs_one_checkpoint_month(spark):
    ret = spark.createDataFrame([(2, 1, 10, 9), (2, 3, 10, 7)],
                                "initial_paid_plan_id smallint, month_number int, eligible_customers bigint, "
                                "retained_customers bigint")
    by_month = {r.month_number: r.cohort_retention_rate for r in M.cohort_retention_rate(ret).collect()}
    assert by_month == {1: 0.9, 3: 0.7}
    assert M.cohort_retention_rate(ret, ["initial_paid_plan_id"]).first().cohort_retention_rate is None


def test_ctr_is_null_when_a_day_lacks_clicks(spark):
    daily = spark.createDataFrame([(1, 10, 100, False), (1, None, 100, True), (2, 5, 50, False)],
                                  "campaign_id int, clicks bigint, impressions bigint, is_clicks_missing boolean")
    got = {r.campaign_id: (r.click_through_rate, r.missing_click_days) for r in M.ctr(daily).collect()}
    assert got == {1: (None, 1), 2: (0.1, 0)}


def test_totals_read_each_report_once(spark, small):
    snap = jobs.snapshot(spark, small)
    asked = []

    class Asked:
        def report(self, name):
            asked.append(name)
            return snap.report(name)

    assert reporting_totals(Asked()).columns == TOTALS
    assert len(asked) == len(set(asked)) == 8


def test_tables_shared_by_reports_are_written_once(spark):
    """Reports built side by side ask for the same table at the same time."""
    snap = jobs.Snapshot(spark, "", staging={})
    snap.models._build = lambda name: spark.range(5)
    assert side_by_side([lambda: snap["customer_paid_cohort"].count()] * 4) == [5] * 4
