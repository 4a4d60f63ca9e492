"""The eleven dashboard reports.

Each report is an aggregate at a declared grain over one base model. Rates
are recomputed from summed components and are null when their denominator
is zero; nothing is averaged across rows. Grouping treats null keys as a
group of their own, which is the null-safe grain the dashboards expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.tables import SEGMENTS, UNKNOWN_CAMPAIGN_ID

UNATTRIBUTED = "Unknown/Unattributed"
MIN_CLV_SAMPLE = 30
CLV_MONTHS = 12


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either is null or den is zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def new_paid_customers_monthly(cohort: DataFrame) -> DataFrame:
    channel = F.coalesce(F.when(F.trim("initial_acquisition_channel") != "", F.col("initial_acquisition_channel")),
                         F.lit(UNATTRIBUTED))
    campaign = F.coalesce(F.col("first_campaign_id"), F.lit(UNKNOWN_CAMPAIGN_ID).cast("int"))
    return cohort.groupBy(
        F.col("paid_cohort_month").alias("month_start"), channel.alias("initial_acquisition_channel"),
        campaign.alias("first_campaign_id"), "initial_paid_plan_id",
    ).agg(F.count(F.lit(1)).alias("new_paid_customers"))


MOVEMENT_KEYS = ["month_start", "is_complete_month", "opening_plan_id", "paid_cohort_month", *SEGMENTS,
                 "paid_tenure_band"]


def monthly_paid_movement(state: DataFrame) -> DataFrame:
    agg = state.groupBy(*MOVEMENT_KEYS).agg(
        F.count_if("is_opening_paid").alias("opening_paid_customers"),
        F.count_if("is_churned").alias("churned_paid_customers"),
        F.count_if("is_closing_paid").alias("closing_paid_customers"),
        F.sum("upgrade_events").cast("bigint").alias("upgrade_events"),
        F.sum("downgrade_events").cast("bigint").alias("downgrade_events"),
        F.sum("reactivation_events").cast("bigint").alias("reactivation_events"),
    )
    return agg.withColumn("paid_churn_rate", ratio(F.col("churned_paid_customers"), F.col("opening_paid_customers")))


def paid_cohort_retention(clv: DataFrame, cohort: DataFrame) -> DataFrame:
    seg = cohort.select("customer_id", "first_campaign_id", "state", "experience_level")
    mature = clv.where("is_mature").join(seg, "customer_id")
    agg = mature.groupBy("paid_cohort_month", "month_number", "initial_paid_plan_id", *SEGMENTS).agg(
        F.count(F.lit(1)).alias("eligible_customers"),
        F.count_if("is_retained").alias("retained_customers"),
    )
    return agg.withColumn("paid_retention_rate", ratio(F.col("retained_customers"), F.col("eligible_customers")))


def payment_recovery(episodes: DataFrame, customers: DataFrame) -> DataFrame:
    seg = customers.select("customer_id", *SEGMENTS)
    j = episodes.join(seg, "customer_id")
    within = F.col("recovered_within_7_days")
    agg = j.groupBy(F.trunc(F.col("first_failed_at").cast("date"), "month").alias("failure_month"),
                    "plan_id", "starting_payment_type", *SEGMENTS).agg(
        F.count(F.lit(1)).alias("failed_billing_episodes"),
        F.count_if(within).alias("recovered_episodes"),
        F.sum("failed_attempt_count").cast("bigint").alias("failed_payment_attempts"),
        F.avg(F.when(within, F.col("recovery_hours"))).alias("average_recovery_hours"),
    )
    return agg.withColumn("payment_recovery_rate", ratio(F.col("recovered_episodes"), F.col("failed_billing_episodes")))


def customer_value(contribution: DataFrame, customers: DataFrame) -> DataFrame:
    seg = customers.select("customer_id", "signup_timestamp", *SEGMENTS)
    money = ["reported_net_revenue", "effective_charge_revenue", "effective_refund_amount", "effective_net_revenue",
             "prorated_service_cost", "realized_contribution", "imputed_amount_events", "succeeded_payment_events"]
    return contribution.join(seg, "customer_id").select("customer_id", "month_start", "signup_timestamp",
                                                        *SEGMENTS, *money)


def paid_clv_monthly_component(clv: DataFrame) -> DataFrame:
    mature = clv.where("is_mature")
    margin = F.col("standard_contribution_margin")
    agg = mature.groupingSets(
        [["initial_paid_plan_id", "initial_acquisition_channel", "month_number"],
         ["initial_paid_plan_id", "month_number"]],
        "initial_paid_plan_id", "initial_acquisition_channel", "month_number",
    ).agg(
        F.grouping("initial_acquisition_channel").alias("__g"),
        F.count(F.lit(1)).alias("eligible_customers"),
        F.count_if("is_retained").alias("retained_customers"),
        F.avg(F.when(F.col("is_retained"), margin)).cast("double").alias("conditional_standard_contribution_margin"),
        F.sum(F.when(F.col("is_retained"), margin)).alias("__margin_sum"),
    )
    level = F.when(F.col("__g") == 0, "plan_and_channel").otherwise("plan")
    return agg.select(
        level.alias("segment_level"), "initial_paid_plan_id", "initial_acquisition_channel", "month_number",
        "eligible_customers", "retained_customers",
        ratio(F.col("retained_customers"), F.col("eligible_customers")).alias("survival_probability"),
        "conditional_standard_contribution_margin",
        ratio(F.col("__margin_sum"), F.col("eligible_customers")).alias("expected_monthly_contribution"),
    )


def expected_12m_paid_clv(component: DataFrame, cohort: DataFrame) -> DataFrame:
    months = component.where(F.col("month_number").between(1, CLV_MONTHS))
    agg = months.groupBy("segment_level", "initial_paid_plan_id", "initial_acquisition_channel").agg(
        F.countDistinct("month_number").alias("observed_tenure_months"),
        F.min("eligible_customers").alias("minimum_monthly_eligible_customers"),
        F.sum("expected_monthly_contribution").alias("__clv"),
    )
    weights = cohort.groupingSets(
        [["initial_paid_plan_id", "initial_acquisition_channel"], ["initial_paid_plan_id"]],
        "initial_paid_plan_id", "initial_acquisition_channel",
    ).agg(F.grouping("initial_acquisition_channel").alias("__g"), F.count(F.lit(1)).alias("new_paid_weight"))
    weights = weights.select(
        F.when(F.col("__g") == 0, "plan_and_channel").otherwise("plan").alias("__level"),
        F.col("initial_paid_plan_id").alias("__plan"), F.col("initial_acquisition_channel").alias("__channel"),
        "new_paid_weight")
    j = agg.join(weights, (F.col("segment_level") == F.col("__level"))
                 & F.col("initial_paid_plan_id").eqNullSafe(F.col("__plan"))
                 & F.col("initial_acquisition_channel").eqNullSafe(F.col("__channel")), "left")
    sufficient = (F.col("observed_tenure_months") == CLV_MONTHS) & \
        (F.col("minimum_monthly_eligible_customers") >= MIN_CLV_SAMPLE)
    return j.select(
        "segment_level", "initial_paid_plan_id", "initial_acquisition_channel",
        F.coalesce(F.col("new_paid_weight"), F.lit(0)).cast("bigint").alias("new_paid_weight"),
        F.col("observed_tenure_months").cast("bigint").alias("observed_tenure_months"),
        F.col("minimum_monthly_eligible_customers").cast("bigint").alias("minimum_monthly_eligible_customers"),
        F.when(sufficient, F.col("__clv")).alias("expected_12m_paid_clv"),
        sufficient.alias("is_sample_sufficient"),
    )


CAMPAIGN_LABELS = ["campaign_name", "channel", "objective", "primary_conversion_event"]


def campaign_daily_performance(days: DataFrame, campaigns: DataFrame, cutoff: DataFrame) -> DataFrame:
    labels = campaigns.select("campaign_id", *CAMPAIGN_LABELS)
    x = F.broadcast(cutoff.select(F.to_date("data_through_exclusive").alias("__x_date")))
    j = days.join(labels, "campaign_id", "left").crossJoin(x)
    return j.select(
        "metric_date", "campaign_id", *CAMPAIGN_LABELS,
        "impressions", "clicks", "spend", "platform_attributed_conversions",
        F.col("clicks").isNull().alias("is_clicks_missing"),
        F.col("spend").isNull().alias("is_spend_missing"),
        (F.col("metric_date") < F.col("__x_date")).alias("is_complete_date"),
        ratio(F.col("clicks"), F.col("impressions")).alias("click_through_rate"),
        ratio(F.col("spend"), F.col("clicks")).alias("cost_per_click"),
        ratio(F.col("spend"), F.col("platform_attributed_conversions")).alias("platform_cost_per_attributed_conversion"),
    )


WINDOW_COLUMNS = ["campaign_name", "objective", "primary_conversion_event", "measurement_window_start",
                  "measurement_window_end_exclusive", "is_measurement_window_final_30d",
                  "is_measurement_window_final_90d"]


def campaign_experiment_arm(outcomes: DataFrame, campaigns: DataFrame) -> DataFrame:
    labels = campaigns.select("campaign_id", "campaign_name", "objective", "primary_conversion_event")
    rows = outcomes.where((F.col("campaign_id") != UNKNOWN_CAMPAIGN_ID) & F.col("assignment_arm").isNotNull())
    j = rows.join(labels, "campaign_id", "left")
    m30, m90 = F.col("is_mature_30d"), F.col("is_mature_90d")
    agg = j.groupBy("campaign_id", "measurement_window_id", "assignment_arm").agg(
        F.first("campaign_name").alias("campaign_name"),
        F.first("objective").alias("objective"),
        F.first("primary_conversion_event").alias("primary_conversion_event"),
        F.min("measurement_window_start").alias("measurement_window_start"),
        F.min("measurement_window_end_exclusive").alias("measurement_window_end_exclusive"),
        F.bool_and("is_measurement_window_final_30d").alias("is_measurement_window_final_30d"),
        F.bool_and("is_measurement_window_final_90d").alias("is_measurement_window_final_90d"),
        F.count(F.lit(1)).alias("assigned_eligible_people"),
        F.count_if("is_exposed").alias("exposed_assignments"),
        F.count_if(m30).alias("mature_conversion_assignments"),
        F.count_if(m30 & F.col("is_converted_30d")).alias("conversions_30d"),
        F.count_if(m90).alias("mature_value_assignments"),
        F.sum(F.when(m90, F.col("effective_net_revenue_90d"))).cast("decimal(20,2)").alias("effective_net_revenue_90d"),
        F.sum(F.when(m90, F.col("prorated_service_cost_90d"))).cast("decimal(20,2)").alias("prorated_service_cost_90d"),
        F.sum(F.when(m90, F.col("realized_contribution_90d"))).cast("decimal(20,2)").alias("realized_contribution_90d"),
        F.sum(F.when(m90, F.col("imputed_amount_events_90d"))).cast("bigint").alias("imputed_amount_events_90d"),
    )
    return agg.select(
        "campaign_id", "measurement_window_id", "assignment_arm", *WINDOW_COLUMNS,
        "assigned_eligible_people", "exposed_assignments", "mature_conversion_assignments", "conversions_30d",
        "mature_value_assignments", "effective_net_revenue_90d", "prorated_service_cost_90d",
        "realized_contribution_90d", "imputed_amount_events_90d",
        ratio(F.col("conversions_30d"), F.col("mature_conversion_assignments")).alias("conversion_rate_30d"),
        ratio(F.col("effective_net_revenue_90d"), F.col("mature_value_assignments")).alias("mean_effective_net_revenue_90d"),
        ratio(F.col("realized_contribution_90d"), F.col("mature_value_assignments")).alias("mean_realized_contribution_90d"),
    )


def _arm(arm: str, c: str) -> Column:
    return F.sum(F.when(F.col("assignment_arm") == arm, F.col(c)))


def campaign_incremental_performance(arms: DataFrame, days: DataFrame) -> DataFrame:
    keys = ["campaign_id", "measurement_window_id"]
    w = arms.groupBy(*keys).agg(
        F.first("campaign_name").alias("campaign_name"),
        F.first("objective").alias("objective"),
        F.first("primary_conversion_event").alias("primary_conversion_event"),
        F.min("measurement_window_start").alias("measurement_window_start"),
        F.min("measurement_window_end_exclusive").alias("measurement_window_end_exclusive"),
        F.bool_and("is_measurement_window_final_30d").alias("is_measurement_window_final_30d"),
        F.bool_and("is_measurement_window_final_90d").alias("is_measurement_window_final_90d"),
        _arm("treatment", "mature_conversion_assignments").cast("bigint").alias("treatment_eligible_30d"),
        _arm("treatment", "conversions_30d").cast("bigint").alias("treatment_conversions_30d"),
        _arm("holdout", "mature_conversion_assignments").cast("bigint").alias("holdout_eligible_30d"),
        _arm("holdout", "conversions_30d").cast("bigint").alias("holdout_conversions_30d"),
        _arm("treatment", "mature_value_assignments").cast("bigint").alias("treatment_eligible_90d"),
        _arm("holdout", "mature_value_assignments").cast("bigint").alias("holdout_eligible_90d"),
        _arm("treatment", "effective_net_revenue_90d").alias("__t_rev"),
        _arm("holdout", "effective_net_revenue_90d").alias("__h_rev"),
        _arm("treatment", "realized_contribution_90d").alias("__t_con"),
        _arm("holdout", "realized_contribution_90d").alias("__h_con"),
    )
    spend = window_spend(w.select(*keys, "measurement_window_start", "measurement_window_end_exclusive"), days)
    # A malformed window has a null id and still gets its row: no days, none missing.
    spend = spend.select(*[F.col(k).alias(f"__{k}") for k in keys], "spend", "missing_spend_days")
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    j = w.join(spend, same[0] & same[1], "left")
    lift = ratio(F.col("treatment_conversions_30d"), F.col("treatment_eligible_30d")) - \
        ratio(F.col("holdout_conversions_30d"), F.col("holdout_eligible_30d"))
    lift = F.when(F.col("is_measurement_window_final_30d"), lift)
    customers = F.col("treatment_eligible_30d").cast("double") * F.col("incremental_conversion_lift")
    final90 = F.col("is_measurement_window_final_90d")
    inc_rev = F.when(final90, F.col("treatment_eligible_90d").cast("double") * (
        ratio(F.col("__t_rev"), F.col("treatment_eligible_90d")) - ratio(F.col("__h_rev"), F.col("holdout_eligible_90d"))))
    inc_con = F.when(final90, F.col("treatment_eligible_90d").cast("double") * (
        ratio(F.col("__t_con"), F.col("treatment_eligible_90d")) - ratio(F.col("__h_con"), F.col("holdout_eligible_90d"))))
    spend_ok = (F.col("spend") > 0) & (F.col("missing_spend_days") == 0)
    spend_d = F.col("spend").cast("double")
    out = j.withColumn("incremental_conversion_lift", lift) \
        .withColumn("estimated_incremental_customers_30d", customers) \
        .withColumn("estimated_incremental_revenue_90d", inc_rev) \
        .withColumn("estimated_incremental_contribution_90d", inc_con)
    est = F.col("estimated_incremental_customers_30d")
    return out.select(
        *keys, *WINDOW_COLUMNS, "spend", "missing_spend_days",
        "treatment_eligible_30d", "treatment_conversions_30d", "holdout_eligible_30d", "holdout_conversions_30d",
        "treatment_eligible_90d", "holdout_eligible_90d",
        "incremental_conversion_lift", "estimated_incremental_customers_30d",
        "estimated_incremental_revenue_90d", "estimated_incremental_contribution_90d",
        F.when(spend_ok & (est > 0), spend_d / est).alias("incremental_customer_acquisition_cost"),
        F.when(spend_ok, F.col("estimated_incremental_revenue_90d") / spend_d).alias("incremental_roas_90d"),
        F.when(spend_ok, (F.col("estimated_incremental_contribution_90d") - spend_d) / spend_d)
        .alias("incremental_roi_90d"),
    )


def window_spend(windows: DataFrame, days: DataFrame) -> DataFrame:
    """Spend and null-spend rows of each campaign's days inside its measurement window."""
    d = days.select(F.col("campaign_id").alias("__c"), "metric_date", "spend")
    cond = ((F.col("campaign_id") == F.col("__c")) & (F.col("metric_date") >= F.col("measurement_window_start"))
            & (F.col("metric_date") < F.col("measurement_window_end_exclusive")))
    j = windows.join(d, cond, "left")
    return j.groupBy("campaign_id", "measurement_window_id").agg(
        F.sum("spend").cast("decimal(20,2)").alias("spend"),
        F.count_if(F.col("__c").isNotNull() & F.col("spend").isNull()).alias("missing_spend_days"),
    )


def data_quality_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("source_table", "issue_code", "is_selected_delivery").agg(
        F.count(F.lit(1)).alias("issue_records"),
        F.countDistinct("raw_row_id").alias("impacted_raw_rows"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
    )
