"""Dashboard measures: rollups recomputed from additive report components.

Every measure takes a report, an optional grouping ``by`` and an optional
filter ``where`` (a SQL predicate), the way a dashboard selection slices a
report. Ratios divide summed components and are null on a zero or missing
denominator, or when a gap in the inputs makes them unreliable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.plans.reports import ratio


def _select(report: DataFrame, where: str | None) -> DataFrame:
    return report.where(where) if where else report


def _rollup(report: DataFrame, by: Sequence[str], where: str | None, *aggs: Column) -> DataFrame:
    df = _select(report, where)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def data_through_date(cutoff: DataFrame) -> DataFrame:
    return cutoff.agg(F.max("data_through_date").alias("data_through_date"))


def paid_churn_rate(movement: DataFrame, by: Sequence[str] = ("month_start",), where: str | None = None) -> DataFrame:
    out = _rollup(movement, list(by), where,
                  F.sum("opening_paid_customers").cast("bigint").alias("opening"),
                  F.sum("churned_paid_customers").cast("bigint").alias("churned"))
    return out.withColumn("paid_churn_rate", ratio(F.col("churned"), F.col("opening")))


def opening_paid_snapshot(movement: DataFrame, by: Sequence[str] = ("opening_plan_id",),
                          where: str | None = None) -> DataFrame:
    """Opening paid customers in the latest month visible in each group."""
    df = _select(movement, where).where(F.col("opening_plan_id").isNotNull()) if "opening_plan_id" in by \
        else _select(movement, where)
    per_month = df.groupBy(*by, "month_start").agg(F.sum("opening_paid_customers").alias("__open"))
    latest = per_month.groupBy(*by).agg(F.max_by("__open", "month_start").alias("opening_paid_snapshot"),
                                        F.max("month_start").alias("latest_month"))
    return latest.select(*by, "latest_month", F.col("opening_paid_snapshot").cast("bigint").alias("opening_paid_snapshot"))


def cohort_retention_rate(retention: DataFrame, by: Sequence[str] = ("initial_paid_plan_id", "month_number"),
                          where: str | None = None) -> DataFrame:
    """Pooled retention; defined only when the group holds exactly one checkpoint month."""
    out = _rollup(retention, list(by), where,
                  F.sum("retained_customers").alias("__r"), F.sum("eligible_customers").alias("__e"),
                  F.countDistinct("month_number").alias("__months"))
    rate = F.when(F.col("__months") == 1, ratio(F.col("__r"), F.col("__e")))
    return out.select(*by, rate.alias("cohort_retention_rate"))


def payment_recovery_rate(recovery: DataFrame, by: Sequence[str] = ("failure_month",),
                          where: str | None = None) -> DataFrame:
    out = _rollup(recovery, list(by), where,
                  F.sum("failed_billing_episodes").cast("bigint").alias("failed"),
                  F.sum("recovered_episodes").cast("bigint").alias("recovered"))
    return out.withColumn("payment_recovery_rate", ratio(F.col("recovered"), F.col("failed")))


def expected_clv(clv: DataFrame, by_channel: bool, where: str | None = None) -> DataFrame:
    """CLV weighted by new paid customers over rows with a value.

    The segment level follows the selection: with channel grouped or
    filtered the plan-and-channel rows are used, else the plan rows. A
    channel without any value stays, with a null.
    """
    level = "plan_and_channel" if by_channel else "plan"
    df = _select(clv, where).where(F.col("segment_level") == level)
    valued = F.col("expected_12m_paid_clv").isNotNull()
    aggs = [F.sum(F.col("expected_12m_paid_clv") * F.col("new_paid_weight")).alias("__num"),
            F.sum(F.when(valued, F.col("new_paid_weight"))).alias("__den")]
    out = df.groupBy("initial_acquisition_channel").agg(*aggs) if by_channel else df.agg(*aggs)
    return out.withColumn("expected_clv", ratio(F.col("__num"), F.col("__den"))).drop("__num", "__den")


def realized_contribution(value: DataFrame, by: Sequence[str] = ("month_start",), where: str | None = None) -> DataFrame:
    return _rollup(value, list(by), where,
                   F.sum("realized_contribution").cast("decimal(30,2)").alias("realized_contribution"),
                   F.count(F.lit(1)).alias("customer_months"))


def ctr(daily: DataFrame, by: Sequence[str] = ("campaign_id",), where: str | None = None) -> DataFrame:
    out = _rollup(daily, list(by), where, F.sum("clicks").alias("__c"), F.sum("impressions").alias("__i"),
                  F.count_if("is_clicks_missing").alias("missing_click_days"))
    rate = F.when(F.col("missing_click_days") == 0, ratio(F.col("__c"), F.col("__i")))
    return out.select(*by, rate.alias("click_through_rate"), "missing_click_days")


def cpc(daily: DataFrame, by: Sequence[str] = ("campaign_id",), where: str | None = None) -> DataFrame:
    out = _rollup(daily, list(by), where, F.sum("spend").alias("__s"), F.sum("clicks").alias("__c"),
                  F.bool_or(F.col("is_spend_missing") | F.col("is_clicks_missing")).alias("__gap"))
    return out.select(*by, F.when(~F.col("__gap"), ratio(F.col("__s"), F.col("__c"))).alias("cost_per_click"))


def platform_cpa(daily: DataFrame, by: Sequence[str] = ("campaign_id",), where: str | None = None) -> DataFrame:
    out = _rollup(daily, list(by), where, F.sum("spend").alias("__s"),
                  F.sum("platform_attributed_conversions").alias("__v"),
                  F.bool_or("is_spend_missing").alias("__gap"))
    return out.select(*by, F.when(~F.col("__gap"), ratio(F.col("__s"), F.col("__v"))).alias("platform_cpa"))


def _pooled(incremental: DataFrame, final: str, by: Sequence[str], where: str | None) -> DataFrame:
    df = _select(incremental, where).where(F.col(final))
    aggs = [
        F.sum("treatment_conversions_30d").alias("__tc"), F.sum("treatment_eligible_30d").alias("__te"),
        F.sum("holdout_conversions_30d").alias("__hc"), F.sum("holdout_eligible_30d").alias("__he"),
        F.sum("treatment_eligible_90d").alias("__te90"), F.sum("holdout_eligible_90d").alias("__he90"),
        F.sum("spend").alias("__spend"),
        F.bool_or((F.coalesce(F.col("missing_spend_days"), F.lit(0)) > 0) | F.col("spend").isNull()).alias("__gap"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def conversion_lift(incremental: DataFrame, by: Sequence[str] = (), where: str | None = None) -> DataFrame:
    p = _pooled(incremental, "is_measurement_window_final_30d", by, where)
    lift = ratio(F.col("__tc"), F.col("__te")) - ratio(F.col("__hc"), F.col("__he"))
    return p.select(*by, lift.alias("conversion_lift"))


def incremental_customers(incremental: DataFrame, by: Sequence[str] = (), where: str | None = None) -> DataFrame:
    p = _pooled(incremental, "is_measurement_window_final_30d", by, where)
    lift = ratio(F.col("__tc"), F.col("__te")) - ratio(F.col("__hc"), F.col("__he"))
    return p.select(*by, (F.col("__te").cast("double") * lift).alias("incremental_customers"))


def incremental_cac(incremental: DataFrame, by: Sequence[str] = (), where: str | None = None) -> DataFrame:
    p = _pooled(incremental, "is_measurement_window_final_30d", by, where)
    lift = ratio(F.col("__tc"), F.col("__te")) - ratio(F.col("__hc"), F.col("__he"))
    customers = F.col("__te").cast("double") * lift
    cac = F.when(F.coalesce(~F.col("__gap"), F.lit(False)) & (customers > 0),
                 F.col("__spend").cast("double") / customers)
    return p.select(*by, cac.alias("incremental_cac"))


def _pooled_90(arms: DataFrame, incremental: DataFrame, value: str, where: str | None) -> DataFrame:
    """Pooled 90-day increment of an arm value over windows final at 90 days.

    Arm totals come from the arm report; spend and gaps from the window report.
    Increment = treatment n x (treatment total / n - holdout total / n).
    """
    keys = ["campaign_id", "measurement_window_id"]
    windows = _select(incremental, where).where(F.col("is_measurement_window_final_90d"))
    money = windows.agg(
        F.sum("spend").alias("__spend"),
        F.bool_or((F.coalesce(F.col("missing_spend_days"), F.lit(0)) > 0) | F.col("spend").isNull()).alias("__gap"))
    arm = arms.join(windows.select(*keys), keys, "left_semi")
    t = F.col("assignment_arm") == "treatment"
    h = F.col("assignment_arm") == "holdout"
    totals = arm.agg(
        F.sum(F.when(t, F.col("mature_value_assignments"))).alias("__tn"),
        F.sum(F.when(h, F.col("mature_value_assignments"))).alias("__hn"),
        F.sum(F.when(t, F.col(value))).alias("__tv"),
        F.sum(F.when(h, F.col(value))).alias("__hv"))
    inc = F.col("__tn").cast("double") * (ratio(F.col("__tv"), F.col("__tn")) - ratio(F.col("__hv"), F.col("__hn")))
    return totals.crossJoin(money).withColumn("__inc", inc)


def incremental_roas(arms: DataFrame, incremental: DataFrame, where: str | None = None) -> DataFrame:
    p = _pooled_90(arms, incremental, "effective_net_revenue_90d", where)
    ok = F.coalesce(~F.col("__gap"), F.lit(False)) & (F.col("__spend") > 0)
    return p.select(F.when(ok, F.col("__inc") / F.col("__spend").cast("double")).alias("incremental_roas"))


def incremental_roi(arms: DataFrame, incremental: DataFrame, where: str | None = None) -> DataFrame:
    p = _pooled_90(arms, incremental, "realized_contribution_90d", where)
    ok = F.coalesce(~F.col("__gap"), F.lit(False)) & (F.col("__spend") > 0)
    spend = F.col("__spend").cast("double")
    return p.select(F.when(ok, (F.col("__inc") - spend) / spend).alias("incremental_roi"))


def calendar_dimensions(spark, first_day: str, cutoff: DataFrame) -> DataFrame:
    """Day calendar from ``first_day`` to the end of the cutoff month."""
    c = cutoff.select("data_through_date", F.to_date("data_through_exclusive").alias("__x"))
    days = c.select("data_through_date", "__x", F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.last_day("data_through_date"))).alias("date"))
    month_start = F.trunc("date", "month")
    return days.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month_number"), month_start.alias("month_start"),
        F.date_format("date", "yyyy-MM").alias("month_label"),
        (F.col("date") <= F.col("data_through_date")).alias("is_available"),
        (F.last_day("date") < F.col("__x")).alias("is_complete_month"),
    )


def tenure_months(spark, months: int = 12) -> DataFrame:
    """Tenure table 1..months for checkpoint-month slicers."""
    return spark.range(1, months + 1).select(F.col("id").cast("int").alias("month_number"))


def star_slice(report: DataFrame, dimension: DataFrame, role: str, key: str, where: str | None = None,
               labels: Sequence[str] = ()) -> DataFrame:
    """Filter and label a report through one role column, many-to-one and one way.

    Rows of ``dimension`` matching ``where`` select the report rows whose
    ``role`` column equals their ``key``; ``labels`` columns of the matching
    dimension row are added. The dimension is reduced to distinct keys first,
    so the report never multiplies.
    """
    dim = dimension.where(where) if where else dimension
    chosen = dim.select(F.col(key).alias("__k"), *[F.col(c) for c in labels]).dropDuplicates(["__k"])
    if labels:
        return report.join(chosen, report[role] == chosen["__k"], "inner").drop("__k")
    return report.join(chosen, report[role] == chosen["__k"], "left_semi")
