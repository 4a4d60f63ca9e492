"""How late deliveries changed monthly figures that had been reported as complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Measure, report, its month and the summed column.
FIGURES = (
    ("new_paid_customers", "new_paid_customers_monthly", "month_start", "new_paid_customers"),
    ("opening_paid_customers", "monthly_paid_movement", "month_start", "opening_paid_customers"),
    ("churned_paid_customers", "monthly_paid_movement", "month_start", "churned_paid_customers"),
    ("failed_billing_episodes", "payment_recovery", "failure_month", "failed_billing_episodes"),
    ("recovered_episodes", "payment_recovery", "failure_month", "recovered_episodes"),
    ("realized_contribution", "customer_value", "month_start", "realized_contribution"),
    ("campaign_spend", "campaign_daily_performance", "metric_date", "spend"),
)
MONEY = "decimal(20,2)"


def monthly_figures(report) -> DataFrame:
    """(month_start, measure, value) over the reports that ``report`` returns by name; each report is read once."""
    out = None
    for name in dict.fromkeys(name for _, name, _, _ in FIGURES):
        own = [(measure, month, column) for measure, of, month, column in FIGURES if of == name]
        sums = report(name).groupBy(F.trunc(own[0][1], "month").alias("month_start")).agg(
            *(F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(measure) for measure, _, column in own))
        part = sums.unpivot("month_start", [measure for measure, *_ in own], "measure", "value")
        out = part if out is None else out.unionByName(part)
    return out


def reporting_restatement(before: DataFrame, after: DataFrame, cutoff_before: DataFrame) -> DataFrame:
    """Monthly figures as known at one time and as known now, for months that were complete then."""
    names = ["month_start", "measure"]
    both = before.withColumnRenamed("value", "value_before").join(after.withColumnRenamed("value", "value_after"), names, "full")
    complete = F.to_timestamp(F.add_months("month_start", 1)) <= F.col("data_through_exclusive")
    old, new = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("value_before", "value_after"))
    return both.join(F.broadcast(cutoff_before.select("data_through_exclusive")), complete).select(
        *names, old.alias("value_before"), new.alias("value_after"), (new - old).cast(MONEY).alias("change"))
