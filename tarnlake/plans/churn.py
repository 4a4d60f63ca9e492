"""Chance that a paying customer leaves paid service within a month.

The chance is the churn rate of customers alike (same plan and tenure) over the
last complete months, drawn towards the rate of all customers: a group of few
says little by itself. Only what was true when a month began is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.plans.models import tenure_band

#: Complete months that are learned from, and customer-months by which a group's rate is drawn to that of all.
MONTHS, WEIGHT = 6, 300
GROUP = ["plan_id", "band"]


def opening_customers(state: DataFrame) -> DataFrame:
    """(month_start, plan_id, band, churned): customers who were paying when a complete month began."""
    return state.where("is_complete_month AND is_opening_paid").select(
        "month_start", F.col("opening_plan_id").alias("plan_id"), tenure_band(F.col("paid_tenure_months")).alias("band"),
        F.col("is_churned").cast("int").alias("churned"))


def _latest(opening: DataFrame, months: int) -> DataFrame:
    last = F.broadcast(opening.agg(F.max("month_start").alias("last")))
    return opening.join(last, F.col("month_start") > F.add_months("last", -months)).drop("last")


def _rate() -> Column:
    """Churn rate of the rows of a group, kept off 0 and 1."""
    return (F.coalesce(F.sum("churned"), F.lit(0)) + 1) / (F.count("*") + 20)


def learned(opening: DataFrame, customers: DataFrame) -> DataFrame:
    """``customers`` with the chance to leave, by their ``plan_id`` and ``band``, and the ``pooled`` one."""
    recent = _latest(opening, MONTHS)
    pooled = F.broadcast(recent.agg(_rate().alias("pooled")))
    groups = F.broadcast(recent.groupBy(*(F.col(c).alias(f"of_{c}") for c in GROUP)).agg(F.sum("churned").alias("left"), F.count("*").alias("people")))
    same = F.col("plan_id").eqNullSafe(F.col("of_plan_id")) & F.col("band").eqNullSafe(F.col("of_band"))
    drawn = (F.coalesce("left", F.lit(0)) + WEIGHT * F.col("pooled")) / (F.coalesce("people", F.lit(0)) + WEIGHT)
    return customers.join(groups, same, "left").crossJoin(pooled).withColumn("chance", drawn).drop("of_plan_id", "of_band", "left", "people")


def held_out_loss(opening: DataFrame) -> tuple[float, float] | None:
    """Mean log loss on the last complete month, learned without it: by the model, and by one rate for everyone.

    None if there are no earlier months.
    """
    last = opening.agg(F.max("month_start")).first()[0]
    earlier = opening.where(F.col("month_start") < F.lit(last))
    if last is None or earlier.isEmpty():
        return None
    everyone = F.broadcast(earlier.agg(_rate().alias("rate")))

    def loss(p: str) -> Column:
        return F.avg(-F.when(F.col("churned") == 1, F.log(p)).otherwise(F.log(1 - F.col(p))))

    return tuple(learned(earlier, opening.where(F.col("month_start") == F.lit(last))).crossJoin(everyone).agg(loss("chance"), loss("rate")).first())


def churn_risk(state: DataFrame) -> DataFrame:
    """(customer_id, plan_id, churn_probability) of every customer who pays at the end of the latest month.

    ``state`` is the monthly subscription state. The model is first tried on
    the last complete month. Where it does worse there than one rate for
    everyone, each customer gets the recent rate of all.
    """
    opening = opening_customers(state)
    tried = held_out_loss(opening)
    latest = F.broadcast(state.agg(F.max("month_start").alias("month_start")))
    paying = state.where("is_closing_paid").join(latest, "month_start").select(
        "customer_id", F.col("closing_plan_id").alias("plan_id"), tenure_band(F.col("paid_tenure_months") + 1).alias("band"))
    chance = "chance" if tried and tried[0] <= tried[1] else "pooled"
    return learned(opening, paying).select("customer_id", "plan_id", F.col(chance).alias("churn_probability"))
