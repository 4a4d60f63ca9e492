"""How certain the measured effects of campaign experiments are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.tables import UNKNOWN_CAMPAIGN_ID

#: Standard errors to each side of a value that hold 95% of a normal distribution.
SIDE = 1.959964


def _bounds(value: Column, error: Column, name: str) -> list[Column]:
    return [value.alias(name), (value - SIDE * error).alias(f"{name}_low"), (value + SIDE * error).alias(f"{name}_high")]


def campaign_experiment_readout(outcomes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Lift, contribution gain and treatment split of each campaign and window, with 95% bounds.

    Differences are treatment minus holdout. Lift needs a window that is final
    at 30 days and gain one that is final at 90; bounds need two people in each
    arm. ``share_z`` tells how many standard errors the treatment share is off
    the planned one: far from zero, the split itself is broken.
    """
    keys = ["campaign_id", "measurement_window_id"]
    rows = outcomes.where((F.col("campaign_id") != UNKNOWN_CAMPAIGN_ID) & F.col("assignment_arm").isNotNull())
    measures = []
    for arm in ("treatment", "holdout"):
        own = F.col("assignment_arm") == arm
        converted = F.when(own & F.col("is_mature_30d"), F.col("is_converted_30d").cast("double"))
        value = F.when(own & F.col("is_mature_90d"), F.col("realized_contribution_90d").cast("double"))
        measures += [F.count_if(own).alias(f"{arm}_people"), F.count(converted).alias(f"{arm}_n"), F.avg(converted).alias(f"{arm}_p"),
                     F.count(value).alias(f"{arm}_m"), F.avg(value).alias(f"{arm}_mean"), F.var_samp(value).alias(f"{arm}_v")]
    w = rows.groupBy(*keys).agg(*measures, F.bool_and("is_measurement_window_final_30d").alias("final_30d"),
                                F.bool_and("is_measurement_window_final_90d").alias("final_90d"))
    w = w.join(campaigns.select("campaign_id", F.col("default_treatment_share").cast("double").alias("planned_share")), "campaign_id", "left")

    def c(name: str) -> Column:
        return F.col(name)

    def spread(arm: str) -> Column:
        return F.when(c(f"{arm}_n") >= 2, c(f"{arm}_p") * (1 - c(f"{arm}_p")) / c(f"{arm}_n"))

    lift = F.when(c("final_30d"), c("treatment_p") - c("holdout_p"))
    gain = F.when(c("final_90d"), c("treatment_mean") - c("holdout_mean"))
    gain_error = F.sqrt(F.when(c("treatment_m") >= 2, c("treatment_v") / c("treatment_m")) + F.when(c("holdout_m") >= 2, c("holdout_v") / c("holdout_m")))
    people = c("treatment_people") + c("holdout_people")
    share = F.when((c("treatment_people") > 0) & (c("holdout_people") > 0), c("treatment_people") / people)
    planned = c("planned_share")
    z = F.when((planned > 0) & (planned < 1), (share - planned) / F.sqrt(planned * (1 - planned) / people))
    return w.select(*keys, *_bounds(lift, F.sqrt(spread("treatment") + spread("holdout")), "conversion_lift"), *_bounds(gain, gain_error, "contribution_gain"),
                    share.alias("treatment_share"), "planned_share", z.alias("share_z"))
