"""The seven typed tables built from staged deliveries, and the reporting cutoff.

Each table is: conform every delivery (``conformed_*``), keep the winning
delivery per business key (``latest_delivery``), resolve references, then
carry the winner's lineage. ``transformed_at`` is the run time passed in;
nothing reads the clock. The small dimensions (plans, campaigns) are joined
through ``resolve_reference``, whose distinct-key side Spark broadcasts at
run time when it is small; customers and periods are shuffled joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.functions import conform as C
from tarnlake.operators.dedup import BROADCAST_ROWS, add_member, latest_delivery, repeated_values, resolve_reference, rows_with

DEFAULT_RUN_TS = "2026-09-10 00:00:00"

LINEAGE_OUT = ["generated_for_date", "selected_raw_row_id", "source_s3_key", "source_run_id", "transformed_at"]


def _ts(run_ts) -> Column:
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")


def _lineage() -> list[Column]:
    return [
        C.wall_date("_generated_for_date").alias("generated_for_date"),
        F.col("_raw_row_id"),
        F.col("source_s3_key"),
        F.col("source_run_id"),
        F.col("extracted_at"),
    ]


def _finish(df: DataFrame, columns: list[str], run_ts) -> DataFrame:
    return df.select(*columns, "generated_for_date", F.col("_raw_row_id").alias("selected_raw_row_id"),
                     "source_s3_key", "source_run_id", _ts(run_ts).alias("transformed_at"))


# ---------------------------------------------------------------- conforming

def conformed_plan(stg: DataFrame) -> DataFrame:
    return stg.select(
        C.integer("plan_id", 1, C.SMALLINT_MAX, "smallint").alias("plan_id"),
        C.blank_to_null("plan_name").alias("plan_name"),
        C.money("monthly_price", 0, 1e8).alias("monthly_price"),
        C.money("estimated_monthly_variable_cost", 0, 1e8).alias("estimated_monthly_variable_cost"),
        C.integer("weekly_recorded_lesson_limit", 0, C.INT_MAX, "int", allow_dot_zero=True)
        .alias("weekly_recorded_lesson_limit"),
        C.integer("private_sessions_per_month", 0, C.INT_MAX, "int").alias("private_sessions_per_month"),
        C.boolean("is_paid_plan").alias("is_paid_plan"),
        *_lineage(),
    )


def conversion_event(raw_event: str, objective: Column) -> Column:
    """Delivered conversion event; the one implied by the objective if none was delivered.

    A blank or unknown text was delivered, so it becomes null and is not derived.
    """
    event = C.category(raw_event, T.CONVERSION_EVENTS)
    derived = F.when(objective == "acquisition", F.lit(T.OBJECTIVE_EVENT["acquisition"])) \
        .when(objective == "free-to-paid conversion", F.lit(T.OBJECTIVE_EVENT["free-to-paid conversion"]))
    return F.when(F.col(raw_event).isNull(), derived).otherwise(event)


def conformed_campaign(stg: DataFrame) -> DataFrame:
    objective = C.category("objective", T.OBJECTIVES)
    return stg.select(
        C.integer("campaign_id", 1, C.INT_MAX, "int").alias("campaign_id"),
        C.blank_to_null("campaign_name").alias("campaign_name"),
        C.category("channel", T.CHANNELS).alias("channel"),
        objective.alias("objective"),
        conversion_event("primary_conversion_event", objective).alias("primary_conversion_event"),
        C.wall_date("active_start_date").alias("active_start_date"),
        C.wall_date("active_end_date").alias("active_end_date"),
        C.share("default_treatment_share").alias("default_treatment_share"),
        C.boolean("is_evergreen").alias("is_evergreen"),
        *_lineage(),
    )


def conformed_customer(stg: DataFrame) -> DataFrame:
    return stg.select(
        C.integer("customer_id", 1, C.BIGINT_MAX, "bigint").alias("customer_id"),
        C.blank_to_null("prospect_key").alias("prospect_key"),
        C.email("email").alias("email"),
        C.instant("signup_timestamp").alias("signup_timestamp"),
        C.state("state").alias("state"),
        C.category("experience_level", T.EXPERIENCE_LEVELS).alias("experience_level"),
        C.category("initial_acquisition_channel", T.ACQUISITION_CHANNELS).alias("initial_acquisition_channel"),
        C.integer("first_campaign_id", 1, C.INT_MAX, "int", allow_dot_zero=True).alias("first_campaign_id"),
        C.instant("source_updated_at").alias("source_updated_at"),
        *_lineage(),
    )


def end_pair(end: Column, reason: Column) -> tuple[Column, Column]:
    """End time and end reason survive only together."""
    both = end.isNotNull() & reason.isNotNull()
    return F.when(both, end), F.when(both, reason)


def conformed_period(stg: DataFrame) -> DataFrame:
    end, reason = end_pair(C.instant("period_end_timestamp"), C.category("end_reason", T.END_REASONS))
    return stg.select(
        C.blank_to_null("subscription_period_id").alias("subscription_period_id"),
        C.integer("customer_id", 1, C.BIGINT_MAX, "bigint").alias("customer_id"),
        C.integer("plan_id", 1, C.SMALLINT_MAX, "smallint").alias("plan_id"),
        C.instant("period_start_timestamp").alias("period_start_timestamp"),
        end.alias("period_end_timestamp"),
        reason.alias("end_reason"),
        C.instant("source_updated_at").alias("source_updated_at"),
        *_lineage(),
    )


def conformed_payment(stg: DataFrame) -> DataFrame:
    return stg.select(
        C.blank_to_null("payment_id").alias("payment_id"),
        C.blank_to_null("subscription_period_id").alias("subscription_period_id"),
        C.integer("customer_id", 1, C.BIGINT_MAX, "bigint").alias("customer_id"),
        C.instant("payment_timestamp").alias("payment_timestamp"),
        C.money("amount", None, 1e8, signed_magnitude=True).alias("amount"),
        C.category("payment_type", T.PAYMENT_TYPES).alias("payment_type"),
        C.category("payment_status", T.PAYMENT_STATUSES).alias("payment_status"),
        C.integer("attempt_number", 1, C.INT_MAX, "int").alias("attempt_number"),
        C.instant("ingested_at").alias("ingested_at"),
        *_lineage(),
    )


def conformed_daily(stg: DataFrame) -> DataFrame:
    return stg.select(
        C.wall_date("metric_date").alias("metric_date"),
        C.integer("campaign_id", 1, C.INT_MAX, "int").alias("campaign_id"),
        C.integer("impressions", 0, C.BIGINT_MAX, "bigint").alias("impressions"),
        C.integer("clicks", 0, C.BIGINT_MAX, "bigint").alias("clicks"),
        C.money("spend", 0, 1e10, spark_type="decimal(12,2)").alias("spend"),
        C.integer("platform_attributed_conversions", 0, C.BIGINT_MAX, "bigint")
        .alias("platform_attributed_conversions"),
        C.instant("ingested_at").alias("ingested_at"),
        *_lineage(),
    )


def exposure(first_exposed_at: Column, assigned_at: Column) -> Column:
    """Exposure, unless it lies before the assignment; kept if the assignment time is unknown."""
    return F.when(assigned_at.isNull() | (first_exposed_at >= assigned_at), first_exposed_at)


def conformed_assignment(stg: DataFrame) -> DataFrame:
    assigned = C.instant("assigned_at")
    return stg.select(
        C.blank_to_null("assignment_id").alias("assignment_id"),
        C.integer("campaign_id", 1, C.INT_MAX, "int").alias("campaign_id"),
        C.window_id("measurement_window_id").alias("measurement_window_id"),
        C.blank_to_null("prospect_key").alias("prospect_key"),
        C.integer("customer_id", 1, C.BIGINT_MAX, "bigint", allow_dot_zero=True).alias("customer_id"),
        C.category("assignment_arm", T.ASSIGNMENT_ARMS).alias("assignment_arm"),
        assigned.alias("assigned_at"),
        exposure(C.instant("first_exposed_at"), assigned).alias("first_exposed_at"),
        C.instant("source_updated_at").alias("source_updated_at"),
        *_lineage(),
    )


CONFORMERS = {
    "dim_plan": conformed_plan,
    "dim_campaign": conformed_campaign,
    "dim_customer": conformed_customer,
    "fact_subscription_period": conformed_period,
    "fact_payment": conformed_payment,
    "fact_campaign_daily": conformed_daily,
    "fact_campaign_assignment": conformed_assignment,
}

# Typed key columns, as used to pick winners (before reference mapping).
TYPED_KEYS = {
    "dim_plan": ["plan_id"],
    "dim_campaign": ["campaign_id"],
    "dim_customer": ["customer_id"],
    "fact_subscription_period": ["subscription_period_id"],
    "fact_payment": ["payment_id"],
    "fact_campaign_daily": ["metric_date", "campaign_id"],
    "fact_campaign_assignment": ["assignment_id"],
}

# Column order of the typed tables (lineage columns follow).
TYPED_COLUMNS = {
    "dim_plan": ["plan_id", "plan_name", "monthly_price", "estimated_monthly_variable_cost",
                 "weekly_recorded_lesson_limit", "private_sessions_per_month", "is_paid_plan"],
    "dim_campaign": ["campaign_id", "campaign_name", "channel", "objective", "primary_conversion_event",
                     "active_start_date", "active_end_date", "default_treatment_share", "is_evergreen"],
    "dim_customer": ["customer_id", "prospect_key", "email", "signup_timestamp", "state", "experience_level",
                     "initial_acquisition_channel", "first_campaign_id", "source_updated_at"],
    "fact_subscription_period": ["subscription_period_id", "customer_id", "plan_id", "period_start_timestamp",
                                 "period_end_timestamp", "end_reason", "source_updated_at"],
    "fact_payment": ["payment_id", "subscription_period_id", "customer_id", "payment_timestamp", "amount",
                     "payment_type", "payment_status", "attempt_number", "ingested_at"],
    "fact_campaign_daily": ["metric_date", "campaign_id", "impressions", "clicks", "spend",
                            "platform_attributed_conversions", "ingested_at"],
    "fact_campaign_assignment": ["assignment_id", "campaign_id", "measurement_window_id", "prospect_key",
                                 "customer_id", "assignment_arm", "assigned_at", "first_exposed_at",
                                 "source_updated_at"],
}


def winners(table: str, conformed: DataFrame) -> DataFrame:
    """The winning delivery per typed key, before reference resolution."""
    if table in ("dim_plan", "dim_campaign"):
        order = [F.col("generated_for_date")]
    elif table == "fact_payment":
        order = [F.col("ingested_at")]
    elif table == "fact_campaign_daily":
        fully_valid = (F.col("impressions").isNotNull() & F.col("clicks").isNotNull()
                       & F.col("spend").isNotNull() & F.col("platform_attributed_conversions").isNotNull()
                       & F.col("ingested_at").isNotNull())
        order = [fully_valid, F.col("generated_for_date"), F.col("ingested_at")]
    else:
        order = [F.col("source_updated_at")]
    return latest_delivery(conformed, TYPED_KEYS[table], order)


def delivered_key(key: str) -> Column:
    """The conformed typed key of a staged delivery, as used to pick winners."""
    if key in ("subscription_period_id", "payment_id", "assignment_id"):
        return C.blank_to_null(key)
    if key == "metric_date":
        return C.wall_date(key)
    if key == "plan_id":
        return C.integer(key, 1, C.SMALLINT_MAX, "smallint")
    if key == "campaign_id":
        return C.integer(key, 1, C.INT_MAX, "int")
    if key == "customer_id":
        return C.integer(key, 1, C.BIGINT_MAX, "bigint")
    raise KeyError(key)


def winning_deliveries(table: str, stg: DataFrame) -> DataFrame:
    """The conformed winning delivery per typed key of staged rows.

    Only deliveries whose key came more than once are ranked and shuffled.
    They are told apart before conforming, so that no row is conformed twice.
    """
    keys = [delivered_key(k) for k in TYPED_KEYS[table]]
    keyed = stg
    for k in keys:
        keyed = keyed.where(k.isNotNull())
    repeated, conform = repeated_values(keyed, keys), CONFORMERS[table]
    return conform(rows_with(keyed, keys, repeated, others=True)).unionByName(
        winners(table, conform(rows_with(keyed, keys, repeated))))


# ---------------------------------------------------------------- typed tables

def dim_plan(stg: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return _finish(winning_deliveries("dim_plan", stg), TYPED_COLUMNS["dim_plan"], run_ts)


def unknown_campaign(spark, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The permanent unknown campaign member (-1)."""
    return spark.range(1).select(
        F.lit(T.UNKNOWN_CAMPAIGN_ID).cast("int").alias("campaign_id"),
        F.lit("Unknown Campaign").alias("campaign_name"),
        F.lit("unknown").alias("channel"),
        F.lit("unknown").alias("objective"),
        F.lit("unknown").alias("primary_conversion_event"),
        F.lit("1900-01-01").cast("date").alias("active_start_date"),
        F.lit(None).cast("date").alias("active_end_date"),
        F.lit(0).cast("decimal(5,4)").alias("default_treatment_share"),
        F.lit(False).alias("is_evergreen"),
        F.lit("1900-01-01").cast("date").alias("generated_for_date"),
        F.lit("__unknown__").alias("selected_raw_row_id"),
        F.lit("__synthetic__").alias("source_s3_key"),
        F.lit("__synthetic__").alias("source_run_id"),
        _ts(run_ts).alias("transformed_at"),
    )


def dim_campaign(stg: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    typed = _finish(winning_deliveries("dim_campaign", stg), TYPED_COLUMNS["dim_campaign"], run_ts)
    return add_member(typed, unknown_campaign(stg.sparkSession, run_ts), "campaign_id")


def dim_customer(stg: DataFrame, campaigns: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    won = winning_deliveries("dim_customer", stg)
    won = resolve_reference(won, "first_campaign_id", campaigns, "campaign_id", "optional_unknown",
                            broadcast_rows=BROADCAST_ROWS)
    return _finish(won, TYPED_COLUMNS["dim_customer"], run_ts)


def fact_subscription_period(stg: DataFrame, customers: DataFrame, plans: DataFrame,
                             run_ts=DEFAULT_RUN_TS) -> DataFrame:
    won = winning_deliveries("fact_subscription_period", stg)
    won = resolve_reference(won, "customer_id", customers, "customer_id", "null")
    won = resolve_reference(won, "plan_id", plans, "plan_id", "null", broadcast_rows=BROADCAST_ROWS)
    return _finish(won, TYPED_COLUMNS["fact_subscription_period"], run_ts)


def fact_payment(stg: DataFrame, periods: DataFrame, customers: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    won = winning_deliveries("fact_payment", stg)
    won = resolve_reference(won, "subscription_period_id", periods, "subscription_period_id", "null")
    won = resolve_reference(won, "customer_id", customers, "customer_id", "null")
    return _finish(won, TYPED_COLUMNS["fact_payment"], run_ts)


def fact_campaign_daily(stg: DataFrame, campaigns: DataFrame, run_ts=DEFAULT_RUN_TS,
                        fail_on_collision: bool = True) -> DataFrame:
    """Campaign days; unknown campaigns map to -1 after the winner is chosen.

    Two unknown campaigns on one day collide on (metric_date, -1); the
    result then fails when evaluated rather than silently keeping both.
    """
    won = winning_deliveries("fact_campaign_daily", stg)
    won = resolve_reference(won, "campaign_id", campaigns, "campaign_id", "unknown", broadcast_rows=BROADCAST_ROWS)
    out = _finish(won, TYPED_COLUMNS["fact_campaign_daily"], run_ts)
    if fail_on_collision:
        per_key = F.count(F.lit(1)).over(Window.partitionBy("metric_date", "campaign_id"))
        message = F.concat(F.lit("campaign day collides after mapping: "),
                           F.col("metric_date").cast("string"), F.lit("|"), F.col("campaign_id").cast("string"))
        out = out.withColumn("__per_key", per_key) \
            .where(F.when(F.col("__per_key") > 1, F.raise_error(message)).isNull()).drop("__per_key")
    return out


def fact_campaign_assignment(stg: DataFrame, campaigns: DataFrame, customers: DataFrame,
                             run_ts=DEFAULT_RUN_TS) -> DataFrame:
    won = winning_deliveries("fact_campaign_assignment", stg)
    won = resolve_reference(won, "campaign_id", campaigns, "campaign_id", "unknown", broadcast_rows=BROADCAST_ROWS)
    won = resolve_reference(won, "customer_id", customers, "customer_id", "null")
    return _finish(won, TYPED_COLUMNS["fact_campaign_assignment"], run_ts)


def reporting_cutoff(customers: DataFrame, periods: DataFrame, payments: DataFrame,
                     days: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row: the least of the five tables' newest generated dates, and the next UTC midnight."""
    newest = None
    for df in (customers, periods, payments, days, assignments):
        part = df.agg(F.max("generated_for_date").alias("d"))
        newest = part if newest is None else newest.unionByName(part)
    through = newest.agg(F.min("d").alias("data_through_date"))
    return through.select(
        "data_through_date",
        F.to_timestamp(F.date_add("data_through_date", 1)).alias("data_through_exclusive"),
    )


@dataclass
class TypedModels:
    """The seven typed tables of one staging snapshot, built lazily and once.

    ``store``, when given, is called as ``store(name, df)`` and returns the
    frame to use from then on, typically the table written out and read
    back, so later plans scan it instead of re-deriving it.
    """

    staging: dict[str, DataFrame]
    run_ts: object = DEFAULT_RUN_TS
    store: object = None
    _built: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            df = self._build(name)
            self._built[name] = self.store(name, df) if self.store is not None else df
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        s, ts = self.staging, self.run_ts
        if name == "dim_plan":
            return dim_plan(s["dim_plan"], ts)
        if name == "dim_campaign":
            return dim_campaign(s["dim_campaign"], ts)
        if name == "dim_customer":
            return dim_customer(s["dim_customer"], self["dim_campaign"], ts)
        if name == "fact_subscription_period":
            return fact_subscription_period(s["fact_subscription_period"], self["dim_customer"],
                                            self["dim_plan"], ts)
        if name == "fact_payment":
            return fact_payment(s["fact_payment"], self["fact_subscription_period"], self["dim_customer"], ts)
        if name == "fact_campaign_daily":
            return fact_campaign_daily(s["fact_campaign_daily"], self["dim_campaign"], ts)
        if name == "fact_campaign_assignment":
            return fact_campaign_assignment(s["fact_campaign_assignment"], self["dim_campaign"],
                                            self["dim_customer"], ts)
        if name == "reporting_cutoff":
            return reporting_cutoff(self["dim_customer"], self["fact_subscription_period"], self["fact_payment"],
                                    self["fact_campaign_daily"], self["fact_campaign_assignment"])
        raise KeyError(name)

    def set(self, name: str, df: DataFrame) -> None:
        self._built[name] = df
