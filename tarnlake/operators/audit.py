"""Audits over typed tables, the quality ledger and reports.

Every audit returns a table of violations (empty when sound); callers stop
publishing when it is not. Counts are computed by aggregates on the
executors; only the violation rows travel to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tarnlake import tables as T

NULL_MARK = "␀"


def row_text(df: DataFrame) -> Column:
    """A text image of each row: nulls marked, timestamps to the microsecond."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        value = F.unix_micros(c).cast("string") if isinstance(f.dataType, TimestampType) else c.cast("string")
        parts.append(F.coalesce(F.concat(F.lit("v"), value), F.lit(NULL_MARK)))
    return F.concat_ws("␟", *parts)


def table_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """Row count and an order-free fingerprint: the sum of 60-bit row hashes, as text."""
    h = F.conv(F.substring(F.md5(row_text(df)), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h).alias("__s")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.coalesce(F.col("__s").cast("string"), F.lit("0")).alias("fingerprint"))


PRIMARY_KEYS = {
    "dim_plan": ["plan_id"], "dim_campaign": ["campaign_id"], "dim_customer": ["customer_id"],
    "fact_subscription_period": ["subscription_period_id"], "fact_payment": ["payment_id"],
    "fact_campaign_daily": ["metric_date", "campaign_id"], "fact_campaign_assignment": ["assignment_id"],
    "data_quality_issue": ["source_table", "raw_row_id", "column_name", "issue_code"],
}

LINEAGE_NOT_NULL = ["generated_for_date", "selected_raw_row_id", "source_s3_key", "source_run_id", "transformed_at"]


def _in(c: str, values: list[str]) -> Column:
    return F.col(c).isin(values)


def value_checks() -> dict[str, list[tuple[str, Column]]]:
    """Rule name and condition that must hold (a null value passes)."""
    return {
        "dim_plan": [
            ("plan_id_positive", F.col("plan_id") > 0),
            ("plan_name_not_blank", F.trim("plan_name") != ""),
            ("monthly_price_nonnegative", F.col("monthly_price") >= 0),
            ("variable_cost_nonnegative", F.col("estimated_monthly_variable_cost") >= 0),
            ("lesson_limit_nonnegative", F.col("weekly_recorded_lesson_limit") >= 0),
            ("private_sessions_nonnegative", F.col("private_sessions_per_month") >= 0),
        ],
        "dim_campaign": [
            ("campaign_id_valid", (F.col("campaign_id") > 0) | (F.col("campaign_id") == T.UNKNOWN_CAMPAIGN_ID)),
            ("campaign_name_not_blank", F.trim("campaign_name") != ""),
            ("channel_known", _in("channel", [*T.CHANNELS, "unknown"])),
            ("objective_known", _in("objective", [*T.OBJECTIVES, "unknown"])),
            ("conversion_event_known", _in("primary_conversion_event", [*T.CONVERSION_EVENTS, "unknown"])),
            ("share_in_unit_range", F.col("default_treatment_share").between(0, 1)),
            ("end_not_before_start", F.col("active_end_date") >= F.col("active_start_date")),
        ],
        "dim_customer": [
            ("customer_id_positive", F.col("customer_id") > 0),
            ("prospect_key_not_blank", F.trim("prospect_key") != ""),
            ("state_shape", F.col("state").rlike(r"\A[A-Z]{2}\z")),
            ("experience_known", _in("experience_level", T.EXPERIENCE_LEVELS)),
            ("acquisition_channel_known", _in("initial_acquisition_channel", T.ACQUISITION_CHANNELS)),
        ],
        "fact_subscription_period": [
            ("period_id_not_blank", F.trim("subscription_period_id") != ""),
            ("end_after_start", F.col("period_end_timestamp") > F.col("period_start_timestamp")),
            ("end_pair_complete", F.col("period_end_timestamp").isNull() == F.col("end_reason").isNull()),
            ("end_reason_known", _in("end_reason", T.END_REASONS)),
        ],
        "fact_payment": [
            ("payment_id_not_blank", F.trim("payment_id") != ""),
            ("payment_type_known", _in("payment_type", T.PAYMENT_TYPES)),
            ("payment_status_known", _in("payment_status", T.PAYMENT_STATUSES)),
            ("attempt_positive", F.col("attempt_number") >= 1),
        ],
        "fact_campaign_daily": [
            ("impressions_nonnegative", F.col("impressions") >= 0),
            ("clicks_nonnegative", F.col("clicks") >= 0),
            ("spend_nonnegative", F.col("spend") >= 0),
            ("conversions_nonnegative", F.col("platform_attributed_conversions") >= 0),
        ],
        "fact_campaign_assignment": [
            ("assignment_id_not_blank", F.trim("assignment_id") != ""),
            ("prospect_key_not_blank", F.trim("prospect_key") != ""),
            ("window_id_shape", F.col("measurement_window_id").rlike(r"\A[0-9]{4}_Q[1-4]\z")),
            ("arm_known", _in("assignment_arm", T.ASSIGNMENT_ARMS)),
            ("exposure_not_before_assignment", F.col("first_exposed_at") >= F.col("assigned_at")),
        ],
    }


# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("dim_customer", "first_campaign_id", "dim_campaign", "campaign_id"),
    ("fact_subscription_period", "customer_id", "dim_customer", "customer_id"),
    ("fact_subscription_period", "plan_id", "dim_plan", "plan_id"),
    ("fact_payment", "subscription_period_id", "fact_subscription_period", "subscription_period_id"),
    ("fact_payment", "customer_id", "dim_customer", "customer_id"),
    ("fact_campaign_daily", "campaign_id", "dim_campaign", "campaign_id"),
    ("fact_campaign_assignment", "campaign_id", "dim_campaign", "campaign_id"),
    ("fact_campaign_assignment", "customer_id", "dim_customer", "customer_id"),
]


def audit_constraints(models: dict[str, DataFrame]) -> DataFrame:
    """Key, not-null, value and foreign-key violations; one row per broken (table, rule).

    All single-row rules of a table are counted in one aggregate pass and
    unpivoted; key uniqueness and foreign keys add one aggregate each.
    """
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        if table not in models:
            continue
        df = models[table]
        not_null = F.lit(False)
        for k in keys:
            not_null = not_null | F.col(k).isNull()
        rules = [("primary_key_not_null", not_null)]
        lineage = LINEAGE_NOT_NULL if table != "data_quality_issue" else ["source_s3_key", "source_run_id", "detected_at"]
        rules += [(f"{c}_not_null", F.col(c).isNull()) for c in lineage if c in df.columns]
        rules += [(rule, ~holds) for rule, holds in value_checks().get(table, [])]
        counts = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"r{i}") for i, (_, v) in enumerate(rules)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
            for i, (name, _) in enumerate(rules)])).alias("x")).select(F.lit(table).alias("table_name"), "x.*")
        parts.append(stacked)
        dup = df.groupBy(*keys).count().where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v"))
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("primary_key_unique").alias("rule"),
                                F.col("v").cast("bigint").alias("violations")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in models or parent not in models:
            continue
        keys = models[parent].select(F.col(pcol).alias("__p")).distinct()
        orphans = models[child].where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__p"), "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit(f"fk_{col}").alias("rule"), F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("violations > 0")


def audit_lineage(models: dict[str, DataFrame], ledger: DataFrame | None, staging: dict[str, DataFrame]) -> DataFrame:
    """Typed and ledger rows whose selected raw id and run match no staged delivery."""
    parts = []
    for table in T.SOURCE_TABLES:
        if table not in models:
            continue
        df = models[table]
        if table == "dim_campaign":
            df = df.where(F.col("campaign_id") != T.UNKNOWN_CAMPAIGN_ID)
        staged = staging[table].select(F.col("_raw_row_id").alias("__id"), F.col("source_run_id").alias("__run"))
        bad = df.join(staged, (F.col("selected_raw_row_id") == F.col("__id")) & (F.col("source_run_id") == F.col("__run")),
                      "left_anti")
        parts.append(bad.select(F.lit(table).alias("table_name"), F.col("selected_raw_row_id").alias("raw_row_id")))
    if ledger is not None:
        for table in T.SOURCE_TABLES:
            staged = staging[table].select(F.col("_raw_row_id").alias("__id"), F.col("source_run_id").alias("__run"))
            rows = ledger.where(F.col("source_table") == table)
            bad = rows.join(staged, (F.col("raw_row_id") == F.col("__id")) & (F.col("source_run_id") == F.col("__run")),
                            "left_anti")
            parts.append(bad.select(F.lit("data_quality_issue").alias("table_name"), "raw_row_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def audit_grain(relations: dict[str, tuple[DataFrame, Sequence[str]]],
                laws: Sequence[tuple[str, str, DataFrame, DataFrame]] = ()) -> DataFrame:
    """Duplicate-grain counts per relation and broken parent-total laws.

    ``relations`` maps a name to (frame, key columns); grouping treats nulls
    as equal. ``laws`` are (relation, check, left one-value frame, right
    one-value frame) pairs that must be equal.
    """
    parts = []
    for name, (df, keys) in relations.items():
        dup = df.groupBy(*keys).count().where("count > 1").agg(F.count(F.lit(1)).alias("n"))
        parts.append(dup.where("n > 0").select(F.lit(name).alias("relation"), F.lit("duplicate_grain").alias("check"),
                                                F.col("n").cast("bigint").alias("left_value"),
                                                F.lit(0).cast("bigint").alias("right_value")))
    for name, check, left, right in laws:
        j = left.select(F.col(left.columns[0]).cast("bigint").alias("left_value")).crossJoin(
            right.select(F.col(right.columns[0]).cast("bigint").alias("right_value")))
        parts.append(j.where(~F.col("left_value").eqNullSafe(F.col("right_value"))).select(
            F.lit(name).alias("relation"), F.lit(check).alias("check"), "left_value", "right_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TOTALS = ["new_paid_customers", "movement_opening_paid", "movement_churned_paid", "retention_eligible",
          "retention_retained", "failed_billing_episodes", "recovered_episodes", "campaign_daily_rows",
          "incremental_windows", "final_90d_windows", "quality_issues", "sufficient_plan_clv_rows"]


def audit_reporting(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Reconciliation laws over the twelve totals; one row per broken law.

    ``counts`` is one row with customers, campaign_day_facts, ledger_rows, plans.
    """
    j = totals.crossJoin(counts)
    laws = [(f"nonnegative:{t}", F.col(t), F.lit(0), F.col(t).isNull() | (F.col(t) < 0)) for t in TOTALS]
    pairs = [
        ("new_paid_within_customers", "new_paid_customers", "customers", "<="),
        ("churned_within_opening", "movement_churned_paid", "movement_opening_paid", "<="),
        ("retained_within_eligible", "retention_retained", "retention_eligible", "<="),
        ("recovered_within_failed", "recovered_episodes", "failed_billing_episodes", "<="),
        ("daily_rows_within_facts", "campaign_daily_rows", "campaign_day_facts", "<="),
        ("final_within_windows", "final_90d_windows", "incremental_windows", "<="),
        ("issues_equal_ledger", "quality_issues", "ledger_rows", "=="),
        ("sufficient_clv_within_plans", "sufficient_plan_clv_rows", "plans", "<="),
    ]
    for name, left, right, op in pairs:
        broken = (F.col(left) > F.col(right)) if op == "<=" else ~F.col(left).eqNullSafe(F.col(right))
        laws.append((name, F.col(left), F.col(right), broken))
    rows = F.array(*[F.when(F.coalesce(b, F.lit(True)), F.struct(F.lit(n).alias("law"),
                                                                 lv.cast("bigint").alias("left_value"),
                                                                 rv.cast("bigint").alias("right_value")))
                     for n, lv, rv, b in laws])
    return j.select(F.explode(F.array_compact(rows)).alias("r")).select("r.*")


def table_counts(models: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Row counts per typed table and per ledger issue code, as (table_name, row_count)."""
    spark: SparkSession = ledger.sparkSession
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in models.items()]
    parts.append(ledger.groupBy("issue_code").count().select(
        F.concat(F.lit("data_quality_issue:"), F.col("issue_code")).alias("table_name"),
        F.col("count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if out is not None else spark.createDataFrame([], "table_name string, row_count bigint")


def audit_models(before: DataFrame, after: DataFrame, unknown_before: DataFrame, unknown_after: DataFrame,
                 cutoff_after: DataFrame) -> DataFrame:
    """Counts never fall, typed tables are not empty, the unknown member is unchanged, a cutoff exists."""
    b = before.select("table_name", F.col("row_count").alias("before_count"))
    a = after.select("table_name", F.col("row_count").alias("after_count"))
    j = b.join(a, "table_name", "full")
    fell = j.where(F.coalesce(F.col("after_count"), F.lit(0)) < F.coalesce(F.col("before_count"), F.lit(0))).select(
        "table_name", F.lit("count_fell").alias("rule"), "before_count", "after_count")
    typed = list(T.SOURCE_TABLES)
    empty = j.where(F.col("table_name").isin(typed) & (F.coalesce(F.col("after_count"), F.lit(0)) == 0)).select(
        "table_name", F.lit("empty").alias("rule"), "before_count", "after_count")
    changed = unknown_before.exceptAll(unknown_after).unionByName(unknown_after.exceptAll(unknown_before))
    unknown = changed.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(
        F.lit("dim_campaign").alias("table_name"), F.lit("unknown_member_changed").alias("rule"),
        F.lit(1).cast("bigint").alias("before_count"), F.lit(1).cast("bigint").alias("after_count"))
    cut = cutoff_after.agg(F.count("data_through_date").alias("n")).where("n = 0").select(
        F.lit("reporting_cutoff").alias("table_name"), F.lit("no_cutoff").alias("rule"),
        F.lit(1).cast("bigint").alias("before_count"), F.col("n").cast("bigint").alias("after_count"))
    return fell.unionByName(empty).unionByName(unknown).unionByName(cut)


#: Report columns through which a dashboard filters, by the dimension they refer to.
ROLE_COLUMNS = {
    "date": ["metric_date", "measurement_window_start", "paid_cohort_month", "month_start", "failure_month"],
    "plan": ["plan_id", "opening_plan_id", "initial_paid_plan_id"],
    "campaign": ["campaign_id", "first_campaign_id"],
    "tenure": ["month_number"],
}


def audit_relationships(reports: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Report rows that a filter on a dimension would lose: one row per report and role column, also if none is lost.

    ``dimensions`` holds, by the names of ``ROLE_COLUMNS``, frames whose first
    column is the key. Each report is read once and counted by value before
    anything is looked up.
    """
    dimension_of = {c: name for name, columns in ROLE_COLUMNS.items() for c in columns}
    roles = [(name, c, dimension_of[c]) for name, report in reports.items() for c in report.columns if c in dimension_of]
    counts = None
    for name in dict.fromkeys(name for name, _, _ in roles):
        own = [c for relation, c, _ in roles if relation == name]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in own]))
        part = reports[name].select(values.alias("x")).groupBy(F.lit(name).alias("relation_name"), "x.column_name", "x.value").count()
        counts = part if counts is None else counts.unionByName(part)
    known = None
    for name, dimension in dimensions.items():
        part = dimension.select(F.lit(name).alias("dimension"), F.col(dimension.columns[0]).cast("string").alias("value")).distinct()
        known = part if known is None else known.unionByName(part)
    expected = counts.sparkSession.createDataFrame(roles, "relation_name string, column_name string, dimension string")
    looked_up = F.broadcast(expected).join(counts, ["relation_name", "column_name"]).join(
        known.withColumn("known", F.lit(True)), ["dimension", "value"], "left")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    found = looked_up.groupBy("relation_name", "column_name").agg(
        F.sum("count").alias("report_rows"), rows_where(F.col("value").isNull()).alias("null_rows"),
        rows_where(F.col("value").isNotNull() & F.col("known").isNull()).alias("unmatched_rows"))
    return expected.join(found, ["relation_name", "column_name"], "left").na.fill(0).select(
        "relation_name", "column_name", "dimension", "report_rows", "null_rows", "unmatched_rows")


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """Keys of rows that only one of two versions has or whose values differ; null keys and values equal each other.

    Floating-point values may differ by ``tolerance``, relative to their size,
    since sums depend on the order in which tasks finish.
    """
    old = before.select(F.struct(*before.columns).alias("old"))
    new = after.select(F.struct(*before.columns).alias("new"))
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
    same = F.col("old").isNotNull() & F.col("new").isNotNull()
    for name, kind in before.dtypes:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        equal = a.eqNullSafe(b)
        if kind in ("double", "float"):
            equal = equal | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b), F.lit(1.0)), F.lit(False))
        same = same & equal
    return old.join(new, condition, "full").where(~same).select(*[F.coalesce(f"old.{k}", f"new.{k}").alias(k) for k in keys])
