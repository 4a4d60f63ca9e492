"""Data-quality rules over every staged delivery, and the quality ledger.

Rules run on all deliveries, not only winners. Each issue row names the
source table, the raw row, its business key (the trimmed raw key, or
``<null>``), the column and the issue code, the raw value, whether the
delivery is the one its typed table selected, and its lineage.

Exact duplicates are found by aggregation, not by a window over the
payload: a group of identical copies may hold a large share of a table, and
an aggregate combines such a group on the map side instead of sorting it in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.functions import conform as C
from tarnlake.functions.conform import raw_order
from tarnlake.operators.audit import FOREIGN_KEYS
from tarnlake.operators.dedup import broadcast_if_small, changed_row_upsert, repeated_values, rows_with
from tarnlake.plans.typed import CONFORMERS, TYPED_KEYS, TypedModels, delivered_key, winners

ISSUE_COLUMNS = ["source_table", "raw_row_id", "business_key", "column_name", "issue_code", "raw_value",
                 "is_selected_delivery", "source_s3_key", "source_run_id"]
LEDGER_KEY = ["source_table", "raw_row_id", "column_name", "issue_code"]
ROW_COLUMN = "__row__"


def business_key(table: str) -> Column:
    if table == "fact_campaign_daily":
        return F.concat_ws("|", F.trim("metric_date"), F.trim("campaign_id"))
    return F.coalesce(F.trim(T.RAW_KEYS[table][0]), F.lit("<null>"))


def _selected(typed: DataFrame) -> DataFrame:
    return typed.select(F.col("selected_raw_row_id").alias("__sel")).distinct().withColumn("__is_sel", F.lit(True))


def _issues(table: str, stg: DataFrame, cond: Column, column: str, code: str, raw: Column,
            typed: DataFrame | None, selected: bool | None = None) -> DataFrame:
    rows = stg.where(cond).select(
        F.lit(table).alias("source_table"), F.col("_raw_row_id").alias("raw_row_id"),
        business_key(table).alias("business_key"), F.lit(column).alias("column_name"),
        F.lit(code).alias("issue_code"), raw.cast("string").alias("raw_value"),
        "source_s3_key", "source_run_id")
    if selected is not None:
        flag = F.lit(selected)
        out = rows.withColumn("is_selected_delivery", flag)
    else:
        out = rows.join(_selected(typed), F.col("raw_row_id") == F.col("__sel"), "left") \
            .withColumn("is_selected_delivery", F.coalesce(F.col("__is_sel"), F.lit(False)))
    return out.select(*ISSUE_COLUMNS)


def dq_missing_blank(stg: dict[str, DataFrame], typed: TypedModels) -> DataFrame:
    cust, daily = stg["dim_customer"], stg["fact_campaign_daily"]
    return (_issues("dim_customer", cust, F.col("email").isNull(), "email", "missing_value",
                    F.lit(None), typed["dim_customer"])
            .unionByName(_issues("dim_customer", cust, F.col("email").isNotNull() & (F.trim("email") == ""),
                                 "email", "blank_value", F.col("email"), typed["dim_customer"]))
            .unionByName(_issues("fact_campaign_daily", daily, F.col("clicks").isNotNull() & (F.trim("clicks") == ""),
                                 "clicks", "blank_value", F.col("clicks"), typed["fact_campaign_daily"])))


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(c) != "")


def dq_invalid_numeric(stg: dict[str, DataFrame], typed: TypedModels) -> DataFrame:
    pay, daily = stg["fact_payment"], stg["fact_campaign_daily"]
    amount_bad = C.money("amount", None, 1e8, signed_magnitude=True).isNull()
    spend_bad = C.money("spend", 0, 1e10, spark_type="decimal(12,2)").isNull()
    return (_issues("fact_payment", pay, _present("amount") & amount_bad, "amount", "invalid_numeric",
                    F.col("amount"), typed["fact_payment"])
            .unionByName(_issues("fact_campaign_daily", daily, _present("spend") & spend_bad, "spend",
                                 "invalid_numeric", F.col("spend"), typed["fact_campaign_daily"])))


def dq_unknown_reference(stg: dict[str, DataFrame], typed: TypedModels, campaigns: DataFrame | None = None) -> DataFrame:
    """Assignments to a campaign id that no delivery in ``campaigns`` (by default all of ``stg``) has."""
    digits = r"\A[0-9]+\z"
    # Ids of any length are compared as text without leading zeros.
    number = F.regexp_replace(F.trim("campaign_id"), r"\A0+(?=[0-9])", "")
    known = (stg["dim_campaign"] if campaigns is None else campaigns).where(F.trim("campaign_id").rlike(digits)).select(number.alias("__known")).distinct()
    asg = stg["fact_campaign_assignment"].where(F.trim("campaign_id").rlike(digits)).withColumn("__num", number)
    unknown = asg.join(known, F.col("__num") == F.col("__known"), "left_anti")
    return _issues("fact_campaign_assignment", unknown, F.lit(True), "campaign_id", "unknown_reference",
                   F.col("campaign_id"), typed["fact_campaign_assignment"])


def dq_null_pair(stg: dict[str, DataFrame], typed: TypedModels) -> DataFrame:
    per = stg["fact_subscription_period"]

    def missing(c):
        return F.col(c).isNull() | (F.trim(c) == "")

    cond = missing("period_end_timestamp") != missing("end_reason")
    return _issues("fact_subscription_period", per, cond, "period_end_timestamp,end_reason", "inconsistent_null_pair",
                   F.concat_ws("|", "period_end_timestamp", "end_reason"), typed["fact_subscription_period"])


def payload_columns(table: str) -> list[str]:
    cols = ["_generated_for_date", *T.BUSINESS_COLUMNS[table]]
    if table == "dim_campaign":
        cols.remove("primary_conversion_event")
    return cols


def payload_digest(table: str) -> Column:
    """128 bits of the SHA-256 of a delivery's payload; null, empty and shifted texts differ."""
    texts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in payload_columns(table)]
    digest = F.substring(F.unhex(F.sha2(F.concat(*texts), 256)), 1, 16)
    return F.coalesce(digest, F.lit(b""))  # never null, so that no check for it runs before rows are filtered


def exact_duplicates(table: str, stg: DataFrame) -> DataFrame:
    """Deliveries that repeat a newer identical payload (untrimmed, nulls equal).

    Payloads are grouped and looked up by their digests, so none is shuffled,
    and only those that may occur more than once get one.
    """
    columns = payload_columns(table)
    rows = rows_with(stg, columns, repeated_values(stg, columns)).withColumn("__payload", payload_digest(table))
    newest = rows.groupBy("__payload").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.max(F.struct(F.col("extracted_at").alias("x"), raw_order().alias("o"),
                       F.col("_raw_row_id").alias("id"))).alias("__newest"),
    ).where("__copies > 1").select("__payload", F.col("__newest.id").alias("__winner"))
    return rows.join(newest, "__payload").where(F.col("_raw_row_id") != F.col("__winner")).drop("__payload")


def dq_exact_duplicates(stg: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table in T.SOURCE_TABLES:
        part = _issues(table, exact_duplicates(table, stg[table]), F.lit(True), ROW_COLUMN, "exact_duplicate",
                       F.lit(None), None, selected=False)
        out = part if out is None else out.unionByName(part)
    return out


def _modelled(table: str, stg: DataFrame, typed: TypedModels | None) -> DataFrame:
    """Typed key and raw id of each winning delivery, from its typed table where that keeps the key as delivered."""
    if typed is None or table == "fact_campaign_daily":
        return winners(table, CONFORMERS[table](stg)).select(*TYPED_KEYS[table], "_raw_row_id")
    return typed[table].select(*TYPED_KEYS[table], F.col("selected_raw_row_id").alias("_raw_row_id"))


def dq_superseded(stg: dict[str, DataFrame], typed: TypedModels | None = None) -> DataFrame:
    """Deliveries that another one of their key won over; with ``typed``, winners aren't picked again.

    Only keys delivered more than once are looked up.
    """
    out = None
    for table in T.SOURCE_TABLES:
        keys = TYPED_KEYS[table]
        own = [f"__k_{k}" for k in keys]
        keyed = stg[table].select("*", *[delivered_key(k).alias(f"__k_{k}") for k in keys]).dropna(subset=own)
        repeated = repeated_values(keyed, own)
        keyed = rows_with(keyed, own, repeated)
        won = rows_with(_modelled(table, keyed.select(*stg[table].columns), typed), keys, repeated).select(
            *[F.col(k).alias(f"__w_{k}") for k in keys], F.col("_raw_row_id").alias("__winner"))
        cond = None
        for k in keys:
            part = F.col(f"__k_{k}") == F.col(f"__w_{k}")
            cond = part if cond is None else cond & part
        lost = keyed.join(won, cond).where(F.col("_raw_row_id") != F.col("__winner"))
        part = _issues(table, lost, F.lit(True), ROW_COLUMN, "superseded_delivery", F.lit(None), None, selected=False)
        out = part if out is None else out.unionByName(part)
    return out


def conforming() -> dict[str, dict[str, tuple[str, Column]]]:
    """By table and column, the issue that a lost value is, and the column as its typed table conforms it.

    Columns that take any text, and money whose losses are issues already, are not listed.
    """
    def whole(c: str, low: int, high: int, kind: str, dot: bool = False) -> tuple[str, Column]:
        return "invalid_numeric", C.integer(c, low, high, kind, allow_dot_zero=dot)

    def label(c: str, allowed: list[str]) -> tuple[str, Column]:
        return "invalid_category", C.category(c, allowed)

    def day(c: str) -> tuple[str, Column]:
        return "invalid_date", C.wall_date(c)

    def time(c: str) -> tuple[str, Column]:
        return "invalid_timestamp", C.instant(c)

    small, int_, big = (C.SMALLINT_MAX, "smallint"), (C.INT_MAX, "int"), (C.BIGINT_MAX, "bigint")
    rules = {
        "dim_plan": {
            "plan_id": whole("plan_id", 1, *small), "monthly_price": ("invalid_numeric", C.money("monthly_price", 0, 1e8)),
            "estimated_monthly_variable_cost": ("invalid_numeric", C.money("estimated_monthly_variable_cost", 0, 1e8)),
            "weekly_recorded_lesson_limit": whole("weekly_recorded_lesson_limit", 0, *int_, True),
            "private_sessions_per_month": whole("private_sessions_per_month", 0, *int_), "is_paid_plan": ("invalid_category", C.boolean("is_paid_plan"))},
        "dim_campaign": {
            "campaign_id": whole("campaign_id", 1, *int_), "channel": label("channel", T.CHANNELS), "objective": label("objective", T.OBJECTIVES),
            "primary_conversion_event": label("primary_conversion_event", T.CONVERSION_EVENTS),
            "active_start_date": day("active_start_date"), "active_end_date": day("active_end_date"),
            "default_treatment_share": ("invalid_numeric", C.share("default_treatment_share")), "is_evergreen": ("invalid_category", C.boolean("is_evergreen"))},
        "dim_customer": {
            "customer_id": whole("customer_id", 1, *big), "email": ("invalid_category", C.email("email")), "signup_timestamp": time("signup_timestamp"),
            "state": ("invalid_category", C.state("state")), "experience_level": label("experience_level", T.EXPERIENCE_LEVELS),
            "initial_acquisition_channel": label("initial_acquisition_channel", T.ACQUISITION_CHANNELS),
            "first_campaign_id": whole("first_campaign_id", 1, *int_, True), "source_updated_at": time("source_updated_at")},
        "fact_subscription_period": {
            "customer_id": whole("customer_id", 1, *big), "plan_id": whole("plan_id", 1, *small), "period_start_timestamp": time("period_start_timestamp"),
            "period_end_timestamp": time("period_end_timestamp"), "end_reason": label("end_reason", T.END_REASONS), "source_updated_at": time("source_updated_at")},
        "fact_payment": {
            "customer_id": whole("customer_id", 1, *big), "payment_timestamp": time("payment_timestamp"), "payment_type": label("payment_type", T.PAYMENT_TYPES),
            "payment_status": label("payment_status", T.PAYMENT_STATUSES), "attempt_number": whole("attempt_number", 1, *int_), "ingested_at": time("ingested_at")},
        "fact_campaign_daily": {
            "metric_date": day("metric_date"), "campaign_id": whole("campaign_id", 1, *int_), "impressions": whole("impressions", 0, *big),
            "clicks": whole("clicks", 0, *big), "platform_attributed_conversions": whole("platform_attributed_conversions", 0, *big),
            "ingested_at": time("ingested_at")},
        "fact_campaign_assignment": {
            "campaign_id": whole("campaign_id", 1, *int_), "measurement_window_id": ("invalid_category", C.window_id("measurement_window_id")),
            "customer_id": whole("customer_id", 1, *big, True), "assignment_arm": label("assignment_arm", T.ASSIGNMENT_ARMS),
            "assigned_at": time("assigned_at"), "first_exposed_at": time("first_exposed_at"), "source_updated_at": time("source_updated_at")},
    }
    return {table: {"_generated_for_date": day("_generated_for_date"), **own} for table, own in rules.items()}


def dq_lost_values(stg: dict[str, DataFrame], typed: TypedModels) -> DataFrame:
    """Delivered values that no typed table keeps and no quality issue names, one row per delivery and column.

    A value is lost when its text isn't blank but conforms to nothing, or when
    it names a plan, campaign, customer or period that doesn't exist. Each
    staging table is read once for the first kind.
    """
    out = None
    for table, columns in conforming().items():
        def lost(column: str, code: str) -> Column:
            return F.struct(F.lit(column).alias("column_name"), F.lit(code).alias("issue_code"), F.col(column).alias("raw_value"))

        base = ["_raw_row_id", "source_s3_key", "source_run_id", business_key(table).alias("business_key")]
        found = F.array_compact(F.array(*[F.when(_present(c) & value.isNull(), lost(c, code)) for c, (code, value) in columns.items()]))
        rows = stg[table].select(*base, F.explode(found).alias("x"))
        for child, column, parent, key in FOREIGN_KEYS:
            if child == table:
                value = columns[column][1] if column in columns else C.blank_to_null(column)
                known = typed[parent].select(F.col(key).alias("__known"))
                named = stg[table].select(*base, lost(column, "unknown_reference").alias("x"), value.alias("__value")).where("__value IS NOT NULL")
                rows = rows.unionByName(named.join(known, F.col("__value") == F.col("__known"), "left_anti").drop("__value"))
        part = rows.join(_selected(typed[table]), F.col("_raw_row_id") == F.col("__sel"), "left").select(
            F.lit(table).alias("source_table"), F.col("_raw_row_id").alias("raw_row_id"), "business_key", "x.column_name", "x.issue_code", "x.raw_value",
            F.coalesce("__is_sel", F.lit(False)).alias("is_selected_delivery"), "source_s3_key", "source_run_id")
        out = part if out is None else out.unionByName(part)
    reported = dq_unknown_reference(stg, typed).select("source_table", "raw_row_id", "column_name")
    return out.join(reported, reported.columns, "left_anti").select(*ISSUE_COLUMNS)


#: The issue rules: staged rows, typed tables and all staged campaigns to issues.
RULES = (
    lambda stg, typed, campaigns: dq_missing_blank(stg, typed),
    lambda stg, typed, campaigns: dq_invalid_numeric(stg, typed),
    dq_unknown_reference,
    lambda stg, typed, campaigns: dq_null_pair(stg, typed),
    lambda stg, typed, campaigns: dq_exact_duplicates(stg),
    lambda stg, typed, campaigns: dq_superseded(stg, typed),
)


def quality_issues(stg: dict[str, DataFrame], typed: TypedModels) -> DataFrame:
    """All issue rules of one run, one row per issue identity."""
    out = None
    for rule in RULES:
        found = rule(stg, typed, None)
        out = found if out is None else out.unionByName(found)
    return out


def _group(table: str) -> Column:
    """What deliveries that can change each other's issues share: their typed key, or the raw key if it has none."""
    typed = [delivered_key(k).cast("string") for k in TYPED_KEYS[table]]
    whole = F.lit(True)
    for k in typed:
        whole = whole & k.isNotNull()
    raw = [F.coalesce(F.concat(F.lit("="), F.col(k)), F.lit("-")) for k in T.RAW_KEYS[table]]
    return F.when(whole, F.concat_ws("|", F.lit("key"), *typed)).otherwise(F.concat_ws("|", F.lit("raw"), *raw))


def touched_groups(table: str, staged: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``staged`` that share a key with a row of ``new``.

    Issues of all other deliveries stay as they are: which delivery wins, which
    repeats another and which is superseded is settled among those of one key.
    """
    groups = broadcast_if_small(new.select(_group(table).alias("__group")).distinct())
    return staged.withColumn("__group", _group(table)).join(groups, "__group", "left_semi").drop("__group")


def empty_ledger(spark) -> DataFrame:
    schema = ", ".join([*(f"{c} string" for c in ISSUE_COLUMNS if c != "is_selected_delivery"),
                        "is_selected_delivery boolean", "detected_at timestamp"])
    return spark.createDataFrame([], schema).select(*ISSUE_COLUMNS, "detected_at")


def dq_ledger(issues: DataFrame, previous: DataFrame | None, run_ts) -> DataFrame:
    """Upsert this run's issues into the ledger by issue identity; old issues stay."""
    prior = previous if previous is not None else empty_ledger(issues.sparkSession)
    merged = changed_row_upsert(prior.select(*ISSUE_COLUMNS, "detected_at"), issues.select(*ISSUE_COLUMNS),
                                LEDGER_KEY, run_ts, audit_column="detected_at")
    return merged.drop("changed")


# ---------------------------------------------------------------- profile

def staging_profile(stg: dict[str, DataFrame]) -> DataFrame:
    """Per table: delivery, key and duplicate counts. Per column: nulls, blanks, labels."""
    out = None
    for table in T.SOURCE_TABLES:
        df = stg[table]
        keys = T.RAW_KEYS[table]
        key_ok = F.lit(True)
        for k in keys:
            key_ok = key_ok & F.trim(k).isNotNull()
        trimmed_key = F.struct(*[F.trim(k) for k in keys])
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("_raw_row_id").alias("raw_ids"),
            F.count_if(key_ok).alias("__keyed_rows"),
        )
        groups = df.where(key_ok).select(trimmed_key.alias("k")).distinct().agg(F.count(F.lit(1)).alias("key_groups"))
        payloads = df.select(*payload_columns(table)).distinct().agg(F.count(F.lit(1)).alias("__payloads"))
        trow = counts.crossJoin(groups).crossJoin(payloads).select(
            F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
            F.col("rows").cast("bigint"), F.col("raw_ids").cast("bigint"), F.col("key_groups").cast("bigint"),
            (F.col("__keyed_rows") - F.col("key_groups")).cast("bigint").alias("excess_deliveries"),
            (F.col("rows") - F.col("__payloads")).cast("bigint").alias("exact_duplicates"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("nulls", "blanks", "raw_labels", "normalized_labels")])
        cols = T.BUSINESS_COLUMNS[table]
        stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols]))
                            .alias("cv")).select("cv.c", "cv.v")
        distinct_values = stacked.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        per_col = distinct_values.groupBy("c").agg(
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(F.col("v").isNotNull() & (F.trim("v") == ""), F.col("n")).otherwise(0)).alias("blanks"),
            F.count("v").alias("raw_labels"),
        )
        norm = distinct_values.where(F.col("v").isNotNull() & (F.trim("v") != "")) \
            .select("c", F.lower(F.trim("v")).alias("nv")).distinct().groupBy("c").agg(
            F.count(F.lit(1)).alias("normalized_labels"))
        all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "c string")
        crow = all_cols.join(per_col, "c", "left").join(norm, "c", "left").select(
            F.lit(table).alias("table_name"), F.col("c").alias("column_name"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("rows", "raw_ids", "key_groups", "excess_deliveries",
                                                            "exact_duplicates")],
            F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.col("blanks"), F.lit(0)).cast("bigint").alias("blanks"),
            F.coalesce(F.col("raw_labels"), F.lit(0)).cast("bigint").alias("raw_labels"),
            F.coalesce(F.col("normalized_labels"), F.lit(0)).cast("bigint").alias("normalized_labels"))
        part = trow.unionByName(crow)
        out = part if out is None else out.unionByName(part)
    return out
