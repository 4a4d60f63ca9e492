"""Quality rules on small staging rows built here (values are made up for the test)."""

from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.plans import quality as Q
from tarnlake.plans.typed import TypedModels, winning_deliveries


def staging(spark, table, rows):
    cols = T.staging_columns(table)
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in cols}
        base.update({"source_s3_key": f"raw/historical/{table}/extract_date=2026-09-01/run_id=R/page-00001.json",
                     "source_run_id": "R", "source_load_type": "historical", "source_page_number": 1,
                     "source_cursor_start": 0, "source_cursor_end": 10, "extracted_at": None, "loaded_at": None})
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    df = spark.createDataFrame(full, T.staging_ddl(table).replace(" timestamp", " string"))
    return df.withColumn("extracted_at", F.coalesce(F.col("extracted_at"), F.lit("2026-09-01 05:00:00")).cast("timestamp")) \
        .withColumn("loaded_at", F.lit("2026-09-01 06:00:00").cast("timestamp"))


def empty_staging(spark):
    return {t: spark.createDataFrame([], T.staging_ddl(t)) for t in T.SOURCE_TABLES}


def test_newer_invalid_spend_loses_and_is_flagged(spark):
    stg = empty_staging(spark)
    stg["fact_campaign_daily"] = staging(spark, "fact_campaign_daily", [
        {"_raw_row_id": "1", "_generated_for_date": "2024-01-02", "metric_date": "2024-01-01 00:00:00",
         "campaign_id": "101", "impressions": "10", "clicks": "1", "spend": "1.00",
         "platform_attributed_conversions": "0", "ingested_at": "2024-01-02 06:00:00+00:00"},
        {"_raw_row_id": "2", "_generated_for_date": "2024-01-05", "metric_date": "2024-01-01 00:00:00",
         "campaign_id": "101", "impressions": "10", "clicks": "", "spend": "unknown",
         "platform_attributed_conversions": "0", "ingested_at": "2024-01-05 06:00:00+00:00"}])
    stg["dim_campaign"] = staging(spark, "dim_campaign", [
        {"_raw_row_id": "1", "_generated_for_date": "2024-01-01", "campaign_id": "101", "campaign_name": "c",
         "channel": "email", "objective": "acquisition", "active_start_date": "2024-01-01"}])
    typed = TypedModels(stg)
    day = typed["fact_campaign_daily"].first()
    assert day.selected_raw_row_id == "1" and str(day.spend) == "1.00"
    issues = {(r.raw_row_id, r.column_name, r.issue_code, r.is_selected_delivery)
              for r in Q.quality_issues(stg, typed).collect()}
    assert ("2", "spend", "invalid_numeric", False) in issues
    assert ("2", "clicks", "blank_value", False) in issues
    assert ("2", "__row__", "superseded_delivery", False) in issues
    business = {r.business_key for r in Q.dq_superseded(stg).collect()}
    assert business == {"2024-01-01 00:00:00|101"}


def test_identical_payloads_flag_all_but_the_newest_twice(spark):
    stg = empty_staging(spark)
    same = {"_generated_for_date": "2024-01-01", "plan_id": "2", "plan_name": "Pro", "monthly_price": "20.00",
            "estimated_monthly_variable_cost": "4.00", "is_paid_plan": "true"}
    stg["dim_plan"] = staging(spark, "dim_plan", [{**same, "_raw_row_id": "9"}, {**same, "_raw_row_id": "10"},
                                                  {**same, "_raw_row_id": "8", "plan_name": " Pro"}])
    typed = TypedModels(stg)
    dups = {r.raw_row_id for r in Q.dq_exact_duplicates(stg).collect()}
    superseded = {r.raw_row_id for r in Q.dq_superseded(stg).collect()}
    assert dups == {"9"}
    assert superseded == {"9", "8"}
    assert typed["dim_plan"].first().selected_raw_row_id == "10"


def test_missing_blank_null_pair_and_unknown_reference(spark):
    stg = empty_staging(spark)
    stg["dim_customer"] = staging(spark, "dim_customer", [
        {"_raw_row_id": "1", "customer_id": " 5 ", "email": None},
        {"_raw_row_id": "2", "customer_id": None, "email": "  "}])
    stg["fact_subscription_period"] = staging(spark, "fact_subscription_period", [
        {"_raw_row_id": "3", "subscription_period_id": "sp_1", "period_end_timestamp": "2024-02-01 00:00:00+00:00",
         "end_reason": " "},
        {"_raw_row_id": "4", "subscription_period_id": "sp_2", "period_end_timestamp": None, "end_reason": None}])
    stg["dim_campaign"] = staging(spark, "dim_campaign", [{"_raw_row_id": "1", "campaign_id": "101"}])
    stg["fact_campaign_assignment"] = staging(spark, "fact_campaign_assignment", [
        {"_raw_row_id": "5", "assignment_id": "a", "campaign_id": "0101"},
        {"_raw_row_id": "6", "assignment_id": "b", "campaign_id": " 9999"},
        {"_raw_row_id": "7", "assignment_id": "c", "campaign_id": "x9"}])
    typed = TypedModels(stg)
    mb = {(r.raw_row_id, r.business_key, r.issue_code, r.raw_value, r.is_selected_delivery)
          for r in Q.dq_missing_blank(stg, typed).collect()}
    assert mb == {("1", "5", "missing_value", None, True), ("2", "<null>", "blank_value", "  ", False)}
    pair = Q.dq_null_pair(stg, typed).collect()
    assert [(r.raw_row_id, r.raw_value) for r in pair] == [("3", "2024-02-01 00:00:00+00:00| ")]
    unknown = [(r.raw_row_id, r.raw_value) for r in Q.dq_unknown_reference(stg, typed).collect()]
    assert unknown == [("6", " 9999")]


def test_ledger_keeps_old_issues_and_first_detection(spark):
    schema = ", ".join(f"{c} string" for c in Q.ISSUE_COLUMNS).replace("is_selected_delivery string",
                                                                      "is_selected_delivery boolean")
    first = spark.createDataFrame([("t", "1", "k", "c", "x", None, False, "s", "r"),
                                   ("t", "2", "k", "c", "x", None, False, "s", "r")], schema)
    ledger1 = Q.dq_ledger(first, None, "2026-09-10 00:00:00")
    second = spark.createDataFrame([("t", "1", "k", "c", "x", None, False, "s", "r"),
                                    ("t", "3", "k", "c", "x", None, True, "s", "r")], schema)
    ledger2 = {r.raw_row_id: str(r.detected_at) for r in Q.dq_ledger(second, ledger1, "2026-09-11 00:00:00").collect()}
    assert ledger2 == {"1": "2026-09-10 00:00:00", "2": "2026-09-10 00:00:00", "3": "2026-09-11 00:00:00"}


def test_payloads_are_told_apart_value_by_value(spark):
    stg = empty_staging(spark)
    same = {"_generated_for_date": "2024-01-01", "plan_id": "2"}
    stg["dim_plan"] = staging(spark, "dim_plan", [
        {**same, "_raw_row_id": "1", "plan_name": "a", "monthly_price": ""}, {**same, "_raw_row_id": "2", "plan_name": "a"},
        {**same, "_raw_row_id": "3", "monthly_price": "a"}, {**same, "_raw_row_id": "4", "plan_name": "a"}])
    found = Q.dq_exact_duplicates({**stg, "dim_customer": staging(spark, "dim_customer", [])})
    assert [r.raw_row_id for r in found.collect()] == ["2"]
    lookup = Q.exact_duplicates("dim_plan", stg["dim_plan"])._jdf.queryExecution().optimizedPlan().toString()
    assert "<=>" not in lookup  # rows are looked up by their digest, not column by column


def test_superseded_deliveries_are_those_that_typed_tables_left_out(spark, small):
    stg = T.read_all_staging(spark, small)
    found = sorted(map(repr, Q.dq_superseded(stg, TypedModels(stg)).collect()))
    assert found == sorted(map(repr, Q.dq_superseded(stg).collect())) and found


def test_only_payments_delivered_again_are_ranked(spark):
    """Payments made up for the test: one delivered once, one twice, one without an id."""
    rows = staging(spark, "fact_payment", [
        {"_raw_row_id": "1", "payment_id": "once"}, {"_raw_row_id": "2", "payment_id": " twice", "ingested_at": "2024-01-02 00:00:00"},
        {"_raw_row_id": "3", "payment_id": "twice ", "ingested_at": "2024-01-01 00:00:00"}, {"_raw_row_id": "4", "payment_id": " "}])
    won = winning_deliveries("fact_payment", rows)
    assert {r.payment_id: r._raw_row_id for r in won.collect()} == {"once": "1", "twice": "2"}
    assert "Union" in won._jdf.queryExecution().optimizedPlan().toString()
