"""Page archive checks, flattening and idempotent loading."""

import json

import pytest

from tarnlake import tables as T
from tarnlake.plans import ingest as I
from tarnlake.session import run_folder

RUN = "20260910T071700000000Z"
KEY = f"raw/incremental/dim_plan/extract_date=2026-09-10/run_id={RUN}/page-00001.json"


def page(rows, since=100, next_since=110, count=None, table="dim_plan", extracted="2026-09-10T07:17:00.000000+00:00",
         has_more=False, page_number=1):
    return json.dumps({"metadata": {"table_name": table, "load_type": "incremental", "page_number": page_number,
                                    "extracted_at": extracted},
                       "response": {"table_name": table, "since": since, "data": rows,
                                    "count": len(rows) if count is None else count, "next_since": next_since,
                                    "has_more": has_more}})


def plan_row(raw_id, **extra):
    row = {"_raw_row_id": raw_id, "_generated_for_date": "2026-09-09", "plan_id": "2", "plan_name": "Pro",
           "monthly_price": "20.00", "estimated_monthly_variable_cost": "4.00", "weekly_recorded_lesson_limit": None,
           "private_sessions_per_month": "1", "is_paid_plan": "true"}
    row.update(extra)
    return row


def files(spark, items):
    return spark.createDataFrame(items, "s3_key string, body string")


def empty_base(spark):
    base = run_folder(spark, "test-base")
    for t in T.SOURCE_TABLES:
        spark.createDataFrame([], T.staging_ddl(t)).write.parquet(f"{base}/stg_{t}.parquet")
    spark.createDataFrame([], T.manifest_ddl()).write.parquet(f"{base}/etl_loaded_object.parquet")
    return base


def test_load_keeps_first_copy_and_replay_adds_nothing(spark):
    base = empty_base(spark)
    p2 = KEY.replace("page-00001", "page-00002")
    items = [(KEY, page([plan_row(1), plan_row(1, plan_name="later copy")], has_more=True, next_since=110, since=0)),
             (p2, page([plan_row(1, plan_name="third"), plan_row(2)], since=110, next_since=120, page_number=2))]
    archive = files(spark, items)
    store = I.StagingStore(spark, base, run_folder(spark, "test-store"))
    first = {r.table_name: r for r in I.daily_incremental_load(archive, store, RUN, "2026-09-10 08:00:00").collect()}
    assert first["dim_plan"].loaded_rows == 2 and first["dim_plan"].final_cursor == 120
    staged = {r._raw_row_id: r.plan_name for r in store.staging("dim_plan").collect()}
    assert staged == {"1": "Pro", "2": "Pro"}
    manifest = {r.source_s3_key: r.source_row_count for r in store.manifest().collect()}
    assert manifest == {KEY: 2, p2: 2}
    again = {r.table_name: r for r in I.daily_incremental_load(archive, store, RUN, "2026-09-11 08:00:00").collect()}
    assert again["dim_plan"].skipped_pages == 2 and again["dim_plan"].loaded_rows == 0
    assert store.staging("dim_plan").count() == 2 and store.manifest().count() == 2


def test_rejected_run_writes_nothing(spark):
    base = empty_base(spark)
    archive = files(spark, [(KEY, page([plan_row(1)], count=5, since=0))])
    store = I.StagingStore(spark, base, run_folder(spark, "test-store"))
    try:
        I.daily_incremental_load(archive, store, RUN, "2026-09-10 08:00:00")
        raise AssertionError("the run should be rejected")
    except I.LoadRejected:
        pass
    assert store.staging("dim_plan").count() == 0 and store.manifest().count() == 0
