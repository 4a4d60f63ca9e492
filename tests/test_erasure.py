"""Erasure of long-gone customers on the small tables and on made-up page files."""

import json
import os

import pytest

from tarnlake import tables as T
from tarnlake.plans import erasure, jobs
from tarnlake.session import run_folder

SINCE = "2025-09-08 00:00:00"


def test_erasure_leaves_every_report_as_it_is(spark, small):
    before = jobs.snapshot(spark, small)
    gone = {r.gone_id for r in erasure.long_gone_customers(before["fact_subscription_period"], SINCE).collect()}
    staged = before.staging["dim_customer"].collect()
    theirs = [r for r in staged if r.customer_id and r.customer_id.strip() in {str(g) for g in gone}]
    assert theirs
    one = next(r for r in theirs if r.email and "@" in r.email and r.prospect_key)
    other = next(r for r in staged if r not in theirs and r.email and "@" in r.email and r.prospect_key)
    # Files made up for the test, holding people of the staged tables.
    rows = [{"_raw_row_id": 1, "customer_id": p.customer_id, "prospect_key": p.prospect_key, "email": p.email, "state": "é"} for p in (one, other)]
    page = json.dumps({"metadata": {"n": 10**20}, "response": {"data": rows, "count": 2}})
    root = "raw/incremental/dim_customer/extract_date=2026-09-08/run_id=R"
    files = spark.createDataFrame([(f"{root}/page-00001.json", page), (f"{root}/page-00002.json", page[:-9]), (f"{root}/page-00003.json", '{"a": '),
                                   ("note.txt", f"please call {one.email}, thanks"), ("other.txt", f"please call {other.email}"), ("_SUCCESS", "")],
                                  "s3_key string, body string")
    out = run_folder(spark, "erased")
    keys = {name: jobs.REPORT_KEYS[name] for name in ("campaign_experiment_arm", "new_paid_customers_monthly")}
    counts = erasure.erase_customers(before, lambda s: jobs.Snapshot(spark, small, staging=s), files, out, SINCE, keys)
    counts = {r.table_name: r.changed_rows for r in counts.collect()}

    old_keys = {r.prospect_key.strip() for r in theirs if r.prospect_key and r.prospect_key.strip()}
    after = {r._raw_row_id: r for r in spark.read.parquet(f"{out}/stg_dim_customer.parquet").collect()}
    assert len(after) == len(staged)
    new_key = {}
    for r in staged:
        a = after[r._raw_row_id]
        key = r.prospect_key.strip() if r.prospect_key else None
        assert a.email == (None if r in theirs else r.email)
        if key in old_keys:
            assert new_key.setdefault(key, a.prospect_key) == a.prospect_key != key
        else:
            assert a.prospect_key == r.prospect_key
        assert [a[c] for c in staged[0].__fields__ if c not in ("email", "prospect_key")] == [r[c] for c in staged[0].__fields__ if c not in ("email", "prospect_key")]
    assert len(set(new_key.values())) == len(new_key) == len(old_keys)
    assert counts["stg_dim_customer"] == sum(after[r._raw_row_id] != r for r in staged)

    assigned = before.staging["fact_campaign_assignment"].where("prospect_key IS NOT NULL").collect()
    new_assigned = {r._raw_row_id: r.prospect_key for r in spark.read.parquet(f"{out}/stg_fact_campaign_assignment.parquet").collect()}
    moved = [r for r in assigned if r.prospect_key.strip() in old_keys]
    assert counts["stg_fact_campaign_assignment"] == len(moved) == sum(new_assigned[r._raw_row_id] != r.prospect_key for r in assigned)
    assert all(new_assigned[r._raw_row_id] == new_key[r.prospect_key.strip()] for r in moved)

    bodies = {os.path.basename(r.s3_key): r.body for r in spark.read.parquet(f"{out}/raw_page_files.parquet").collect()}
    rows[0] |= {"email": None, "prospect_key": new_key[one.prospect_key.strip()]}
    assert json.loads(bodies.pop("page-00001.json")) == {"metadata": {"n": 10**20}, "response": {"data": rows, "count": 2}}
    assert bodies == {"page-00002.json": "", "page-00003.json": '{"a": ', "note.txt": "", "other.txt": f"please call {other.email}", "_SUCCESS": ""}
    assert counts["raw_page_files"] == 3


def test_a_changed_report_stops_the_erasure(spark, small):
    before = jobs.snapshot(spark, small)

    def lossy(staging):
        return jobs.Snapshot(spark, small, staging=staging | {"dim_customer": staging["dim_customer"].where("customer_id > '100020'")})

    with pytest.raises(erasure.ErasureFailed, match="new_paid_customers_monthly"):
        erasure.erase_customers(before, lossy, T.read_archive(spark, small), run_folder(spark, "erased"), SINCE,
                                {"new_paid_customers_monthly": jobs.REPORT_KEYS["new_paid_customers_monthly"]})
