"""Jobs over the given tables: reference SQL, grains, reruns and batch/stream agreement."""

import pytest
from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.operators import audit as V
from tarnlake.plans import jobs, oracle
from tarnlake.plans import refresh as P
from tarnlake.session import run_folder

from compare import same_rows


@pytest.mark.parametrize("name", oracle.NAMES)
def test_matches_reference_sql(spark, medium, name):
    job = getattr(jobs, name)
    same_rows(job(spark, medium), medium, oracle.load(name))


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_typed_tables_are_unique_at_their_keys(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    snap = jobs.Snapshot(spark, folder, materialize=False)
    for table, keys in V.PRIMARY_KEYS.items():
        if table in T.SOURCE_TABLES:
            assert snap[table].groupBy(*keys).count().where("count > 1").count() == 0, table


def test_reports_hold_their_grain_and_parent_totals(spark, small):
    assert jobs.audit_grain(spark, small).count() == 0
    assert jobs.audit_reporting(spark, small).count() == 0
    assert jobs.audit_constraints(spark, small).count() == 0
    assert jobs.audit_lineage(spark, small).count() == 0


def test_cutoff_is_the_least_newest_generated_date(spark, medium):
    row = jobs.reporting_cutoff(spark, medium).first()
    assert str(row.data_through_date) == "2026-09-07" and str(row.data_through_exclusive) == "2026-09-08 00:00:00"


def test_input_order_does_not_matter(spark, small):
    staging = T.read_all_staging(spark, small)
    shuffled = {t: df.repartition(7, F.rand(3)) for t, df in staging.items()}
    a = jobs.Snapshot(spark, small, staging=staging, materialize=True).report("monthly_paid_movement")
    b = jobs.Snapshot(spark, small, staging=shuffled, materialize=True).report("monthly_paid_movement")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_transform_rerun_keeps_fingerprints(spark, small):
    staging = T.read_all_staging(spark, small)
    warehouse = P.Warehouse(spark, run_folder(spark, "test-warehouse"))
    P.analytics_transform(staging, warehouse).collect()
    first = {n: V.table_fingerprint(warehouse.table(n), n).first() for n in P.PUBLISHED_TABLES}
    P.analytics_transform(staging, warehouse, "2026-09-11 00:00:00").collect()
    second = {n: V.table_fingerprint(warehouse.table(n), n).first() for n in P.PUBLISHED_TABLES}
    assert first == second


def test_prorated_months_add_up_to_the_window_cost(spark, small):
    snap = jobs.Snapshot(spark, small)
    monthly = snap["monthly_contribution"].agg(F.sum("prorated_service_cost")).first()[0]
    direct = jobs.prorate_intervals(spark, small).agg(F.sum("prorated_service_cost")).first()[0]
    assert monthly == direct


@pytest.mark.parametrize("name", ["monthly_paid_movement", "customer_value", "campaign_incremental_performance",
                                  "payment_recovery", "data_quality_summary"])
def test_report_plans_stay_on_the_jvm_without_cartesian_products(spark, small, name):
    plan = jobs.snapshot(spark, small).report(name)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "CartesianProduct" not in plan
