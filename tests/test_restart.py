"""Loads that stop part way, repeat or arrive in pieces, and reports over odd rows."""

from pyspark.sql import functions as F

from tarnlake import tables as T
from tarnlake.plans import ingest as I
from tarnlake.plans import jobs
from tarnlake.plans import measures as M
from tarnlake.plans import quality as Q
from tarnlake.plans import reports as R
from tarnlake.session import run_folder
from tarnlake.streaming.ingest import stream_staging_ingest
from test_ingest import KEY, RUN, empty_base, files, page, plan_row

AT = "2026-09-10 08:00:00"


def test_load_restarts_after_a_stop_in_the_manifest_write(spark):
    store = I.StagingStore(spark, empty_base(spark), run_folder(spark, "test-store"))
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store.root}/etl_loaded_object/batch={RUN}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    archive = files(spark, [(KEY, page([plan_row(1), plan_row(2)], since=0))])
    loaded = {r.table_name: r.loaded_rows for r in I.daily_incremental_load(archive, store, RUN, AT).collect()}
    assert loaded["dim_plan"] == 2
    assert store.staging("dim_plan").count() == 2 and store.manifest().count() == 1


def test_stream_judges_a_run_whole(spark):
    # Made-up archive: a sound run, and a later one in which one page of two tables has a wrong count.
    bad = KEY.replace(RUN, "20260911T071700000000Z").replace("2026-09-10", "2026-09-11")
    late = "2026-09-11T07:17:00.000000+00:00"
    rows = [(KEY, page([plan_row(1)], since=0)), (bad, page([plan_row(2)], since=110, next_since=120, extracted=late)),
            (bad.replace("dim_plan", "dim_campaign"), page([], count=3, since=0, table="dim_campaign", extracted=late))]
    archive = run_folder(spark, "test-archive")
    files(spark, rows).select("s3_key", F.col("body").alias("value")).write.partitionBy("s3_key").text(archive)
    for size in (1, None):
        store = I.StagingStore(spark, empty_base(spark), run_folder(spark, "test-store"))
        got = stream_staging_ingest(spark, archive, store, run_folder(spark, "test-stream"), AT, size).collect()
        assert [(r.source_s3_key, r.rows_added) for r in got] == [(KEY, 1)]


def test_late_pages_equal_a_batch_load(spark):
    # Made-up archive of two runs: plans and campaigns in the first, plans that go on from them in the second.
    later = KEY.replace(RUN, "20260911T071700000000Z").replace("2026-09-10", "2026-09-11")
    pages = [(KEY, page([plan_row(1), plan_row(2)], since=0)),
             (KEY.replace("dim_plan", "dim_campaign"), page([campaign_row(5)], since=0, next_since=20, table="dim_campaign")),
             (later, page([plan_row(2), plan_row(3)], since=110, next_since=120, extracted="2026-09-11T07:17:00.000000+00:00"))]
    batch = I.StagingStore(spark, empty_base(spark), run_folder(spark, "test-store"))
    for run in (RUN, "20260911T071700000000Z"):
        I.daily_incremental_load(files(spark, pages), batch, run, AT)

    def state(store):
        staged = [sorted(map(repr, store.staging(t).collect())) for t in ("dim_plan", "dim_campaign")]
        return staged, sorted(map(repr, store.manifest().collect()))

    for order in ([[2], [1], [0]], [[2, 0], [1]]):
        store, archive, progress = (run_folder(spark, f"test-{n}") for n in ("late-store", "late-archive", "late-stream"))
        store = I.StagingStore(spark, empty_base(spark), store)
        for part in order:
            files(spark, [pages[i] for i in part]).select("s3_key", F.col("body").alias("value")).write.mode("append").partitionBy("s3_key").text(archive)
            got = stream_staging_ingest(spark, archive, store, progress, AT)
        assert state(store) == state(batch)
        assert {r.source_s3_key: r.rows_added for r in got.collect()} == {pages[0][0]: 2, pages[1][0]: 1, pages[2][0]: 1}


def campaign_row(raw_id):
    names = ["_generated_for_date", *T.BUSINESS_COLUMNS["dim_campaign"]]
    return {"_raw_row_id": raw_id, **dict.fromkeys(names), "campaign_id": "7"}


def test_rows_count_once_their_manifest_is_written(spark):
    store = I.StagingStore(spark, empty_base(spark), run_folder(spark, "test-store"))
    archive = files(spark, [(KEY, page([plan_row(1)], since=0))])
    I.daily_incremental_load(archive, store, RUN, AT)
    store.write_staging("dim_plan", "stopped", store.staging("dim_plan").withColumn("_raw_row_id", F.lit("9")))
    assert [r._raw_row_id for r in store.staging("dim_plan").collect()] == ["1"]


def test_campaign_ids_longer_than_any_number(spark, small):
    staging = jobs.snapshot(spark, small).staging
    assignments = staging["fact_campaign_assignment"].limit(2).withColumn("campaign_id", F.lit("9" * 40))
    typed = jobs.snapshot(spark, small).typed
    found = Q.dq_unknown_reference(staging | {"fact_campaign_assignment": assignments}, typed).collect()
    assert len(found) == 2


def test_channel_without_value_keeps_its_row(spark):
    clv = spark.createDataFrame(
        [("plan_and_channel", "organic", 100.0, 3), ("plan_and_channel", "organic", None, 9), ("plan_and_channel", "paid search", None, 2)],
        "segment_level string, initial_acquisition_channel string, expected_12m_paid_clv double, new_paid_weight bigint")
    got = {r.initial_acquisition_channel: r.expected_clv for r in M.expected_clv(clv, True).collect()}
    assert got == {"organic": 100.0, "paid search": None}


def test_malformed_window_has_no_missing_days(spark, medium):
    found = R.campaign_incremental_performance(
        jobs.snapshot(spark, medium).report("campaign_experiment_arm"), jobs.snapshot(spark, medium)["fact_campaign_daily"])
    odd = found.where("measurement_window_id IS NULL").collect()
    assert odd and all(r.missing_spend_days == 0 for r in odd)


def test_reports_do_not_depend_on_the_session_time_zone(spark, small):
    expected = sorted(map(tuple, jobs.new_paid_customers_monthly(spark, small).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, jobs.new_paid_customers_monthly(spark.newSession(), small).collect()), key=repr) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_sees_new_files(spark):
    folder = run_folder(spark, "test-files")
    spark.range(3).write.parquet(f"{folder}/a.parquet")
    before = jobs._fingerprint(spark, folder)
    assert before == jobs._fingerprint(spark, folder)
    spark.range(4).write.parquet(f"{folder}/b.parquet")
    assert before != jobs._fingerprint(spark, folder)
