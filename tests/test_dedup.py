from pyspark.sql import functions as F

from tarnlake.operators.dedup import (
    changed_row_upsert,
    latest_delivery,
    left_join_non_null,
    repeated_values,
    resolve_reference,
    rows_with,
)


def test_latest_delivery_orders_raw_ids_numerically(spark):
    df = spark.createDataFrame(
        [("k", "9", "2026-01-01 00:00:00", 1), ("k", "10", "2026-01-01 00:00:00", 1),
         ("j", "5", "2026-01-01 00:00:00", None), ("j", "3", "2026-01-01 00:00:00", 2), (None, "7", "2026-01-01 00:00:00", 9)],
        "key string, _raw_row_id string, extracted_at string, v int").withColumn("extracted_at", F.col("extracted_at").cast("timestamp"))
    out = {r.key: r._raw_row_id for r in latest_delivery(df, ["key"], [F.col("v")]).collect()}
    assert out == {"k": "10", "j": "3"}


def test_latest_delivery_survives_a_hot_key(spark):
    rows = [("hot", str(i), "2026-01-01 00:00:00", i % 7) for i in range(5000)] + [("cold", "1", "2026-01-01 00:00:00", 1)]
    df = spark.createDataFrame(rows, "key string, _raw_row_id string, extracted_at string, v int") \
        .withColumn("extracted_at", F.col("extracted_at").cast("timestamp"))
    out = {r.key: r._raw_row_id for r in latest_delivery(df, ["key"], [F.col("v")]).collect()}
    assert out == {"hot": "4997", "cold": "1"}


def test_resolve_reference_policies_keep_rows(spark):
    facts = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id int, ref int")
    dim = spark.createDataFrame([(10,), (10,)], "key int")
    got = {}
    for policy in ("null", "unknown", "optional_unknown"):
        rows = resolve_reference(facts, "ref", dim, "key", policy).orderBy("id").collect()
        got[policy] = [r.ref for r in rows]
    assert got == {"null": [10, None, None], "unknown": [10, -1, -1], "optional_unknown": [10, -1, None]}


def test_changed_row_upsert_touches_only_changes(spark):
    schema = "k int, v string, transformed_at timestamp"
    target = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "c", None)], schema) \
        .withColumn("transformed_at", F.lit("2026-09-01").cast("timestamp"))
    source = spark.createDataFrame([(1, "a"), (2, None), (4, "d"), (3, "changed")], "k int, v string")
    out = {r.k: r for r in changed_row_upsert(target, source, ["k"], "2026-09-10 00:00:00").collect()}
    assert not out[1].changed and str(out[1].transformed_at) == "2026-09-01 00:00:00"
    assert not out[2].changed
    assert out[3].changed and out[3].v == "changed" and str(out[3].transformed_at) == "2026-09-10 00:00:00"
    assert out[4].changed
    again = changed_row_upsert(target.unionByName(spark.createDataFrame([], schema)), target.drop("transformed_at"),
                               ["k"], "2026-09-11 00:00:00")
    assert again.where("changed").count() == 0


def test_frozen_rows_are_never_overwritten(spark):
    target = spark.createDataFrame([(-1, "Unknown")], "k int, v string").withColumn("transformed_at", F.lit(None).cast("timestamp"))
    source = spark.createDataFrame([(-1, "replaced")], "k int, v string")
    row = changed_row_upsert(target, source, ["k"], "2026-09-10 00:00:00", frozen="k = -1").first()
    assert row.v == "Unknown" and not row.changed


def test_left_join_reads_its_left_side_once_and_spreads_null_keys(spark):
    facts = spark.range(400).select("id", F.when(F.col("id") < 20, F.col("id")).alias("ref"))
    dim = spark.range(10).select(F.col("id").alias("key"), F.lit("known").alias("label"))
    joined = left_join_non_null(facts, dim.hint("shuffle_merge"), "ref", "key")
    assert joined.columns == ["id", "ref", "label"]
    assert joined.count() == 400 and joined.where("label = 'known'").count() == 10
    assert joined._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert joined.where("ref IS NULL").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_of_keys_that_come_once_are_never_grouped(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 3)], "key string, v int")
    repeated = repeated_values(rows, ["key"])
    assert sorted(r.v for r in rows_with(rows, ["key"], repeated).collect()) == [1, 2]
    assert sorted(r.v for r in rows_with(rows, ["key"], repeated, others=True).collect()) == [1, 3]
    # With too many repeated values to look up, every row counts as having one.
    assert repeated_values(rows, ["key"], max_values=0) is None
    assert rows_with(rows, ["key"], None).count() == 4 and rows_with(rows, ["key"], None, others=True).isEmpty()
