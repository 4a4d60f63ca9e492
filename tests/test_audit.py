"""Audits must name what is broken; the rows here are made up to break one rule each."""

from pyspark.sql import functions as F

from tarnlake.operators import audit as V


def test_constraints_name_every_broken_rule(spark):
    columns = ("assignment_id string, prospect_key string, measurement_window_id string, assignment_arm string, "
               "assigned_at string, first_exposed_at string, campaign_id int, selected_raw_row_id string, source_s3_key string, "
               "source_run_id string, transformed_at string")
    sound = ["a", "p", "2024_Q1", "treatment", "2024-01-02", "2024-01-03", 1, "5", "k", "r", "2024-01-01"]
    changes = [("a1", {}), ("a2", {1: " "}), ("a3", {2: "Q1"}), ("a4", {3: "other"}), ("a5", {5: "2024-01-01"}),
               ("a6", {6: 9}), ("a7", {7: None}), ("a8", {8: None}), ("a9", {9: None}), ("b1", {10: None}), ("b2", {}), ("b2", {}),
               (" ", {}), (None, {})]
    rows = [tuple(change.get(i, name if i == 0 else v) for i, v in enumerate(sound)) for name, change in changes]
    models = {"fact_campaign_assignment": spark.createDataFrame(rows, columns)}
    one = spark.createDataFrame([(1, "name", "email", "k", "5", "r", "now")],
                                "campaign_id int, campaign_name string, channel string, source_s3_key string, "
                                "selected_raw_row_id string, source_run_id string, transformed_at string")
    for c in ("objective", "primary_conversion_event"):
        one = one.withColumn(c, F.lit("unknown"))
    for c in ("default_treatment_share", "active_start_date", "active_end_date"):
        one = one.withColumn(c, F.lit(None).cast("double"))
    found = {(r.table_name, r.rule): r.violations for r in V.audit_constraints(models | {"dim_campaign": one}).collect()}
    found.pop(("dim_campaign", "channel_known"), None)
    table = "fact_campaign_assignment"
    single = ["primary_key_not_null", "selected_raw_row_id_not_null", "source_s3_key_not_null", "source_run_id_not_null",
              "transformed_at_not_null", "assignment_id_not_blank", "prospect_key_not_blank", "window_id_shape", "arm_known",
              "exposure_not_before_assignment", "fk_campaign_id"]
    assert found == {(table, rule): 1 for rule in single} | {(table, "primary_key_unique"): 2}


def test_every_reporting_law_can_break(spark):
    counts = {"customers": 10, "campaign_day_facts": 10, "ledger_rows": 5, "plans": 3}
    sound = dict.fromkeys(V.TOTALS, 1) | {"quality_issues": 5}
    broken = {"new_paid_within_customers": {"new_paid_customers": 11}, "churned_within_opening": {"movement_churned_paid": 2},
              "retained_within_eligible": {"retention_retained": 2}, "recovered_within_failed": {"recovered_episodes": 2},
              "daily_rows_within_facts": {"campaign_daily_rows": 11}, "final_within_windows": {"final_90d_windows": 2},
              "issues_equal_ledger": {"quality_issues": 4}, "sufficient_clv_within_plans": {"sufficient_plan_clv_rows": 4}}

    def laws(change):
        kind = ", ".join(f"{c} bigint" for c in V.TOTALS)
        totals = spark.createDataFrame([tuple((sound | change)[c] for c in V.TOTALS)], kind)
        have = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts))
        return {r.law for r in V.audit_reporting(totals, have).collect()}

    assert laws({}) == set()
    for law, change in broken.items():
        assert laws(change) == {law}
    assert "nonnegative:retention_eligible" in laws({"retention_eligible": -1})


def test_grain_and_parent_totals(spark):
    twice = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    three, four = (spark.createDataFrame([(n,)], "n int") for n in (3, 4))
    got = V.audit_grain({"report": (twice, ["a", "b"]), "fine": (twice.distinct(), ["a", "b"])},
                        [("report", "total", three, four), ("report", "same", three, three)]).collect()
    assert sorted(tuple(r) for r in got) == [("report", "duplicate_grain", 1, 0), ("report", "total", 3, 4)]


def test_fingerprint_sees_one_changed_value(spark):
    rows = [(1, "a"), (2, None), (3, "")]

    def print_of(rows):
        return V.table_fingerprint(spark.createDataFrame(rows, "a int, b string"), "t").first().fingerprint

    assert print_of(rows) == print_of(rows[::-1])
    assert len({print_of(rows), print_of([*rows[:2], (3, None)]), print_of([*rows[:2], (4, "")]), print_of(rows[:2])}) == 4
