from decimal import Decimal

from pyspark.sql import functions as F

from tarnlake.functions import conform as C
from tarnlake.plans.typed import conversion_event, exposure


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_integers_digits_range_and_dot_zero(spark):
    df = one_col(spark, [" 7 ", "7.0", "7.5", "0", "-3", "1e2", "007", "", None, "12\n"])
    got = [r[0] for r in df.select(C.integer("v", 1, C.BIGINT_MAX)).collect()]
    assert got == [7, None, None, None, None, None, 7, None, None, None]
    dot = [r[0] for r in df.select(C.integer("v", 1, C.BIGINT_MAX, allow_dot_zero=True)).collect()]
    assert dot[:2] == [7, 7]


def test_money_exact_to_cents_never_rounded(spark):
    df = one_col(spark, ["19.990", ".5", "1.005", "", "not_available", "2.4e1", " -24.00 ", "5.", None])
    got = [r[0] for r in df.select(C.money("v", None, 1e8, signed_magnitude=True)).collect()]
    assert got == [Decimal("19.99"), Decimal("0.50"), None, None, None, None, Decimal("-24.00"), Decimal("5.00"),
                   None]
    price = [r[0] for r in df.select(C.money("v", 0, 1e8)).collect()]
    assert price[6] is None


def test_share_rounds_half_away_from_zero(spark):
    df = one_col(spark, ["0.12345", "0.8", "1.5", "-0.1", "1"])
    got = [r[0] for r in df.select(C.share("v")).collect()]
    assert got == [Decimal("0.1235"), Decimal("0.8000"), None, None, Decimal("1.0000")]


def test_instants_and_wall_dates(spark):
    df = one_col(spark, ["2025-06-06 08:11:00+00:00", "2025-06-06 23:30:00-05:00", "2025-13-01", "2024",
                         "2024-01-05 junk", "now", "2024-03-01"])
    rows = df.select(C.instant("v").cast("string").alias("ts"), C.wall_date("v").cast("string").alias("d")).collect()
    assert rows[0].ts == "2025-06-06 08:11:00" and rows[0].d == "2025-06-06"
    assert rows[1].ts == "2025-06-07 04:30:00" and rows[1].d == "2025-06-06"
    assert all(r.ts is None and r.d is None for r in rows[2:6])
    assert rows[6].ts == "2024-03-01 00:00:00"


def test_text_rules(spark):
    df = spark.createDataFrame([(" Sam@X.COM ", " ca ", " Paid Search ", "TRUE", "2025_Q3"),
                                ("sam@x", "C4", "sms", "yes", "2025-Q1"),
                                ("a b@x.com", "cal", None, None, "Q1 2025")], "e string, s string, c string, b string, w string")
    rows = df.select(C.email("e"), C.state("s"), C.category("c", ["email", "paid search", "paid social"]),
                     C.boolean("b"), C.window_id("w")).collect()
    assert tuple(rows[0]) == ("sam@x.com", "CA", "paid search", True, "2025_Q3")
    assert tuple(rows[1]) == (None, None, None, None, None)
    assert tuple(rows[2]) == (None, None, None, None, None)


def test_raw_order_is_numeric(spark):
    df = one_col(spark, ["9", "10", "x1"])
    assert [r[0] for r in df.select(C.raw_order("v")).collect()] == [Decimal(9), Decimal(10), Decimal(-1)]
    assert df.orderBy(C.raw_order("v").desc()).first()[0] == "10"


def test_no_python_in_plans(spark):
    df = one_col(spark, ["1"]).select(C.integer("v", 1, 10), C.money("v", 0, 10), C.instant("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_cross_column_rules_tell_missing_from_unreadable(spark):
    df = spark.createDataFrame(
        [(None, "acquisition", None, "2025-01-02"), (" ", "acquisition", "2025-01-03", "2025-01-02"),
         ("sale", "acquisition", "2025-01-02", "2025-01-02"), ("registration", "free-to-paid conversion", "2025-01-02", None)],
        "event string, objective string, assigned string, exposed string")
    got = df.select(conversion_event("event", F.col("objective")).alias("event"),
                    exposure(F.to_date("exposed"), F.to_date("assigned")).cast("string").alias("exposed")).collect()
    assert [r.event for r in got] == ["registration", None, None, "registration"]
    assert [r.exposed for r in got] == ["2025-01-02", None, "2025-01-02", None]
