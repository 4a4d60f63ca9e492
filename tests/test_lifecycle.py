"""Moves, absences, debts, histories and outlook on small tables built here, against figures worked out by hand."""
from decimal import Decimal

import pytest

from tarnlake.operators import audit
from tarnlake.plans.models import customer_paid_cohort, payment_recovery_episodes
from test_quality import staging

PERIODS = ("subscription_period_id string, customer_id bigint, plan_id smallint, period_start_timestamp timestamp, "
           "period_end_timestamp timestamp, end_reason string")


def test_changed_rows_see_every_difference_but_rounding(spark):
    schema = "k string, n int, x double"
    before = spark.createDataFrame([("a", 1, 0.1), (None, 1, None), ("b", 1, 2.0), ("gone", 1, 1.0), ("c", None, 1.0)], schema)
    after = spark.createDataFrame([("a", 1, 0.1 + 1e-12), (None, 1, None), ("b", 1, 2.1), ("new", 1, 1.0), ("c", 1, 1.0)], schema)
    assert {r.k for r in audit.changed_rows(before, after, ["k"]).collect()} == {"b", "gone", "new", "c"}
    assert audit.changed_rows(before, before, ["k"]).isEmpty()
