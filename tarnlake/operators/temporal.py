"""Temporal joins and windows over customer timelines.

All joins here are equi-joins on an entity key (customer, period) with a
range predicate as a residual, never a bare range join, so Spark partitions
them by key instead of falling back to a nested loop. Rows whose key is null
go around the join or are spread over its tasks (``left_join_non_null``); they
can never match and would otherwise pile into a single shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Least common multiple of 28, 29, 30 and 31: scales every month length to a
# common denominator so prorated costs can be summed as exact integers.
MONTH_LCM = 377580
MICROS_PER_DAY = 86_400_000_000


def one_row(df: DataFrame) -> DataFrame:
    """Mark a single-row frame (a cutoff, a parameter row) for broadcast."""
    return F.broadcast(df)


def month_spine(df: DataFrame, start: str | Column, end: str | Column, out: str = "month_start") -> DataFrame:
    """One row per calendar month from the month of ``start`` to that of ``end``.

    No rows when ``start`` falls after ``end``. Columns of ``df`` are kept.
    """
    s = F.trunc(_c(start).cast("date"), "month")
    e = F.trunc(_c(end).cast("date"), "month")
    months = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH")))
    return df.withColumn(out, F.explode(months))


def anniversary_checkpoints(df: DataFrame, ts: str, n: int = 12, number: str = "month_number",
                            out: str = "checkpoint_at") -> DataFrame:
    """``ts`` plus m calendar months for m in 1..n, clamped to month end, time kept."""
    expanded = df.withColumn(number, F.explode(F.sequence(F.lit(1), F.lit(n))))
    return expanded.withColumn(out, F.col(ts) + F.make_interval(F.lit(0), F.col(number)))


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_asof_join(points: DataFrame, intervals: DataFrame, key: str,
                       at: Column, *, start: str, end: str, interval_id: str, take: Sequence[str],
                       side: str = "at", prefix: str = "") -> DataFrame:
    """For each point, the interval of the same key active at ``at``.

    ``side='at'``: ``start <= t < end``; ``side='before'``: ``start < t <= end``;
    a null end is open. Ties go to the latest start, then the lowest interval
    id. Unmatched points stay with null interval columns. Adds ``take`` columns
    (and the interval id) renamed with ``prefix``. Each point meets one row with all
    intervals of its key, so points are neither multiplied nor sorted again.
    """
    cols = [interval_id, *[c for c in take if c != interval_id]]
    # The least of these structs starts last and, among equal starts, has the lowest id.
    interval = F.struct((-F.unix_micros(start)).alias("latest"), F.col(interval_id).isNull().alias("no_id"),
                        *[F.col(c).alias(f"t_{c}") for c in cols], F.col(start).alias("s"), F.col(end).alias("e"))
    per_key = intervals.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k")).agg(F.collect_list(interval).alias("__intervals"))
    if side == "at":
        def active(i: Column) -> Column:
            return (i["s"] <= F.col("__at")) & (i["e"].isNull() | (i["e"] > F.col("__at")))
    elif side == "before":
        def active(i: Column) -> Column:
            return (i["s"] < F.col("__at")) & (i["e"].isNull() | (i["e"] >= F.col("__at")))
    else:
        raise ValueError("side must be 'at' or 'before'")
    pts = points.withColumn("__at", at)
    best = pts.where(F.col(key).isNotNull()).join(per_key, F.col(key) == F.col("__k"), "left") \
        .withColumn("__best", F.array_min(F.filter("__intervals", active)))
    found = best.select(*points.columns, *[F.col(f"__best.t_{c}").alias(f"{prefix}{c}") for c in cols])
    nulls = points.where(F.col(key).isNull()).select(
        *points.columns, *[F.lit(None).cast(intervals.schema[c].dataType).alias(f"{prefix}{c}") for c in cols])
    return found.unionByName(nulls)


def next_event_join(anchors: DataFrame, anchor_id: str, key: str, at: str,
                    events: DataFrame, event_key: str, event_at: str, out: str) -> DataFrame:
    """For each anchor, the earliest event of the same key at or after ``at``.

    Returns ``anchor_id`` and ``out``; null when no event, key or time.
    """
    ev = events.select(F.col(event_key).alias("__k"), F.col(event_at).alias("__t")).where("__t IS NOT NULL")
    a = anchors.select(anchor_id, key, at)
    hit = a.where(F.col(key).isNotNull() & F.col(at).isNotNull()).join(
        ev, (F.col(key) == F.col("__k")) & (F.col("__t") >= F.col(at)), "left")
    firsts = hit.groupBy(anchor_id).agg(F.min("__t").alias(out))
    rest = a.where(F.col(key).isNull() | F.col(at).isNull()).select(anchor_id, F.lit(None).cast("timestamp").alias(out))
    return firsts.unionByName(rest)


def range_window_aggregate(anchors: DataFrame, anchor_id: str, key: str, at: str,
                           events: DataFrame, event_key: str, event_at: str,
                           lo: Column, hi: Column, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate each anchor's events of the same key in ``[at + lo, at + hi)``.

    ``lo`` and ``hi`` are interval literals. Event column names must differ
    from the anchor's. Anchors with no event keep one row (aggregates over an
    empty group). Returns ``anchor_id`` plus ``aggs``.
    """
    ev = events
    a = anchors.select(anchor_id, key, at)
    t = F.col(event_at)
    cond = (F.col(key) == F.col(event_key)) & (t >= F.col(at) + lo) & (t < F.col(at) + hi)
    hit = a.where(F.col(key).isNotNull() & F.col(at).isNotNull()).join(ev, cond, "left")
    rest = a.where(F.col(key).isNull() | F.col(at).isNull())
    for c in ev.columns:
        rest = rest.withColumn(c, F.lit(None).cast(ev.schema[c].dataType))
    return hit.unionByName(rest).groupBy(anchor_id).agg(*aggs)


def prorated_numerator(rate: Column, lo: Column, hi: Column, month_start: Column) -> Column:
    """Exact numerator of rate x overlap / month length, in scaled integer units.

    ``rate`` is money with two decimals; the result, summed and passed to
    ``round_prorated``, gives cents rounded half up exactly once.
    """
    cents = (rate * 100).cast("decimal(20,0)")
    overlap = (F.unix_micros(hi) - F.unix_micros(lo)).cast("decimal(20,0)")
    days = F.datediff(F.add_months(month_start, 1), month_start)
    factor = (F.lit(MONTH_LCM) / days).cast("decimal(6,0)")
    return cents * overlap * factor


def round_prorated(numerator_sum: str) -> Column:
    """Cents from the summed numerator column, rounded half up, as decimal(20,2).

    Integer division keeps the rounding exact: cents = (2n + d) div 2d.
    """
    d = MONTH_LCM * MICROS_PER_DAY
    cents = F.expr(f"(`{numerator_sum}` * 2 + CAST({d} AS DECIMAL(38,0))) div CAST({2 * d} AS DECIMAL(38,0))")
    return (cents.cast("decimal(38,0)") / 100).cast("decimal(20,2)")


def prorate_intervals(intervals: DataFrame, rate: str, start: str, end: str, clip_lo: Column | None,
                      clip_hi: Column, by: Sequence[str], out: str, month: str | None = "month_start") -> DataFrame:
    """Prorate a monthly rate over each interval's overlap with calendar months.

    Each interval ``[max(start, clip_lo), min(end or clip_hi, clip_hi))`` is
    split at month boundaries; every piece costs rate x piece length / that
    month's real length. Pieces are summed exactly per ``by`` (plus the month
    when ``month`` is given) and rounded once to cents.
    """
    lo = F.col(start) if clip_lo is None else F.greatest(F.col(start), clip_lo)
    hi = F.least(F.coalesce(F.col(end), clip_hi), clip_hi)
    live = intervals.withColumn("__lo", lo).withColumn("__hi", hi).where(F.col("__lo") < F.col("__hi"))
    first = F.trunc(F.col("__lo").cast("date"), "month")
    last = F.trunc((F.col("__hi") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), "month")
    pieces = live.withColumn("__m", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    m_start = F.to_timestamp(F.col("__m"))
    m_end = F.to_timestamp(F.add_months(F.col("__m"), 1))
    piece_lo = F.greatest(F.col("__lo"), m_start)
    piece_hi = F.least(F.col("__hi"), m_end)
    pieces = pieces.withColumn("__n", prorated_numerator(F.col(rate), piece_lo, piece_hi, F.col("__m")))
    keys = [*by, F.col("__m").alias(month)] if month else list(by)
    summed = pieces.groupBy(*keys).agg(F.sum("__n").alias("__n"))
    return summed.withColumn(out, round_prorated("__n")).drop("__n")


def with_previous_period(periods: DataFrame) -> DataFrame:
    """Periods of known customers, with the customer's period before as the struct ``previous``.

    All of a customer's periods count (Free included), ordered by start then
    period id.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("period_start_timestamp").asc_nulls_last(),
                                                  F.col("subscription_period_id").asc_nulls_last())
    before = F.struct("subscription_period_id", "plan_id", "period_end_timestamp", "end_reason")
    return periods.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "subscription_period_id", "plan_id", "period_start_timestamp", F.lag(before).over(w).alias("previous"))


def starts_after_cancellation() -> Column:
    """Whether a period of ``with_previous_period`` starts strictly after the one before ended by cancellation."""
    return ((F.col("previous.end_reason") == "cancellation")
            & (F.col("period_start_timestamp") > F.col("previous.period_end_timestamp")))


def reactivation_events(periods: DataFrame, paid_plan_ids: DataFrame) -> DataFrame:
    """Paid period starts strictly after the customer's previous period ended by cancellation."""
    paid = with_previous_period(periods).join(one_row_dim(paid_plan_ids), "plan_id", "left_semi")
    return paid.where(starts_after_cancellation()).select(
        "customer_id", "subscription_period_id", F.col("period_start_timestamp").alias("reactivated_at"),
        F.col("previous.subscription_period_id").alias("previous_period_id"))


def one_row_dim(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size does not grow with the data (plans)."""
    return F.broadcast(df)


def billing_episodes(payments: DataFrame, types: Sequence[str] = ("initial", "renewal", "retry"),
                     starts: Sequence[str] = ("initial", "renewal")) -> DataFrame:
    """Number billing episodes within each period by a running count of start markers.

    Payments of ``types`` with a known period are ordered by time, attempt and
    id (nulls last); each ``starts`` row opens a new episode. Rows before the
    first start (episode 0) are dropped. Adds ``episode_number``.
    """
    w = (Window.partitionBy("subscription_period_id")
         .orderBy(F.col("payment_timestamp").asc_nulls_last(), F.col("attempt_number").asc_nulls_last(),
                  F.col("payment_id").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = payments.where(F.col("subscription_period_id").isNotNull() & F.col("payment_type").isin(list(types)))
    numbered = marked.withColumn(
        "episode_number", F.sum(F.when(F.col("payment_type").isin(list(starts)), 1).otherwise(0)).over(w).cast("bigint"))
    return numbered.where("episode_number > 0")


def resolve_identity(assignments: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve each assignment to its own customer, else the prospect's first signup.

    The prospect match is the customer sharing the assignment's prospect key
    with the earliest signup, then the lowest id (nulls last); its signup
    time is kept even when the assignment names its own customer.
    """
    best = customers.where(F.col("prospect_key").isNotNull()).groupBy("prospect_key").agg(
        F.min(F.struct(F.col("signup_timestamp").isNull().alias("n"), F.col("signup_timestamp").alias("s"),
                       F.col("customer_id").alias("c"))).alias("__m"))
    best = best.select(F.col("prospect_key").alias("__pk"), F.col("__m.c").alias("prospect_customer_id"),
                       F.col("__m.s").alias("prospect_signup_at"))
    from tarnlake.operators.dedup import left_join_non_null

    joined = left_join_non_null(assignments, best, "prospect_key", "__pk")
    return joined.withColumn("resolved_customer_id", F.coalesce(F.col("customer_id"), F.col("prospect_customer_id")))


def impute_payments(payments: DataFrame, periods: DataFrame, plans: DataFrame) -> DataFrame:
    """Succeeded payments of a known period and plan, priced when the amount is missing.

    A null amount becomes the plan's monthly price (negated for refunds) for
    types initial, renewal, retry and refund; other types stay null.
    ``is_imputed`` marks rows where the price was used.
    """
    per = periods.select("subscription_period_id", F.col("plan_id").alias("__plan_id")).where("__plan_id IS NOT NULL")
    pl = one_row_dim(plans.select(F.col("plan_id").alias("__plan_id"), F.col("monthly_price").alias("__price")))
    ok = payments.where(F.col("payment_status") == "succeeded").join(per, "subscription_period_id").join(pl, "__plan_id")
    price = F.when(F.col("payment_type") == "refund", -F.col("__price")) \
        .when(F.col("payment_type").isin("initial", "renewal", "retry"), F.col("__price"))
    effective = F.coalesce(F.col("amount"), price).cast("decimal(10,2)")
    imputed = F.col("amount").isNull() & price.isNotNull()
    return ok.withColumn("effective_amount", effective).withColumn("is_imputed", imputed) \
        .withColumnRenamed("__plan_id", "period_plan_id").drop("__price")
