"""Keyed deduplication, reference resolution and change-only upserts.

``latest_delivery`` keeps one delivery per business key. It is written as a
``max`` over a struct whose leading fields are the ranking keys rather than a
``row_number`` window: the aggregate combines on the map side, so a hot key
holding a large share of all deliveries is reduced inside every task before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.functions.conform import raw_order


def latest_delivery(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    extracted_at: str = "extracted_at", raw_id: str = "_raw_row_id") -> DataFrame:
    """One row per non-null key: the greatest ``order`` values, newest first.

    Each ``order`` expression ranks descending with nulls last; ties fall to
    the later ``extracted_at`` and then the greater numeric raw id (-1 when
    the id is not all digits). Returns the winning row's columns.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    rank = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    rank += [F.col(extracted_at).alias("__ox"), raw_order(raw_id).alias("__or")]
    best = F.max(F.struct(*rank, F.struct(*payload).alias("__row"))).alias("__best")
    out = df.where(_all_not_null(keys)).groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in payload])


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def delivery_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("deliveries"))


def left_join_non_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on one key that deals rows with a null key evenly over all tasks.

    Null keys never match, yet a shuffle would hash all of them to a single
    partition; most assignments, for example, carry no customer id. A second
    key, zero for every other row, spreads them. ``left`` is read only once.
    """
    spread = F.when(F.col(left_key).isNull(), F.xxhash64(*left.columns)).otherwise(F.lit(0))
    # Always zero, but not a constant to the optimizer, which would no longer shuffle by it.
    zero = F.pmod(F.xxhash64(right_key), F.lit(1))
    keyed = right.withColumn("__zero", zero)
    return left.withColumn("__spread", spread).join(
        keyed, (F.col(left_key) == keyed[right_key]) & (F.col("__spread") == F.col("__zero")), "left") \
        .drop(keyed[right_key]).drop("__spread", "__zero")


POLICIES = ("null", "unknown", "optional_unknown")

# Dimensions with at most this many rows are broadcast when resolving references.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` when a bounded count proves it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is left to
    a shuffled join (and to adaptive execution).
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


#: Up to this many values that occur more than once are looked up without a shuffle.
REPEATED_VALUES = 4_000_000


def repeated_values(df: DataFrame, columns: Sequence[str | Column], max_values: int = REPEATED_VALUES) -> DataFrame | None:
    """Hashes of the values of ``columns`` that more than one row has, or None if there are more than ``max_values``.

    Most keys are delivered once, so that rows of all others need no shuffle;
    here only the hashes are. ``rows_with`` takes the result.
    """
    found = df.groupBy(F.xxhash64(*columns).alias("__value")).count().where("count > 1").select("__value")
    return F.broadcast(found) if found.limit(max_values + 1).count() <= max_values else None


def rows_with(df: DataFrame, columns: Sequence[str | Column], values: DataFrame | None, others: bool = False) -> DataFrame:
    """Rows with one of the ``repeated_values``, or the ``others``; without known values, all rows count as having one.

    A row whose hash equals that of another value is among them too, so callers still compare the values.
    """
    if values is None:
        return df.where(F.lit(not others))
    return df.join(values, F.xxhash64(*columns) == F.col("__value"), "left_anti" if others else "left_semi")


def resolve_reference(df: DataFrame, column: str, dim_keys: DataFrame, dim_key: str,
                      policy: str = "null", unknown: int = -1, out: str | None = None,
                      broadcast_rows: int | None = None) -> DataFrame:
    """Resolve ``column`` against a dimension's keys without dropping rows.

    Policies: ``null`` keeps a match and maps the rest to null; ``unknown``
    maps null or unmatched to ``unknown``; ``optional_unknown`` keeps null,
    maps unmatched to ``unknown``. ``dim_keys`` is reduced to distinct keys
    first, so the join never multiplies rows. With ``broadcast_rows`` the
    dimension is broadcast once a bounded count proves it that small, so a
    hot key (one campaign holding a large share of the facts) never goes
    through a shuffle; without it adaptive execution picks the join.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    out = out or column
    keys = dim_keys.select(F.col(dim_key).alias("__dim_key")).where(F.col("__dim_key").isNotNull()).distinct()
    keys = keys.withColumn("__matched", F.lit(True))
    if broadcast_rows is not None and dim_keys.limit(broadcast_rows + 1).count() <= broadcast_rows:
        keys = F.broadcast(keys)
    joined = left_join_non_null(df, keys, column, "__dim_key")
    value = F.col(column)
    matched = F.col("__matched").isNotNull()
    if policy == "null":
        resolved = F.when(matched, value)
    elif policy == "unknown":
        resolved = F.when(matched, value).otherwise(F.lit(unknown).cast(df.schema[column].dataType))
    else:
        resolved = F.when(value.isNull(), value).when(matched, value).otherwise(
            F.lit(unknown).cast(df.schema[column].dataType))
    return joined.withColumn(out, resolved).drop("__matched")


def add_member(dim: DataFrame, member: DataFrame, key: str) -> DataFrame:
    """Append ``member`` rows whose key is not already in ``dim``; existing rows win."""
    missing = member.join(dim.select(key), key, "left_anti")
    return dim.unionByName(missing.select(*dim.columns))


def changed_row_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], run_ts,
                       audit_column: str = "transformed_at", frozen: str | None = None) -> DataFrame:
    """Upsert ``source`` into ``target`` changing only rows that differ.

    New keys are inserted with ``audit_column = run_ts``. A key present in
    both takes the source values, and the new audit time, only when some
    non-audit column differs (null equals null); otherwise the target row is
    kept as it was. Target keys missing from the source stay. Target rows
    matching the SQL predicate ``frozen`` are never overwritten. Adds a
    ``changed`` flag (inserted or updated).
    """
    keys = list(keys)
    cols = [c for c in target.columns if c != audit_column]
    value_cols = [c for c in cols if c not in keys]
    frozen_col = F.expr(frozen) if frozen else F.lit(False)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns],
                      F.lit(True).alias("t__present"),
                      F.coalesce(frozen_col, F.lit(False)).alias("t__frozen"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__present"))
    cond = None
    for k in keys:
        part = F.col(f"t__{k}") == F.col(f"s__{k}")
        cond = part if cond is None else cond & part
    j = t.join(s, cond, "full")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"t__{c}").eqNullSafe(F.col(f"s__{c}"))
    in_t = F.col("t__present").isNotNull()
    in_s = F.col("s__present").isNotNull()
    keep_target = in_t & (~in_s | same | F.col("t__frozen"))
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    exprs = [F.when(keep_target, F.col(f"t__{c}")).otherwise(F.col(f"s__{c}")).alias(c) for c in cols]
    exprs.append(F.when(keep_target, F.col(f"t__{audit_column}")).otherwise(ts).alias(audit_column))
    exprs.append((~keep_target).alias("changed"))
    return j.select(*exprs).select(*target.columns, "changed")
