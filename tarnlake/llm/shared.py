"""Intermediate results that outlive the executors that made them, and joins that hot keys cannot stall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.session import checkpoint_root

HOT_GROUPS = 1000


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the folder that the whole cluster shares."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def attach(frame: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``frame`` with the columns of its row's group in ``groups``, which counts the rows of each ``key`` in ``size``.

    Groups with over a thousandth of all rows, so fewer than a thousand, are
    broadcast; all others are shuffled, where no key is large any more. Nulls
    are a key like any other.
    """
    groups = stored(groups.withColumnRenamed(key, "of"))
    rows = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) > rows / HOT_GROUPS
    same = F.col(key).eqNullSafe(F.col("of"))
    large = F.broadcast(groups.where(hot))
    return frame.join(large, same).unionByName(frame.join(large, same, "left_anti").join(groups.where(~hot), same)).drop("of")
