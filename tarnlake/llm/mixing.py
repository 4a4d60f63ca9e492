"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A source with a target above its
size gives every document whole copies first; the rest of the target is drawn
as a sample in Pareto order: documents are ranked by their random odds over
their odds of inclusion, and taken from the front until the target is met. The
odds of inclusion grow with a document's size, so long documents, which bring
more of the words that are wanted, are likelier to be taken than scraps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnlake.llm.shared import stored
from tarnlake.llm.text import WORD_PATTERN

MOST_COPIES = 3
WEIGHTS = [1, 2, 3]
SEED = 20
BIN_BITS = 14
MOST_SENT = 100_000


def words_in(text: Column) -> Column:
    """Number of words; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def draw(doc_id: Column) -> Column:
    """A random number in (0, 1) that depends on the document id only, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, mean, target) from rows with ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3 in turn and share
    the sum of all sizes. A target stops at three times its source's size; what
    is left over is shared again by weight until no target is above. One row per
    source goes through one task; documents do not.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    full_at = F.col("most") / F.col("weight")
    by_fill = Window.orderBy("full_at", F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int")))
               .withColumn("most", MOST_COPIES * F.col("source_size")).withColumn("full_at", full_at)
               .withColumn("total", F.sum("source_size").over(everything)))
    filled = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    # With the sources that fill first taken as full, what is left a unit of weight rises as long as
    # that is true and falls after: its maximum is the level at which the others stop.
    return (sources.withColumn("level", (F.col("total") - filled) / weights)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "mean",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def plan(sizes: DataFrame) -> DataFrame:
    """Per source (``of``): size, target, whole copies of each document and where its sample ends.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The end is found in two
    steps that never sort a source in one task: sums over slices of the ranking
    give the slice in which the target is met, and only that slice is sorted.
    """
    targets = source_targets(sizes)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        targets.withColumn("copies", whole.cast("bigint"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("chance", F.when(F.col("source_size") > 0, F.col("left") / F.col("source_size")).otherwise(0.0)))
    # One row per source: sent to every task if there are few, so that a hot source stays where its documents are.
    few = targets.count() <= MOST_SENT
    open_ = targets.where("left > 0").select("source", "left", "chance", "mean")
    ranked = (sizes.where("size > 0").join(F.broadcast(open_) if few else open_,
                                           sizes.source.eqNullSafe(targets.source))
              .select(sizes.source, "left", "size", "doc_id", rank("doc_id").alias("rank")))
    # odds / (1 + odds) runs from 0 to 1 in the order of the ranking, which gives slices of bounded number.
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * (1 << BIN_BITS)))
    front = Window.partitionBy("source").orderBy("slice")
    slices = (ranked.groupBy("source", "left", "slice").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(front) - F.col("words"))
              .where("before < left and before + words >= left").select("source", "slice", "before"))
    last = ranked.alias("r").join(slices.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))
                                  & (F.col("r.slice") == F.col("s.slice"))).select("r.*", "before")
    order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (last.withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
            .groupBy("source", "slice").agg(F.max(F.when(F.col("middle") <= F.col("left"), F.struct("rank", "doc_id"))).alias("end")))
    ends = ends.select(F.col("source").alias("of"), "slice", "end")
    plans = (targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
             .select(F.col("source").alias("of"), "source_size", "mean", "target", "copies", "chance", "slice", "end"))
    return F.broadcast(plans) if few else plans


def rank(doc_id: str) -> Column:
    """Random odds over the odds of inclusion, given the document's ``size`` and its source's ``chance`` and ``mean`` size.

    A document of mean size has its source's odds, one of twice that size twice the odds.
    """
    random, chance = draw(F.col(doc_id)), F.col("chance")
    odds = chance / (1 - chance) * F.greatest("size", F.lit(1)) / F.greatest("mean", F.lit(1))
    return random / (1 - random) / odds


def copies_of(doc_id: str = "doc_id") -> Column:
    """How often the mix takes a document, given its size and the columns of its source's plan."""
    place = rank(doc_id)
    at = F.floor(place / (1 + place) * (1 << BIN_BITS))
    inside = (at < F.col("slice")) | ((at == F.col("slice")) & F.coalesce(
        F.struct(place.alias("rank"), F.col(doc_id).alias("doc_id")) <= F.col("end"), F.lit(False)))
    return F.col("copies") + F.when(F.col("chance") > 0, F.coalesce(inside, F.lit(False)).cast("bigint")).otherwise(0)


def mix_report(documents: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes of it."""
    sizes = stored(documents.select("doc_id", "source", words_in(F.col("text")).alias("size")))
    plans = plan(sizes)
    return (sizes.join(plans, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies_of()).alias("taken")))


def mix(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mix takes it; all columns stay.

    Documents without words add nothing to a target; they are ranked as if
    they had one. Rows that repeat an id are ranked alike.
    """
    sizes = stored(documents.select("doc_id", "source", words_in(F.col("text")).alias("size")))
    plans = plan(sizes)
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "source", words_in(F.col("text")).alias("size"))
    taken = rows.join(plans, F.col("source").eqNullSafe(F.col("of"))).withColumn("times", copies_of())
    repeated = taken.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return repeated.select("row.*")
