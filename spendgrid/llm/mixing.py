"""Mix sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1. Every source has a weight schedule: how fast it is drawn at
each moment. The integral of the schedule is the source's cumulative token demand; inverting it
turns a document's place in its source's token stream into a training position.

The mix at any moment is each source's rate over the rates of all sources. As these don't add up
to a constant, time runs ahead of or behind the tokens seen; a copy's progress is measured in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.session import materialize

#: Rows per slice of a source when running totals are built.
SLICE_ROWS = 2_000


def token_targets(totals: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), budget: float = 1.5,
                  max_epochs: int = 2) -> DataFrame:
    """Adds to ``totals`` (``source``, ``source_size``) each source's ``target`` in tokens.

    Sources in order of their names (code points, null last) take the weights in turn and share
    ``budget`` times all tokens. No target exceeds ``max_epochs`` times the source's size; the
    excess is shared by weight among the others until none is above. ``turn`` numbers the
    sources from 0.

    A source is full exactly if its limit per unit of weight is at most the final share per
    unit. With sources sorted by that ratio, running sums over one row per source give the
    solution without iteration.
    """
    if budget > max_epochs:
        raise ValueError("the budget exceeds what all sources may give")
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    rated = (totals.withColumn("turn", F.row_number().over(by_name) - 1)
             .withColumn("weight", in_turn(weights))
             .withColumn("limit", F.col("source_size") * float(max_epochs))
             .withColumn("ratio", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    from_here = Window.orderBy("ratio", "turn").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit_before = F.sum("limit").over(everything) - F.sum("limit").over(from_here)
    level = (budget * F.sum("source_size").over(everything) - limit_before) / F.sum("weight").over(from_here)
    # The first source in this order whose limit is above the level is the first that isn't full.
    first_open = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(everything)
    return (rated.withColumn("level", level).withColumn("open", first_open)
            .withColumn("target", F.least("limit", F.coalesce(F.col("open.level") * F.col("weight"), "limit")))
            .select(*totals.columns, "turn", "target"))


def in_turn(values: tuple[float, ...]) -> Column:
    """The value that the source numbered ``turn`` takes from ``values``, repeated as needed."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("turn") % len(values) + 1).cast("int"))


def demand_at(time: Column, slope: Column) -> Column:
    """The share of its tokens that a source has given at ``time`` (0 to 1).

    The schedule is the rate 1 + slope * (2t - 1), with slope from -1 to 1; this is its integral.
    With the mean slope of all sources, by their targets, it is the share of all tokens.
    """
    return slope * time * time + (1 - slope) * time


def time_of_demand(share: Column, slope: Column) -> Column:
    """The time (0 to 1) at which a source has given ``share`` of its tokens.

    The inverse of ``demand_at``; this form of the root also holds at slope 0.
    """
    rate = 1 - slope
    root = F.sqrt(F.greatest(F.lit(0.0), rate * rate + 4 * slope * share))
    return F.when(share <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * share / (rate + root)))


def curriculum(docs: DataFrame, size: str = "size", doc_id: str = "doc_id", source: str = "source",
               weights: tuple[float, ...] = (5.0, 2.0, 1.0), slopes: tuple[float, ...] = (-0.5, 0.0, 0.5),
               budget: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """How often, and when in training, each document is seen.

    ``size`` names the column of document sizes in tokens (null counts as 0). Adds to ``docs``:
    ``source_size`` and ``target``, the tokens that its source has and shall give, ``taken``,
    the tokens taken from this document with repeats counted, ``positions``, the training time (0
    to 1) of each copy, and ``progress``, the share of the whole mix (0 to 1) that has been seen
    by then. Existing columns of these names are replaced. ``slopes`` go to
    sources in turn, as weights do: at -0.5 a source is drawn at 1.5 times its mean rate at
    first and at half of it in the end.

    The documents of a source form a stream, ordered by a hash of id and size and repeated up to
    ``max_epochs`` times. A copy is taken if its middle lies before the target, so a source
    misses its target by less than one document, and reruns agree. Running totals are built
    over slices of the hash range of about ``SLICE_ROWS`` rows, so that one source may hold any
    part of all rows. Repeated rows count as documents of their own; a null source is a source.
    Documents of a source that has no tokens at all have no positions.
    """
    added = ["source_size", "target", "taken", "positions", "progress"]
    sized = (docs.drop(*added).withColumn("__size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
             .withColumn("__order", F.xxhash64(doc_id, "__size")))
    totals = (sized.groupBy(F.col(source).alias("source"))
              .agg(F.sum("__size").alias("source_size"), F.count("*").alias("rows")))
    # Ordered, so that sums of fractions are the same in every run.
    everything = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mean_slope = F.try_divide(F.sum(F.col("target") * in_turn(slopes)).over(everything), F.sum("target").over(everything))
    targets = materialize(token_targets(totals, weights, budget, max_epochs)
                          .select(F.col("source").alias("__source"), "source_size", "target",
                                  in_turn(slopes).alias("__slope"), mean_slope.alias("__mean_slope"),
                                  F.ceil(F.col("rows") / SLICE_ROWS).alias("__slices")), "targets")
    # The hash as a fraction of its range, times the number of slices.
    slice_no = F.floor((F.col("__order") / F.lit(2.0**64) + 0.5) * F.col("__slices"))
    sliced = (sized.join(targets, sized[source].eqNullSafe(targets["__source"])).withColumn("__slice", slice_no))
    slices = sliced.groupBy("__source", "__slice").agg(F.sum("__size").alias("tokens"))
    earlier = Window.partitionBy("__source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(slices.select(F.col("__source").alias("__s"), F.col("__slice").alias("__n"),
                                       F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("__start")), "slices")
    placed = sliced.join(starts, sliced["__source"].eqNullSafe(starts["__s"]) & (sliced["__slice"] == starts["__n"]))
    before = (Window.partitionBy("__source", "__slice").orderBy("__order", doc_id)
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("__start") + F.coalesce(F.sum("__size").over(before), F.lit(0)) + F.col("__size") / 2
    shares = [F.try_divide(F.col("__middle") + epoch * F.col("source_size"), "target") for epoch in range(max_epochs)]
    positions = F.array_compact(F.array(*[F.when(s < 1, time_of_demand(s, F.col("__slope"))) for s in shares]))
    return (placed.withColumn("__middle", middle).withColumn("positions", positions)
            .withColumn("taken", F.col("__size") * F.size("positions"))
            .withColumn("progress", F.transform("positions", lambda time: demand_at(time, F.col("__mean_slope"))))
            .select(*[c for c in docs.columns if c not in added], *added))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per taken copy, range-sorted by its training time, in a new column ``position``.

    ``progress`` becomes that of the copy.
    """
    return (mixed.withColumn("__copy", F.explode(F.arrays_zip("positions", "progress")))
            .withColumn("position", F.col("__copy.positions")).withColumn("progress", F.col("__copy.progress"))
            .drop("positions", "__copy").orderBy("position"))
