"""Mixing sources to target weights by systematic sampling.

Every source gets a target, and each of its documents the same expected number of
copies. The documents of a source stand in order of size; their expected copies
are summed up along this order, one random offset is added, and a document is
emitted once for every whole number that the sum crosses at it. Since neighbours in
the order are about equally long, a source misses its target by no more than the
size of its longest document. Of a few random offsets, the one that comes nearest to
the target is used.

Places in the order come from range partitions and their row counts, so a source
that holds most of the rows is spread over tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import durable

#: Parts of a copy. Whole numbers keep the sums exact over 10^11 documents.
PARTS = 1 << 24
#: Offsets tried per source.
OFFSETS = 16
#: Most sources that are broadcast to the documents; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in the given order, without
    gathering them in one task."""
    sorted_rows = durable(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = sorted_rows.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at"),
    )
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition.
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return placed.join(F.broadcast(before), "_part").withColumn("rank", F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def share_level(sources: DataFrame, share: float, most: float) -> float:
    """The target per unit of weight at which all targets add up to ``share`` of all
    sizes, if a source stops at ``most`` times its size.

    What stopped sources leave is shared anew among the rest until none stops.
    """
    total, weights = sources.agg(F.sum("size"), F.sum("weight")).first()
    if not total:
        return 0.0
    level, stopped = share * total / weights, 0
    while True:
        full = F.col("size") * most <= F.col("weight") * level
        found = sources.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, F.col("size"))).alias("size"), F.sum(F.when(~full, F.col("weight"))).alias("free")
        ).first()
        if found["n"] == stopped or not found["free"]:
            return level
        level, stopped = (share * total - most * found["size"]) / found["free"], found["n"]


def mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0,
    id: str = "doc_id", source: str = "source", size: str = "size",
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times that the mix
    takes each document; columns of these names are replaced.

    ``weights`` has one row ``source, weight`` per source, with weights above 0. All
    targets add up to ``share`` times the size of all documents; a target is at most
    ``most`` times its source's size, and a document is taken at most ``most`` times.
    A null size counts as 0, a null source is a source of its own. Repeated rows are
    separate documents, and the same input gives the same mix. Only ``size`` is read of
    a document, so its length does not matter; an empty table gives an empty mix.
    """
    if share > most:
        raise ValueError(f"a share of {share} cannot be reached with at most {most} copies")
    made = ("source_size", "target", "copies")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c not in made]).alias("doc"),
        F.col(id).alias("id"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"),
    )
    placed = ranked(rows, F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("id"), F.col("id"))
    own = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("rank").alias("first"))
    given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = durable(own.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named"))
    level = share_level(sources, share, most)
    target = F.least(F.col("size") * float(most), F.col("weight") * level)
    rates = sources.select(
        F.col("source").alias("named"), F.col("size").alias("source_size"), "first", target.alias("target"),
        F.when(F.col("size") > 0, F.floor(target / F.col("size") * PARTS)).otherwise(0).alias("rate"),
    )
    few = rates.count() <= BROADCAST_SOURCES

    def of_source(found: DataFrame) -> DataFrame:
        return placed.join(F.broadcast(found) if few else found, F.col("source").eqNullSafe(F.col("named")))

    def copies(offset: Column) -> Column:
        passed = lambda n: F.shiftright(n * F.col("rate") + offset, PARTS.bit_length() - 1)
        place = F.col("rank") - F.col("first")
        return passed(place + 1) - passed(place)

    offsets = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col("named")), F.lit(PARTS)) for k in range(OFFSETS)]
    taken = of_source(rates).groupBy("named", "target").agg(*[F.sum(copies(o) * F.col("size")).alias(f"taken{k}") for k, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("miss"), o.alias("offset")) for k, o in enumerate(offsets)
    ]))
    chosen = durable(taken.select(F.col("named").alias("chosen"), nearest["offset"].alias("offset")))
    rates = rates.join(chosen, F.col("named").eqNullSafe(F.col("chosen")))
    return of_source(rates).select("doc.*", "source_size", "target", copies(F.col("offset")).alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as it is taken."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select("*", times.alias("_copy")).drop("_copy", "copies")


def weights_in_turn(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``source, weight``: the given weights in turn, over the sources in code-point
    order with null last."""
    places = ranked(sources.select("source").distinct(), F.col("source").asc_nulls_last())
    return places.select("source", F.get(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int")).alias("weight"))
