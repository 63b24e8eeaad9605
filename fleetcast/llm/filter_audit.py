"""How the filters of a corpus interact: what each removes, in every order.

Each document is reduced to the set of filters that it fails. Everything else
follows from the number of documents per set, whatever the order of the filters.

One filter fails later copies of a text. A counting Bloom filter clears the texts
that certainly occur once: every task counts the cells of its texts, the counts are
merged per block of cells, and a text with a cell that only it has is unique. Only
the others are grouped by their text's digest to find the least id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import durable

#: Cells in a block of the Bloom filter, as a power of two, and cells per text.
BLOCK_BITS, CELLS_PER_TEXT = 16, 8
#: Texts counted at once in a task.
CHUNK = 1 << 20
#: Most blocks that are broadcast (8 KB each); more are joined by shuffle.
BROADCAST_BLOCKS = 8192
COPIES = "E"


def default_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, shouting, or with symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _cells(key: Column) -> list[Column]:
    """Three cells of a text's block, from different bits of its hash."""
    return [F.shiftrightunsigned(key, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(3)]


def shared_cells(keyed: DataFrame) -> DataFrame:
    """``block, shared``: a bit for each cell that two or more texts of ``keyed``
    (``block, key``) have, as 64-bit words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            blocks, keys = (np.concatenate(c) for c in zip(*waiting))
            cells = np.concatenate([(blocks << BLOCK_BITS) | ((keys >> (BLOCK_BITS * i)) & ((1 << BLOCK_BITS) - 1)) for i in range(3)])
            cells, times = np.unique(cells, return_counts=True)
            cuts = np.flatnonzero(np.diff(cells >> BLOCK_BITS)) + 1
            return pa.RecordBatch.from_pydict({
                "block": [int(c[0]) >> BLOCK_BITS for c in np.split(cells, cuts)],
                "cells": [c.astype("<u2").tobytes() for c in np.split(cells, cuts)],
                "times": [np.minimum(t, 2).astype("u1").tobytes() for t in np.split(times, cuts)],
            })

        for batch in batches:
            if batch.num_rows:
                waiting.append((batch["block"].to_numpy(), batch["key"].to_numpy()))
                size += batch.num_rows
            if size >= CHUNK:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    @F.arrow_udf("array<bigint>")
    def merge(parts: pa.Array) -> pa.Array:
        out = []
        for group in parts:
            total = np.zeros(1 << BLOCK_BITS, np.int64)
            for part in group:
                total[np.frombuffer(part["cells"].as_py(), "<u2")] += np.frombuffer(part["times"].as_py(), "u1")
            out.append(np.packbits(total > 1, bitorder="little").view("<i8"))
        return pa.array(out, pa.list_(pa.int64()))

    counted = keyed.select("block", "key").mapInArrow(count, "block bigint, cells binary, times binary")
    merged = counted.groupBy("block").agg(F.collect_list(F.struct("cells", "times")).alias("parts"))
    return merged.select("block", merge("parts").alias("shared"))


def later_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``later``: whether the same text (``key``, ``digest``) also has a
    smaller ``id``. Rows without an id are neither."""
    blocks = -(-rows.count() * CELLS_PER_TEXT >> BLOCK_BITS) or 1
    keyed = rows.withColumn("block", F.pmod(F.hash("key"), F.lit(blocks)).cast("bigint"))
    cells = durable(shared_cells(keyed))
    known = F.broadcast(cells) if blocks <= BROADCAST_BLOCKS else cells
    bits = [F.getbit(F.get("shared", F.shiftright(c, 6).cast("int")), c.bitwiseAND(F.lit(63)).cast("int")) for c in _cells(F.col("key"))]
    maybe = F.least(*bits) == 1
    tested = durable(keyed.join(known, "block").withColumn("maybe", maybe).drop("block", "shared"))
    repeats = tested.where("maybe")
    first = repeats.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    later = F.col("first").isNull() & F.col("id").isNotNull()
    return tested.where("not maybe").withColumn("later", F.lit(False)).unionByName(
        repeats.join(first, ["id", "digest"], "left").withColumn("later", later).drop("first")
    ).drop("maybe")


def failure_counts(
    docs: DataFrame, labels: DataFrame, filters: dict[str, Column], id: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """``part, fails, n, good, toxic``: documents per part and set of failed filters,
    and how many of them are labelled good and toxic."""
    failed = F.concat(*[F.when(condition, name).otherwise("") for name, condition in filters.items()])
    whole = F.coalesce(F.col(text), F.lit(""))
    flagged = durable(docs.select(
        F.col(id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("fails"),
        F.xxhash64(whole).alias("key"), F.unhex(F.sha2(whole, 256)).alias("digest"),
    ))
    known = labels.groupBy(F.col(id).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    fails = F.concat("fails", F.when(F.col("later"), COPIES).otherwise(""))
    return (
        later_copies(flagged).select("id", "part", fails.alias("fails")).join(known, "id", "left")
        .groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, **columns: str) -> DataFrame:
    """What every filter does at every step of every order, one row per part,
    ``filter_order`` and ``step``.

    ``filters`` names each condition by one letter; :data:`COPIES` stands for later
    copies and is added. Per step: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing it, removed earlier), ``unique_fails`` (failing it alone),
    ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and ``shapley``,
    the filter's removals over all orders.

    A null or empty text is an empty text, a null part an empty string. Repeated rows
    with one id are no later copies of each other, and rows without an id never are.
    A document with several labels has each of them. Texts of any length are reduced
    to digests; an empty table gives no rows.
    """
    text = F.coalesce(F.col(columns.get("text", "text")), F.lit(""))
    filters = filters or default_filters(text)
    counts = durable(failure_counts(docs, labels, filters, **columns))
    names = [*filters, COPIES]
    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )
    reached = F.call_function("translate", "fails", "before", F.lit("")) == F.col("fails")
    failing = F.contains("fails", "filter")
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    return steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(reached & ~failing).alias("kept"),
        total(reached & failing).alias("removed"),
        total(~reached & failing).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(reached & failing, "good").alias("good_lost"),
        total(reached & failing, "toxic").alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
