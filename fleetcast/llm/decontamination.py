"""Benchmark decontamination: passages of test items in training documents.

A document may hold an item if it has enough of the item's neighbouring words,
again as neighbours or with one word between them, and close together. How many
pairs a copy keeps at least follows from its score, so edited copies are never
passed over for the sake of speed.

1. Each item is looked for by its rarest pairs of words, as counted over all
   documents. If a copy keeps at least ``k`` of ``n`` pairs, it also keeps one of any
   ``n - k + 1``, so the most frequent pairs can be left out without losing a copy.
2. A join on these pairs gives the documents that may hold an item.
3. In those, the item is aligned with the passage by the Smith-Waterman algorithm
   over words.

Edited and paraphrased copies keep most of their score. Short items share a few words
with any text, so they need a closer match, and items of one or two words a text of
their own.

Both tables stay in Spark. Workers get a bitmap of fixed size that tells most pairs
which no item has, so that only few are shuffled. Equal texts are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import durable
from fleetcast.llm.word_pairs import neighbour_hashes, own_pairs, split_words

#: Words in the shortest item that is searched for within texts.
SHORTEST = 3
#: Equal words, less the edits, that a match has at least, or all words of the item.
LEAST_MATCH = 4.5
#: Rare pairs that a text must share with an item, if a copy keeps as many.
AGREEING = 3
#: The bitmap of the items' pairs has 2**26 bits (8 MB), in blocks of 4 KB.
BITMAP, BLOCK = 26, 4096
#: Most digests that are broadcast (16 bytes each); more are joined by shuffle.
BROADCAST_DIGESTS = 1_000_000
#: Items aligned with a text in one row.
TOGETHER = 100
FOUND = "array<struct<item:binary,score:double,first_word:int,n_words:int>>"


@dataclass
class Items:
    """Some test items as word numbers, with an index of their word pairs."""

    min_score: float
    ids: list[bytes] = field(default_factory=list)
    short: dict[tuple[str, ...], list[bytes]] = field(default_factory=dict)
    words: list[np.ndarray] = field(default_factory=list)
    numbers: dict[str, int] = field(default_factory=dict)

    def add(self, id: bytes, text: str) -> None:
        found = split_words(text)
        if len(found) >= SHORTEST:
            self.ids.append(id)
            self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in found], np.int64))
        elif found:
            self.short.setdefault(tuple(found), []).append(id)

    def index(self) -> None:
        """Note which items have each pair, and where."""
        if not self.ids:
            return
        own = [self._own_pairs(w) for w in self.words]
        keys = np.concatenate([k for k, _ in own])
        order = np.argsort(keys, kind="stable")
        self.pairs, first = np.unique(keys[order], return_index=True)
        self.first = np.append(first, len(keys))
        self.item = np.repeat(np.arange(len(own)), [len(k) for k, _ in own])[order]
        self.offset = np.concatenate([o for _, o in own])[order]
        self.least = np.array([self.least_pairs(len(w)) for w in self.words])

    def _own_pairs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets = self._keys(words, 1), np.arange(len(words) - 1)
        if len(words) == SHORTEST:  # without its middle word, no neighbours are left
            keys, offsets = np.append(keys, self._keys(words, 2)), np.append(offsets, 0)
        return keys, offsets

    def least_score(self, length: int) -> float:
        """The score from which a passage counts as a copy of an item of this length."""
        return max(self.min_score, min(1.0, LEAST_MATCH / length))

    def least_pairs(self, length: int) -> int:
        """How many pairs a passage keeps if it has the least score.

        A changed or missing word costs 1.5 and breaks two pairs, two extra words
        in one place cost 1 and break one; one extra word breaks none.
        """
        return max(1, math.ceil(length - 1 - (1 - self.least_score(length)) * length * 4 / 3 - 1e-9))

    def drift(self, length: int) -> int:
        """How many words a passage with the least score has too many or too few."""
        return max(0, math.floor(2 * (1 - self.least_score(length)) * length + 1e-9))

    def encode(self, words: list[str]) -> np.ndarray:
        """Word numbers, 0 for words that no item has."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64)

    def _keys(self, words: np.ndarray, apart: int) -> np.ndarray:
        return words[:-apart] * (len(self.numbers) + 1) + words[apart:]

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``words`` has a pair of an item, and which."""
        places, found = [], []
        for apart in (1, 2):
            at = np.flatnonzero((words[:-apart] > 0) & (words[apart:] > 0))
            keys = self._keys(words, apart)[at]
            which = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            same = self.pairs[which] == keys
            places.append(at[same])
            found.append(which[same])
        return np.concatenate(places), np.concatenate(found)

    def owners(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the pairs ``which``, every item that has it: the place in
        ``which``, and the place in ``item`` and ``offset``."""
        sizes = self.first[which + 1] - self.first[which]
        source = np.repeat(np.arange(len(which)), sizes)
        return source, np.arange(len(source)) + np.repeat(self.first[which] - np.cumsum(sizes) + sizes, sizes)

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``item, start, end`` of every passage that may be a copy."""
        if not self.ids:
            return
        places, which = self.hits(words)
        present = np.unique(which)
        counts = np.bincount(self.item[self.owners(present)[1]], minlength=len(self.ids))
        likely = counts >= self.least
        if not likely.any():
            return
        wanted = np.zeros(len(self.pairs), bool)
        _, slots = self.owners(present)
        wanted[np.searchsorted(self.first, slots[likely[self.item[slots]]], "right") - 1] = True
        places, which = places[wanted[which]], which[wanted[which]]
        source, slots = self.owners(which)
        kept = likely[self.item[slots]]
        item, begin = self.item[slots[kept]], places[source[kept]] - self.offset[slots[kept]]
        order = np.lexsort((begin, item))
        item, begin = item[order], begin[order]
        for number in np.flatnonzero(likely).tolist():
            begins = begin[slice(*np.searchsorted(item, [number, number + 1]))]
            length = len(self.words[number])
            drift = self.drift(length)
            near = np.searchsorted(begins, begins + drift, "right") - np.arange(len(begins))
            begins = begins[near >= self.least[number]]
            if len(begins):
                cuts = np.flatnonzero(np.diff(begins) > 2 * drift + length) + 1
                for part in np.split(begins, cuts):
                    yield number, max(int(part[0]) - drift, 0), int(part[-1]) + drift + length


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of an item with a passage: its score as a share of a
    full match, and its first word and number of words in the passage.

    An equal word scores 1, a different, missing or extra one costs 0.5.
    """
    columns = np.arange(len(passage) + 1)
    row, start = np.zeros(len(columns)), columns.copy()
    best = (0.0, 0, 0)
    for word in item:
        cross = np.concatenate(([0.0], row[:-1] + np.where(passage == word, 1.0, -0.5)))
        above = row - 0.5
        value = np.maximum(np.maximum(cross, above), 0.0)
        origin = np.where(value == 0, columns, np.where(cross >= above, np.concatenate(([0], start[:-1])), start))
        # A gap in the item: the best value to the left, less 0.5 for each word between.
        slanted = value + 0.5 * columns
        reach = np.maximum.accumulate(slanted)
        source = np.maximum.accumulate(np.where(slanted == reach, columns, 0))
        row, start = reach - 0.5 * columns, origin[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (float(row[top]), int(start[top]), top - int(start[top]))
    return best[0] / len(item), best[1], best[2]


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def _seeds(min_score: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each item's pairs, how many of the rarest to use, and how many of those a copy keeps."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Items(min_score)
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words, keys = own_pairs(text, SHORTEST)
                if words:
                    kept = rules.least_pairs(words) if words >= SHORTEST else len(keys)
                    agreeing = min(kept, AGREEING)
                    rows = {"item": [item] * len(keys), "pair": keys.view(np.int64), "place": np.arange(len(keys))}
                    rows |= {"used": np.full(len(keys), len(keys) - kept + agreeing), "agreeing": np.full(len(keys), agreeing)}
                    yield pa.RecordBatch.from_pydict(rows)

    return seeds


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """One bit for the first :data:`BITMAP` bits of each pair's hash."""
    bit = F.shiftrightunsigned("pair", 64 - BITMAP) + 1
    blocks = pairs.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((1 << BITMAP) // 8, np.uint8)
    for block, bits in blocks.collect():
        bitmap[(block - 1) * BLOCK : block * BLOCK] = np.frombuffer(bits, np.uint8)
    return bitmap


def _shared_pairs(known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs of each text that an item may have."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = known.value
        for batch in batches:
            for rows, keys in neighbour_hashes(batch["text"].to_pylist()):
                bit = keys >> np.uint64(64 - BITMAP)
                hit = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                yield pa.RecordBatch.from_pydict({"digest": batch["digest"].take(pa.array(rows[hit])), "pair": keys[hit].view(np.int64)})

    return shared


def _candidates(texts: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    """``digest, item`` of all texts that may hold an item."""
    pairs = durable(items.mapInArrow(_seeds(min_score), "item binary, pair bigint, place bigint, used bigint, agreeing bigint"))
    known = texts.sparkSession.sparkContext.broadcast(_bitmap(pairs))
    shared = durable(texts.mapInArrow(_shared_pairs(known), "digest binary, pair bigint").distinct())
    frequency = shared.groupBy("pair").agg(F.count("*").alias("texts"))
    rarest = Window.partitionBy("item").orderBy(F.coalesce("texts", F.lit(0)), "pair", "place")
    rare = pairs.join(frequency, "pair", "left").withColumn("rank", F.row_number().over(rarest)).where("rank <= used and texts > 0")
    agreed = shared.join(rare, "pair").groupBy("digest", "item").agg(F.count("*").alias("n"), F.first("agreeing").alias("agreeing"))
    return durable(agreed.where("n >= agreeing").select("digest", "item"))


def _few(digests: DataFrame) -> DataFrame:
    return F.broadcast(digests) if digests.count() <= BROADCAST_DIGESTS else digests


def _leaks_by_text(docs: DataFrame, benchmark: DataFrame, min_score: float, text: str, item_text: str) -> DataFrame:
    """``digest, item, score, first_word, n_words`` for each distinct text and item."""
    texts = docs.select(_digest(text).alias("digest"), F.col(text).alias("text")).dropna()
    items = benchmark.select(_digest(item_text).alias("item"), F.col(item_text).alias("text")).dropna().dropDuplicates(["item"])
    candidates = _candidates(texts, items, min_score)
    row = F.row_number().over(Window.partitionBy("digest").orderBy("item"))
    sought = (
        candidates.withColumn("part", F.floor(row / TOGETHER)).join(items.withColumnRenamed("text", "item_text"), "item")
        .groupBy("digest", "part").agg(F.collect_list(F.struct("item", "item_text")).alias("items"))
    )
    once = texts.join(_few(candidates.select("digest").distinct()), "digest", "left_semi").dropDuplicates(["digest"])

    @F.arrow_udf(FOUND)
    def aligned(texts: pa.Array, items: pa.Array) -> pa.Array:
        kind = pa.struct([("item", pa.binary()), ("score", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())])
        return pa.array([_leaks(t.as_py(), i.as_py(), min_score) for t, i in zip(texts, items)], pa.list_(kind))

    return durable(once.join(sought, "digest").select("digest", F.inline(aligned("text", "items"))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The test items that each document contains: ``id``, ``item_id``, and the
    alignment's ``score`` (0 to 1), ``first_word`` and ``n_words`` in the text.

    The best alignment per item counts if its score is at least ``min_score`` and, in
    items of few words, enough for :data:`LEAST_MATCH`. From 0.5 on, every such copy is
    found; below, copies without any pair of neighbouring words are not. An item of
    fewer than :data:`SHORTEST` words is found where it is all of a text. Null and empty
    texts contain nothing, null items and items without words are in no text; repeated
    items and repeated documents are found each. Texts may have any length.
    """
    leaks = _leaks_by_text(docs, benchmark, min_score, text, item_text)
    named = benchmark.select(F.col(item_id).alias("item_id"), _digest(item_text).alias("item")).join(leaks, "item")
    found = docs.select(F.col(id).alias("_id"), _digest(text).alias("digest")).join(named, "digest")
    return found.select(F.col("_id").alias(id), "item_id", "score", "first_word", "n_words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, text: str = "text", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no test item, as :func:`find_leaks` finds them.
    Rows with a null or empty text stay."""
    leaks = _leaks_by_text(docs, benchmark, min_score, text, item_text)
    leaked = _few(leaks.select(F.col("digest").alias("_leaked")).distinct())
    return docs.join(leaked, _digest(text) == F.col("_leaked"), "left_anti")


def _leaks(text: str, sought: list[dict], min_score: float) -> list[dict]:
    items = Items(min_score)
    for item in sought:
        items.add(item["item"], item["item_text"])
    items.index()
    words = split_words(text)
    numbers = items.encode(words)
    best = {}
    for number, start, end in items.passages(numbers):
        score, first, size = align(numbers[start:end], items.words[number])
        best[number] = max(best.get(number, (0.0, 0, 0)), (score, start + first, size))
    found = [
        (items.ids[number], score, first, size)
        for number, (score, first, size) in best.items() if score >= items.least_score(len(items.words[number]))
    ]
    if len(words) < SHORTEST:
        found += [(id, 1.0, 0, len(words)) for id in items.short.get(tuple(words), ())]
    return [dict(zip(("item", "score", "first_word", "n_words"), row)) for row in found]
