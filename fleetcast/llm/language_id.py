"""Language identification by prediction by partial matching (PPM).

One byte model per language: a tree of contexts of up to two bytes, each with
the counts of the bytes that followed it in labelled text. A byte that a
context has not seen escapes to the next shorter context, and in the end to a
uniform choice among 256. With the statistics frozen after training, the code
length of a byte depends on the two bytes before it alone, so each language's
tree is unrolled into one table of exact code lengths in bits. A document gets
the language whose model codes its whole text in the fewest bits.

Counts cover every labelled document. The model has a row for each two-byte context
that occurs in training and for each single byte, so its size follows the contexts
seen. It is bounded by the byte alphabet, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Stands before each text, so that its first bytes have a context.
LEAD = b"\n\n"
#: Bytes coded at once; bounds a task's memory, not a text's length.
CHUNK = 1 << 18


def _chunks(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of texts as ``bytes, starts``: a :data:`LEAD` stands before every text
    and after the last, where one more start marks the end."""

    def joined(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum([len(LEAD)] + [len(t) + len(LEAD) for t in block])
        return np.frombuffer(LEAD + LEAD.join(block) + LEAD, np.uint8), starts

    block, size = [], 0
    for text in texts:
        if block and size + len(text) > CHUNK:
            yield joined(block)
            block, size = [], 0
        block.append(text)
        size += len(text) + len(LEAD)
    if block:
        yield joined(block)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Each byte from the third on, as one number with the two before it."""
    code = data.astype(np.int32)
    return (code[:-2] << 16) + (code[1:-1] << 8) + code[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each byte after its two-byte context, by language and group of texts."""
    for batch in batches:
        for lang in batch["lang"].unique():
            own = batch["text"].filter(pc.equal(batch["lang"], lang))
            for data, starts in _chunks(t.as_py() for t in own):
                inside = np.ones(len(data), bool)
                for k in range(1, len(LEAD) + 1):
                    inside[starts - k] = False
                grams, counts = np.unique(_trigrams(data)[inside[2:]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts})


def count_contexts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, gram, n``: how often each byte followed each two-byte context in
    the texts labelled ``lang``. Rows with a null text or language are left out."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    return labelled.mapInArrow(_count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths: ``bits[language][row * symbols + symbol]``.

    ``symbol`` numbers the bytes that occur in training; all others share the
    last number, ``symbols - 1``, and cost the same in every language. ``row`` gives
    each pair of symbols its row: its own, or if no training text has the pair, that
    of the second symbol alone.
    """

    languages: list[str]
    symbol: np.ndarray
    symbols: int
    row: np.ndarray
    bits: np.ndarray


def _code_lengths(counts: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each context, given its counts there: first the
    contexts of two symbols, whose second ones are ``last``, then those of one.

    A context seen ``n`` times before ``d`` distinct symbols gives a symbol seen
    ``c`` times the probability ``c / (n + d)`` and the escape ``d / (n + d)``.
    """

    def predict(seen: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
        n, d = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        escape = np.where(n > 0, d / np.maximum(n + d, 1), 1.0)
        return np.where(seen > 0, seen / np.maximum(n + d, 1), escape * shorter)

    after_one = np.zeros((counts.shape[1], counts.shape[1]))
    np.add.at(after_one, last, counts)
    one = predict(after_one, predict(after_one.sum(axis=0), 1 / 256))
    return -np.log2(np.concatenate([predict(counts, one[last]), one])).astype(np.float32)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Train on every labelled row of ``docs``."""
    counted = count_contexts(docs, text, lang).toArrow()
    langs, grams, n = (counted[c].to_numpy(zero_copy_only=False) for c in ("lang", "gram", "n"))
    parts = np.stack([grams >> 16, (grams >> 8) & 255, grams & 255]).astype(np.int64)
    used = np.unique(parts)
    symbol = np.full(256, len(used), np.int32)
    symbol[used] = np.arange(len(used))
    size = len(used) + 1
    languages = sorted(set(langs.tolist()))
    first, second, third = symbol[parts]
    contexts, place = np.unique(first * size + second, return_inverse=True)
    row = len(contexts) + np.tile(np.arange(size, dtype=np.int32), size)
    row[contexts] = np.arange(len(contexts))
    bits = np.zeros((len(languages), (len(contexts) + size) * size), np.float32)
    for i, name in enumerate(languages):
        counts, own = np.zeros((len(contexts), size)), langs == name
        counts[place[own], third[own]] = n[own]
        bits[i] = _code_lengths(counts, contexts % size).ravel()
    return LanguageModel(languages, symbol, size, row, bits)


def classify(model: LanguageModel, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the number of the language with the shortest code and its
    posterior probability under equal priors. Ties go to the first by name."""
    totals = [np.zeros((0, len(model.languages)))]
    for data, starts in _chunks(texts):
        code = model.symbol[data]
        cells = model.row[code[:-2] * model.symbols + code[1:-1]] * model.symbols + code[2:]
        bits = np.zeros((len(starts) - 1, len(model.languages)))
        for k, table in enumerate(model.bits):
            reach = np.concatenate(([0.0, 0.0, 0.0], np.cumsum(table[cells], dtype=np.float64)))
            bits[:, k] = reach[starts[1:] - len(LEAD)] - reach[starts[:-1]]
        totals.append(bits)
    total = np.concatenate(totals)
    best = total.argmin(axis=1)
    over = total - total.min(axis=1, keepdims=True)
    return best, 1 / np.exp2(-np.minimum(over, 1000)).sum(axis=1)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column ``struct<lang, score>`` for the rows of ``docs``.

    ``score`` lies between 0 and 1. A text that is null or has no letter, and any
    text under a model without languages, is :data:`UNDETERMINED` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        known = shared.value
        best, score = classify(known, (t.as_py() or b"" for t in texts))
        return pa.StructArray.from_arrays([pa.array(known.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # Marked so that a filter on the result reuses it, instead of a second prediction
    # in a second Python worker per task.
    once = predicted.asNondeterministic()
    return F.when(readable, once(F.col(text).cast("binary"))).otherwise(nothing)
