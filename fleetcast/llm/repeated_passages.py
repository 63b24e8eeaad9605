"""Removal of long passages that occur more than once in a corpus.

The texts are parsed into phrases by a rolling hash: in every window of
``length`` bytes, the 8-byte string with the least hash marks an anchor, so equal
windows have equal anchors wherever they occur. The windows that share an anchor
form one phrase. Two strings are counted per phrase: its core, which every
window of the phrase contains, and the whole phrase.

* a core that occurs once: no window of the phrase is repeated;
* a whole phrase that occurs again: every window of it is repeated;
* otherwise the phrase lies on the edge of a repeated passage, and only there are
  single windows compared, among the different phrases with the same core.

Highly repetitive text thus costs one row per phrase, not per byte. Equal strings
are recognised by 64-bit hashes. A core shared by very many edges is split into
groups of bounded size whose distinct windows are then compared across groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import durable

#: Bytes hashed for an anchor, and bytes of a core.
GRAM, CORE = 8, 100
#: Phrases compared in one group.
GROUP = 2000
#: Columns of compared windows.
WINDOWS = ["doc", "key", "first", "last", "window"]

digest = xxhash.xxh3_64_intdigest


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of ``text`` and, for each, the first and the last (exclusive) start
    of the windows that share it. Texts shorter than ``length`` have none."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    reach, places = length - CORE + 1, len(text) - CORE + 1
    grams = np.ndarray((places,), "<u8", text, 0, (1,))
    hashed = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    # The hash stands above the position, so the least value is the first least hash.
    least, step = (hashed << np.uint64(32)) | np.arange(places, dtype=np.uint64), 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < reach:
        least = np.minimum(least[: len(least) - (reach - step)], least[reach - step :])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchors)) + 1
    first = np.concatenate(([0], cuts))
    return anchors[first], first, np.concatenate((cuts, [len(anchors)]))


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], list(columns))


def _parse(rows: DataFrame, length: int) -> DataFrame:
    """One row per phrase: hashes of its core and of the whole, and its windows."""
    columns = {"core": pa.int64(), "whole": pa.int64(), "doc": pa.int64(), "key": pa.int64(), "first": pa.int64(), "last": pa.int64()}

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, key, text in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
                text = text.as_py()
                for a, i, j in zip(*(p.tolist() for p in phrases(text, length))):
                    out.append((_signed(digest(text[a : a + CORE])), _signed(digest(text[i : j - 1 + length])), doc, key, i, j))
            yield _rows(columns, out)

    return rows.mapInArrow(parsed, ", ".join(f"`{c}` bigint" for c in columns))


def _few_groups(groups: pa.ListArray) -> Iterator[pa.StructArray]:
    """The members of whole groups, at most ``GROUP`` at a time unless one group has more."""
    ends, i = groups.offsets.to_numpy(), 0
    while i < len(groups):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + GROUP, "right")) - 1)
        yield groups.slice(i, j - i).flatten()
        i = j


def compare_windows(members: pa.StructArray, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows among phrases, as ``doc, key, first, last``.

    Equal windows have equal cores, so several groups can be compared at once. Of
    phrases whose group is ``split`` there is also, with its hash, one row for each
    distinct window, whose ``doc`` is null if it is repeated here. Windows are held as
    numbers in arrays, since a group can have hundreds of thousands."""
    doc, key, first, settled, split = (
        members.field(c).to_numpy(zero_copy_only=False) for c in ("doc", "key", "first", "settled", "split")
    )
    own = [
        np.fromiter((digest(text[i : i + length]) for i in range(len(text) - length + 1)), np.uint64)
        for text in (t.as_py() for t in members.field("bytes"))
    ]
    sizes = np.array([len(w) for w in own])
    owner = np.repeat(np.arange(len(own)), sizes)
    place = np.arange(len(owner)) + (first - np.cumsum(sizes) + sizes)[owner]
    windows, which = np.unique(np.concatenate(own), return_inverse=True)
    again = (np.bincount(which, 1 + settled[owner]) > 1)[which]

    def rows(start: np.ndarray, stop: np.ndarray, window: pa.Array) -> pa.RecordBatch:
        of = owner[start]
        return pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array(key[of]), pa.array(place[start]), pa.array(place[stop] + 1), window], WINDOWS)

    found, begins = again & ~settled[owner], np.diff(owner, prepend=-1) > 0
    start = np.flatnonzero(found & (begins | ~np.roll(found, 1)))
    stop = np.flatnonzero(found & np.roll(begins | ~found, -1))
    yield rows(start, stop, pa.nulls(len(start), pa.int64()))
    if split.any():
        lone = np.flatnonzero(~again & split[owner])
        yield rows(lone, lone, pa.array(windows[which[lone]].view(np.int64)))
        known = windows[np.unique(which[again & split[owner]])].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(known), pa.int64())] * 4 + [pa.array(known)], WINDOWS)


def _edge_windows(packed: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Repeated windows among the phrases on the edge of a repeated passage, as
    ``doc, key, first, last``.

    ``edges`` also has one phrase of each kind that is ``settled``, since it
    occurs again as a whole: its windows are repeated and make others so."""
    columns = {"core": pa.int64(), "part": pa.int64(), "parts": pa.int64(), "doc": pa.int64(), "key": pa.int64(), "first": pa.int64(), "settled": pa.bool_(), "bytes": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, packed_text, spans in zip(*(batch[c] for c in ("doc", "key", "packed", "edges"))):
                text = zstandard.decompress(packed_text.as_py())
                doc, key = doc.as_py(), key.as_py()
                yield _rows(columns, [
                    (e["core"], (key + e["first"]) % e["parts"], e["parts"], doc, key, e["first"], e["settled"], text[e["first"] : e["last"] - 1 + length])
                    for e in spans.as_py()
                ])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in _few_groups(batch["members"]):
                yield from compare_windows(members, length)

    own = edges.groupBy("doc", "key").agg(F.collect_list(F.struct("core", "parts", "settled", "first", "last")).alias("edges"))
    contexts = packed.join(own, ["doc", "key"]).select("doc", "key", "packed", "edges").mapInArrow(
        cut, "core bigint, part bigint, parts bigint, doc bigint, key bigint, first bigint, settled boolean, bytes binary"
    )
    compared = durable(
        contexts.groupBy("core", "part")
        .agg(F.collect_list(F.struct("doc", "key", "first", "settled", (F.col("parts") > 1).alias("split"), "bytes")).alias("members"))
        .select("members").mapInArrow(compare, ", ".join(f"`{c}` bigint" for c in WINDOWS))
    )
    across = compared.where("window is not null")
    again = across.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    settled = compared.where("window is null").select("doc", "key", "first", "last")
    return settled.unionByName(across.where("doc is not null").join(again, "window").select("doc", "key", "first", "last"))


def remove_repeated_passages(docs: DataFrame, length: int = 400, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_bytes, spans, kept`` for every row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes, ``end`` exclusive, covered by
    strings of ``length`` bytes that also start anywhere else in the corpus, the
    same text included; overlaps count, and no string crosses texts. ``kept`` is
    the rest of the bytes, joined. A null text counts as empty. Repeated rows are
    copies of each other, so all of their long texts are removed.
    """
    if length < 2 * CORE:
        raise ValueError(f"length must be at least {2 * CORE}")
    keyed = docs.select(
        F.col(id).alias("id"), F.coalesce(F.col(id), F.lit(-1)).cast("bigint").alias("doc"),
        F.xxhash64(text).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t.as_py(), 3) for t in texts], pa.binary())

    packed = keyed.select("id", "doc", "key", pack("text").alias("packed"))
    parsed = durable(_parse(keyed.where(F.octet_length("text") >= length), length))
    wholes = parsed.groupBy("core", "whole").agg(F.count("*").alias("n_whole"))
    cores = wholes.groupBy("core").agg(
        F.sum("n_whole").alias("n_core"), F.count("*").alias("kinds"), F.count_if(F.col("n_whole") == 1).alias("n_edges")
    ).where("n_core > 1")
    marked = durable(parsed.join(wholes.join(cores, "core").drop("n_core"), ["core", "whole"]))

    compared = marked.where("n_edges > 0").withColumn("parts", F.ceil(F.col("kinds") / GROUP))
    settled = compared.where("n_whole > 1").groupBy("core", "whole", "parts").agg(F.min(F.struct("doc", "key", "first", "last")).alias("one"))
    columns = ("core", "parts", "doc", "key", "first", "last")
    edges = compared.where("n_whole = 1").select(*columns, F.lit(False).alias("settled")).unionByName(
        settled.select("core", "parts", "one.*", F.lit(True).alias("settled"))
    )
    repeated = marked.where("n_whole > 1").select("doc", "key", "first", "last").unionByName(_edge_windows(packed, edges, length))
    starts = repeated.groupBy("doc", "key").agg(F.collect_set(F.struct("first", "last")).alias("starts"))

    @F.arrow_udf("struct<n_bytes:bigint,spans:array<struct<start:bigint,end:bigint>>,kept:binary>")
    def removed(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for packed_text, runs in zip(texts, found):
            whole, spans = zstandard.decompress(packed_text.as_py()), []
            for run in sorted(runs.as_py() or [], key=lambda r: r["first"]):
                end = run["last"] - 1 + length
                if spans and run["first"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"start": run["first"], "end": end})
            edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(whole)]
            out.append({"n_bytes": len(whole), "spans": spans, "kept": b"".join(whole[i:j] for i, j in zip(edges[::2], edges[1::2]))})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())]))

    joined = packed.join(starts, ["doc", "key"], "left")
    return joined.select(F.col("id").alias(id), removed("packed", "starts").alias("found")).select(id, "found.*")
