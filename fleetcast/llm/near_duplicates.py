"""Near-duplicate groups by SimHash fingerprints, searched with BK-trees.

A document's fingerprint has one bit per position of a 64-bit hash: set if it
is set in over half of the hashes of the document's word shingles. Documents
whose fingerprints differ in at most ``max_distance`` bits are linked, and
linked documents form groups.

The search never compares all fingerprints with each other. A fingerprint is
cut into ``blocks`` blocks of bits; two fingerprints within the radius agree on
all but ``max_distance`` of them. So each distinct fingerprint is sent to one
shard per choice of agreeing blocks, and each shard holds a BK-tree: children
are keyed by their integer Hamming distance to the parent, and a search follows
only edges whose key lies within the radius of the distance to the node. With
the default of 8 blocks and 2 bits, the members of a shard differ in 16 bits
only, so no tree can exceed 65,536 nodes, whatever the corpus holds.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.components import connected_components
from fleetcast.llm.common import durable

BITS = 64
WORD = (1 << BITS) - 1


def simhash(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Unsigned SimHash of the ASCII-lower-cased words of ``text``.

    Words are separated by ASCII white space. A text shorter than a shingle is
    one shingle; a text without words, or null, has the fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: 1 - shingle_words].tolist() if shingle_words > 1 else starts.tolist(), ends[shingle_words - 1 :].tolist())
    hashes = np.array([digest(joined[i:j], seed) for i, j in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """:func:`simhash` of a text column, as the signed bigint of the same bits."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = (simhash(t.as_py(), shingle_words, seed) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return hashed(text.cast("binary"))


class BKTree:
    """Fingerprints keyed by their Hamming distance to their parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of insertion, of values within ``radius`` bits."""
        found, stack = [], [0] if self.values else []
        while stack:
            node = stack.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for key, child in self.children[node].items():
                if abs(key - distance) <= radius:
                    stack.append(child)
        return found

    def add(self, value: int) -> None:
        """Insert a value; a value already present stays once more."""
        node, place = 0, len(self.values)
        while self.values:
            distance = (self.values[node] ^ value).bit_count()
            following = self.children[node].get(distance)
            if following is None:
                self.children[node][distance] = place
                break
            node = following
        self.values.append(value)
        self.children.append({})


def shard_links(fingerprints: list[int], ids: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the members of one shard as their near pairs do: at most
    one per member, so a dense shard yields no quadratic output."""
    tree, parent = BKTree(), list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i, value in enumerate(fingerprints):
        value &= WORD
        for j in tree.within(value, radius):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((ids[i], ids[j]))
        tree.add(value)
    return links


def _shard_masks(radius: int, blocks: int) -> list[int]:
    """For each choice of agreeing blocks, a signed mask of their bits."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(distinct: DataFrame, max_distance: int = 2, blocks: int = 8) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints that connect
    exactly the fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has ``fingerprint`` and ``id``, one row per fingerprint.
    """

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def search(members: pa.Array) -> pa.Array:
        out = []
        for shard in members.to_pylist():
            found = shard_links([m["fingerprint"] for m in shard], [m["id"] for m in shard], max_distance)
            out.append([{"a": a, "b": b} for a, b in found])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = _shard_masks(max_distance, blocks)
    shards = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
    return (
        distinct.select("fingerprint", "id", shards.alias("choice", "bits"))
        .groupBy("choice", "bits")
        .agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.inline(search("members")))
    )


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text",
    shingle_words: int = 3, max_distance: int = 2, seed: int = 42,
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a bigint. ``component_id`` is the least id reachable over
    links, the row's own included. Equal texts are linked by their equal
    fingerprints; null and wordless texts all have the fingerprint zero and are
    linked too. Rows with a null id get the component of their fingerprint, or
    null if no row with an id shares it. Repeated rows each appear.
    """
    marked = durable(
        docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle_words, seed).alias("fingerprint"))
    )
    distinct = durable(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    links = near_links(distinct.where("id is not null"), max_distance)
    components = connected_components(links, "a", "b")
    named = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(durable(named), "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose document has the least id of its group.

    Rows with equal ids are one document and stay or go together. Rows with a
    null id cannot be told apart and are kept.
    """
    groups = near_duplicate_groups(docs, id, text, **options)
    dropped = groups.where(F.col(id) != F.col("component_id")).select(F.col(id)).distinct()
    return docs.join(dropped, id, "left_anti")
