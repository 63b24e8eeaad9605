"""Packing documents into training sequences of fixed length.

All documents' tokens, each document closed by an end token, form one long
stream that is cut every ``length`` tokens; only the last sequence needs
padding. Two passes give every document its place without a global sort: the
first tokenizes and totals the tokens of each partition, a prefix sum over these
totals gives each partition's offset in the stream, and the second pass cuts
each partition on its own. A document across a cut has a piece on either side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fleetcast.llm.common import durable

PIECES = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class TokenCache(dict):
    """Token ids of pieces of text, as little-endian bytes.

    The tokenizer drops white space and never joins letters with other characters, so a
    text's ids are the ids of its runs of letters and of other characters, in order. The
    pipeline's steps (lower-casing, splitting, merging) cost far more than a lookup, and
    letters are most of a corpus: runs of Latin letters go straight to the merge model.
    Words with characters of other scripts take the full pipeline whole. A full cache
    becomes the old one and a new one begins; pieces still in use move over, so common
    ones are never looked up anew.
    """

    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    OTHERS = r"!\"#$%&()*+,\-./0-9:;=?@\[\\\]^_`{|}~"
    WHITE = r"\x20\x09-\x0D"
    PLAIN = re.compile(f"[{LETTERS}{OTHERS}{WHITE}]*")
    RUNS = re.compile(f"[{LETTERS}]+|[{OTHERS}]+")
    LETTER_RUN = re.compile(f"[{LETTERS}]+")
    WORDS = re.compile(f"[^{WHITE}]+")

    def __init__(self, tokenizer: Tokenizer, width: str, most: int = 300_000) -> None:
        self.tokenizer, self.model, self.width, self.most = tokenizer, tokenizer.model, width, most
        self.old: dict[str, bytes] = {}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.width).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self.old.get(piece)
        if found is None:
            if self.LETTER_RUN.fullmatch(piece):
                found = self.pack([t.id for t in self.model.tokenize(piece.translate(self.spelled))])
            else:
                found = self.pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self.PLAIN.fullmatch(text):
            return b"".join(map(self.__getitem__, self.RUNS.findall(text.lower())))
        return b"".join([self.encode(w) if self.PLAIN.fullmatch(w) else self[w] for w in self.WORDS.findall(text)])


#: One cache per tokenizer in each Python worker, kept between its tasks.
_CACHES: dict[str, TokenCache] = {}


def _token_cache(path: str) -> TokenCache:
    if path not in _CACHES:
        tokenizer = Tokenizer.from_file(path)
        _CACHES[path] = TokenCache(tokenizer, "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    return _CACHES[path]


def _few_at_once(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, since a text's tokens take more memory than the text."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, ids, n`` of each row: its token ids and ``end_id`` as unsigned
    little-endian integers of 2 bytes, or 4 for a vocabulary over 65,536, and
    their number. A null text counts as empty.

    ``tokenizer`` is a word-level vocabulary file with word ends, which drops
    white space; every node must find it under this path.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _token_cache(tokenizer)
        end = cache.pack([end_id])
        for batch in _few_at_once(batches):
            ids = [cache.encode(t.as_py() or "") + end for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "ids": pa.array(ids, pa.binary()), "n": [len(x) // len(end) for x in ids]})
        # The worker lives on; what its batches took goes back before the next task.
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, "id bigint, ids binary, n bigint")


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of all documents, one row per piece.

    ``start`` counts the document's tokens before the piece, ``ids`` are its
    tokens as little-endian unsigned 32-bit integers, ``doc_tokens`` is the
    document's total with its end token, and the piece stands at ``offset`` of
    sequence ``sequence_id``. Repeated rows and rows with null ids are packed
    like any other; an empty table gives no rows.
    """
    tokens = durable(tokenize(docs, tokenizer, end_id, id, text)).withColumn("part", F.spark_partition_id())
    totals = dict(tokens.groupBy("part").agg(F.sum("n")).collect())
    parts = sorted(totals)
    offsets = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in _few_at_once(batches):
            pieces = []
            for part, doc, ids, n in zip(*(batch[c].to_pylist() for c in ("part", "id", "ids", "n"))):
                place = offsets[part] if place is None else place
                wide, start = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes(), 0
                while start < n:
                    size = min(length - place % length, n - start)
                    pieces.append((doc, start, size, wide[4 * start : 4 * (start + size)], n, place // length, place % length))
                    start, place = start + size, place + size
            names = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            types = [pa.binary() if c == "ids" else pa.int64() for c in names]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*pieces), types)], names)

    return tokens.mapInArrow(cut, PIECES).withColumnRenamed("id", id)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
