"""Every text query over small whole tables: odd rows, and no rows at all.

The texts are made up for the tests. All tables have extra columns, some named like
columns that the operators make.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetcast.llm import queries

EXTRA = ", id string, text2 string, n int, key string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, copies string" + EXTRA,
    "labels": "doc_id bigint, quality int, toxic int" + EXTRA,
    "benchmark": "item_id bigint, text string" + EXTRA,
    "pages": "page_id bigint, url string, html string" + EXTRA,
    "conversations": "conv_id bigint, turn bigint, role string, text string" + EXTRA,
}


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n)) + "."


def odd_tables():
    item = prose(1, 30)
    texts = [None, "", " \n\t", prose(2, 300), prose(2, 300), f"{prose(3, 90)} {item}", "x" * 300_000, prose(4, 60_000), "token=abc12345def"]
    documents = [(i, t, ("en", "de")[i % 2], "web", None) for i, t in enumerate(texts)]
    documents += [documents[3], documents[3], (None, prose(5, 80), None, None, None)]
    return {
        "documents": documents,
        "labels": [(3, 1, 0), (3, 1, 0), (5, None, 1)],
        "benchmark": [(1, item), (1, item), (2, None), (3, "")],
        "pages": [(1, "http://a.org/", "<p>" + prose(6, 40)), (2, None, None), (3, "http://a.org/", "<p>" + prose(6, 40)), (4, "b", "y" * 500_000)],
        "conversations": [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, None, None), (2, None, "assistant", prose(7, 50_000)), (None, 0, "user", "Lost.")],
    }


def write_tables(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        width = schema.count(",") + 1
        rows = [(*r, *[None] * (width - len(r))) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


#: Rows of each query over the odd tables: one per document, page or conversation, or None.
QUERIES = {
    queries.near_duplicate_documents: 12, queries.document_quality: 12, queries.archived_pages: 4, queries.document_languages: 12,
    queries.packed_documents: None, queries.document_licenses: 0, queries.repeated_passages: 12, queries.benchmark_leaks: 2,
    queries.document_secrets: 12, queries.formatted_conversations: None, queries.mixed_documents: 12, queries.filter_interactions: 1800,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    odd, empty = (str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty"))
    write_tables(spark, odd, odd_tables())
    write_tables(spark, empty, {})
    return odd, empty


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_query_over_odd_and_empty_tables(spark, folders, query):
    odd, empty = folders
    rows = query(spark, odd).collect()
    assert rows if QUERIES[query] is None else len(rows) == QUERIES[query]
    assert query(spark, empty).count() == 0


def test_pipeline_over_odd_and_empty_tables(spark, folders):
    odd, empty = folders
    pieces = corpus_pipeline.run(spark, odd).collect()
    # Without a readable text: 0 to 2. A later copy: 4. With a benchmark item: 5.
    assert {r.doc_id for r in pieces} == {3, 6, 7, 8, None}
    # Rows with equal ids are one document: the three rows of document 3 stay together.
    assert sum(r.length for r in pieces if r.doc_id == 3) == 3 * next(r.doc_tokens for r in pieces if r.doc_id == 3)
    assert corpus_pipeline.run(spark, empty).count() == 0
