"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and applies one
operator of :mod:`fleetcast.llm` to all of them. Results between stages are
Parquet tables in the cluster's shared folder, so a lost executor never repeats a
finished stage.

Every stage takes texts of any length, null texts, repeated rows, extra columns and empty
tables. The first one drops null and empty texts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import language_id, packing
from fleetcast.llm.decontamination import drop_leaks
from fleetcast.llm.near_duplicates import keep_one_of_each_group
from fleetcast.llm.secrets import mask_secrets
from fleetcast.sources.store import shared_root
from fleetcast.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a readable language; label the unlabelled."""
    found = language_id.identify(docs, language_id.fit(docs))
    labelled = docs.withColumn("_found", found["lang"]).where(F.col("_found") != language_id.UNDETERMINED)
    return labelled.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 3-word shingles, 2 bits.

    Rows with equal ids are one document and stay or go together.
    """
    return keep_one_of_each_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences of 2048."""
    return packing.pack(docs, packing.default_tokenizer(), length=2048)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = f"{shared_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
