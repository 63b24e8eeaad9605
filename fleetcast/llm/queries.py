"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import language_id, packing
from fleetcast.llm.chat import format_conversations
from fleetcast.llm.common import durable
from fleetcast.llm.decontamination import find_leaks
from fleetcast.llm.filter_audit import audit_filters
from fleetcast.llm.licenses import scan_licenses
from fleetcast.llm.mixing import mix, weights_in_turn
from fleetcast.llm.near_duplicates import near_duplicate_groups
from fleetcast.llm.quality import judge
from fleetcast.llm.repeated_passages import remove_repeated_passages
from fleetcast.llm.secrets import KINDS, scan_secrets, spans_text
from fleetcast.llm.web_archive import look_up, read_records, write_archive


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: word 3-shingles,
    linked at 2 or fewer differing bits."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, chosen
    by a hash of the id, is held out of training to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    model = language_id.fit(docs.where(fold != 2))
    return docs.select("doc_id", (fold == 2).alias("held_out"), language_id.identify(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of
    each piece's token ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), packing.default_tokenizer(), length=2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the line rules for every document."""
    judged = judge(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "quality.*").drop("cleaned")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials and random-looking strings in every document, with
    counts and a digest of the spans of known formats."""
    scanned = scan_secrets(_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["rank"] < KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")
    return scanned.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that begins no longer one, rendered as chat text."""
    return format_conversations(_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts found in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more
    than once in the corpus."""
    found = remove_repeated_passages(_table(spark, data_dir, "documents"), length=400)
    sizes = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", sizes.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item of which it holds a copy, edited or not."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files, look each up in the capture index and read its
    record back. The digest of a stored payload is taken from the bytes read."""
    pages = _table(spark, data_dir, "pages")
    records = read_records(look_up(write_archive(pages), pages.select("page_id", "url")))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), "record_type", "refers_to",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents' words by source, half as large again as the corpus: the
    words taken of every document. Sources weigh 3, 1 and 2 in turn."""
    docs = _table(spark, data_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = durable(docs.select("doc_id", "source", words.alias("size")))
    mixed = mix(sized, weights_in_turn(sized, (3, 1, 2)), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
