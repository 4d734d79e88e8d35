"""Runnable jobs over a folder of corpus tables; each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm import (
    bpe, licences, line_rules, near_copies, packing, resampling, shards, token_files, toxicity, url_templates, vector_copies, warc,
)
from gantry.llm.tokens import tokenizer_file
from gantry.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    both = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and report what reading them back gives."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file())
    back = token_files.read_documents(spark, path)
    return back.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_shards(spark: SparkSession, folder: str, count: int = 8) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        shards.text_order_key(text, F.col("doc_id")).alias("key"),
    )
    placed = shards.shard_by_bytes(rows, count)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack_sequences(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = line_rules.judge_documents(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "verdict.*").drop("cleaned")


#: Verdicts given beforehand: a host with its subdomains, and the start of the path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    judged = url_templates.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    return licences.find_licences(table(spark, folder, "documents"), licences.fit_licence_model(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labelled ones is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, named by its smallest doc_id."""
    classes = near_copies.near_copy_classes(table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def vector_copies_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.95."""
    return vector_copies.vector_copies(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and report the records that reading them back gives."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)

    def page(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri",
    )


def draw_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weights and ranks of all documents in a draw of a quarter that resembles the benchmark's texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
