"""Corpus jobs as ``(spark, tables_dir) -> DataFrame``, each over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import chat, decontamination, licenses, mixing, pages, quality, repeats, secret_scan, sharding, simhash, token_files
from spendlens.session import scratch_folder

#: Bytes of text in one shard, a common size for streamed training data.
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents to shards of 64 MiB of text or less; give each document's shard."""
    sharded = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARD_BYTES)
    return sharded.select("doc_id", "shard", "shard_bytes", F.col("shard_doc_bytes").alias("n_bytes"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources by weights 5, 2, 1 to 150 % of the corpus; give the words taken from each document."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or fewer."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that stands elsewhere too; sum up what is left of each document."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = pages.extract_main_text(_table(spark, tables_dir, "pages"))
    return texts.select(F.col("page").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format every conversation for training, and sum up what reading it back gives."""
    return conversation_digests(_table(spark, tables_dir, "conversations"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)`` of the formatted conversations."""
    formatted = chat.format_chats(chat.in_turn_order(messages))
    return chat.digests(formatted).withColumnRenamed("conv", "conv_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the secrets in every document, encoded ones included."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    plain, spans = F.col("plain"), F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, secret_scan.PATTERNS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(spans).alias("spans")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the item and how much of it is there."""
    found = decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the license notices in the documents, with their places."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to binary files; sum up what reading them back gives.

    ``tokenizer`` is a tokenizer file, by default the byte-level one of the folder that ``TOKENIZER_DIR`` names.
    """
    out = scratch_folder(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), out, tokenizer)
    read = token_files.read_token_files(spark, out)
    return read.select(F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
