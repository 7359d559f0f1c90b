"""The corpus operators applied to the tables of an input folder.

Every function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``. Tokenizer files come from a folder that defaults
to the environment variable TOKENIZER_DIR; the driver reads them and ships their content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, language, neighbours, packing, piece_counts, quality, sharding, simhash, tables, tokenize, toxicity, warc


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str, tokenizers: str | None) -> str:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _fold(parts: int) -> Column:
    """The part of the documents that a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays: that with the largest id."""
    docs = _documents(spark, folder).select("doc_id", "text")
    marked = exact_dedup.mark_exact_duplicates(docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)), keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    file = _tokenizer("byte_bpe_50k.json", tokenizers)
    tokens = tokenize.encode_texts(_documents(spark, folder), file, returned=["doc_id"])
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    tokens = tokens.withColumns({"n_tokens": F.size("token_ids").cast("long"), "ids_sha256": F.sha2(ids, 256)})
    decoded = tokenize.decode_ids(tokens, file)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of every document, and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle_words=3, max_bits=2)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list what their index says of each.

    The pages carry no capture time, so a page counts as captured as many seconds after
    1970 as its id says.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = tables.scratch_path(pages, "archives")
    warc.write_archives(pages, path, F.timestamp_seconds("page_id"))
    index = warc.capture_index(spark, path)
    return index.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
        "captured_at",
    )


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy longest-match pieces of every document, by a 32,000-piece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return piece_counts.count_pieces(_documents(spark, folder), pieces, returned=["doc_id"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = _documents(spark, folder)
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), _fold(4) != 2)
    scored = toxicity.score_toxicity(docs, model, threshold=0.3, returned=["doc_id"])
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, each with its place there."""
    docs = _documents(spark, folder)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_by_bytes(sized, 8, size_column="size")
    none = F.lit(None).cast("int")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none.alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens lie among training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json", tokenizers))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that state it."""
    docs = _documents(spark, folder)
    model = language.train_language_model(docs, _fold(5) != 0)
    found = language.identify_language(docs, model, returned=["doc_id"])
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that tell prose from junk, and whether each document is worth keeping."""
    judged = quality.judge_quality(_documents(spark, folder), returned=["doc_id"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings, by inner product, of every one whose id is divisible by 20."""
    found = neighbours.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
