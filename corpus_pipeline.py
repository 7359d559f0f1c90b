"""A training corpus from raw documents: clean, identify, deduplicate and pack.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the folder of input tables. All but the last return documents with all
their columns as they were. Without documents every stage returns an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, language, packing, quality, simhash, tables


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """The ``names`` alone, and the whole row but for its text as ``_row``.

    So the columns that a stage adds can't replace any that the documents already have.
    """
    rest = [c for c in docs.columns if c != "text"]
    return docs.select(*names, F.struct(*rest).alias("_row"))


def _brought_back(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that were set aside, with the columns of ``docs``."""
    return kept.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or that the voting rules find to be junk.

    NULL and empty texts go; repeated rows stay or go together.
    """
    return _brought_back(quality.judge_quality(_set_aside(docs, "text")).filter("kept"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, min_score: float = 0.5) -> DataFrame:
    """Drop documents whose language can't be told, with a score below ``min_score``.

    The languages are learned from the documents that state theirs. If none does, all
    documents with a letter stay.
    """
    model = language.train_language_model(docs, F.lit(True))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(_set_aside(docs, "text"), model)
    return _brought_back(found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= min_score)), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may be missing or shared by several texts, so rows are told apart by a number of
    their own. It is saved, as it could change if it were worked out again.
    """
    numbered = tables.saved(_set_aside(docs, "text").withColumn("_place", F.monotonically_increasing_id()), "numbered")
    doc_id = F.col("_row.doc_id")
    keyed = numbered.select("text", F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "_place").alias("_key"))
    groups = simhash.near_duplicates(keyed, id_column="_key", shingle_words=3, max_bits=2)
    copies = tables.saved(groups.filter("_key <> component_id").select("_key._place"), "near-copies")
    return _brought_back(numbered.join(copies, "_place", "left_anti"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences of 4096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written and read again.

    An empty table stays empty through all stages.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
