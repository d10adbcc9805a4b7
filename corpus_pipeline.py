"""Make training sequences from a corpus: filter, clean, deduplicate, decontaminate and pack it.

``run(spark, folder)`` takes the ``documents`` of a folder through all STAGES.
Each stage gets what the one before kept, written and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.llm.line_templates import drop_recurring_lines
from typelens.llm.near_duplicates import near_duplicates
from typelens.llm.packing import pack_documents
from typelens.llm.phrases import benchmark_hits
from typelens.llm.quality import perplexity_filter
from typelens.llm.tokens import tokenizer_definition
from typelens.session import new_work_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows that agree in doc_id, text and lang, if given, with a row of ``rejected``."""
    names = {"doc_id": "_doc", "text_hash": "_text", "lang": "_lang"}
    rejected = rejected.distinct().select(*(F.col(c).alias(names[c]) for c in rejected.columns))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    if "_lang" in rejected.columns:
        same &= F.col("lang").eqNullSafe(F.col("_lang"))
    return docs.join(rejected, same, "left_anti")


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled as good in their language."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return _without(docs, perplexity_filter(docs, good).where("NOT kept").select("doc_id", "text_hash", "lang"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur across many of them; n_chars follows the text."""
    kept = drop_recurring_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and all documents without words."""
    found = near_duplicates(docs)
    chosen = found.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*", F.lit(False).alias("_wordless"))
    wordless = found.where("component IS NULL").select("doc_id", "text_hash", F.lit(True).alias("_wordless")).distinct()
    judged = chosen.unionByName(wordless).withColumnsRenamed({"doc_id": "_doc", "text_hash": "_text"})
    kept = docs.join(judged, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")))
    # Repeated rows share doc_id and text, so they are chosen together; only one of them stays.
    row = F.when(F.col("_wordless"), F.monotonically_increasing_id())
    return kept.withColumn("_row", row).dropDuplicates(["_doc", "_text", "_row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no phrase of the benchmark."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, hits.where(F.size("spans") > 0).select("doc_id", "text_hash"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1024 token ids: one row per piece of a document, with its ids and its place."""
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=2, with_ids=True)


STAGES = [
    ("quality", keep_fluent),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Result of the last stage; what each stage kept stays as Parquet in the shared working folder."""
    out = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = os.path.join(out, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
