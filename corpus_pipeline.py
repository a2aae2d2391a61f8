"""Turn a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one
before it kept, and returns documents with the same columns; the last returns
packed pieces with their token ids. ``run`` writes each stage's result as Parquet
in the shared checkpoint folder and reads it back for the next. Stages that judge
documents first and then pick some write only the verdicts, not the texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm import host_rules, ngram_join, packing, quality_classifier, secret_scan
from tripframe.llm.queries import quality_model, tokenizer_file
from tripframe.llm.row_numbers import ROW, numbered, picked
from tripframe.sources.storage import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned classifier takes for poor ones."""
    stats = materialize(
        quality_classifier.with_statistics(docs.select("doc_id", "text")).drop("text")
    )
    model = quality_model(spark, stats, data_dir)
    return docs.where(quality_classifier.score_texts(model, F.col("text")) >= 0.5)


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the rules, stricter ones on condemned hosts."""
    rows = numbered(docs)
    judged = host_rules.apply_rules(rows.select(ROW, "text", "source"), keep_text=False)
    kept = judged.where("kept").select(ROW)
    return picked(rows, F.col(ROW), kept).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = numbered(docs)
    groups = ngram_join.near_duplicates(rows, key=ROW)
    first = groups.where(F.col("component_id") == F.col(ROW)).select(ROW)
    return picked(rows, F.col(ROW), first).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, passwords and strings that look like them in the texts."""
    return secret_scan.redact(docs, secret_scan.train(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), size=2048)


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_by_rules),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
