"""From raw documents to packed training sequences: filter, clean, deduplicate, decontaminate, pack.

Each stage takes a session, the documents that the stage before kept, and the
folder with the input tables. All but the last return documents with the same
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowcast.llm import queries
from flowcast.llm.decontamination import drop_contaminated
from flowcast.llm.line_dedup import drop_repeated_lines
from flowcast.llm.near_duplicates import keep_one_of_each
from flowcast.llm.packing import pack_sequences, token_pieces
from flowcast.llm.quality import fit_importance, resample
from flowcast.session import new_run_dir


def choose_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble the labelled good ones."""
    examples = queries.good_examples(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return resample(docs, fit_importance(docs, examples)).select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that several documents hold only in the first; texts that had none to drop stay as they are."""
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("document.text")).alias("text")
    length = F.when(F.col("n_dropped") > 0, F.length("kept_text")).otherwise(F.col("document.n_chars")).cast("long").alias("n_chars")
    new = {"text": text, "n_chars": length}
    return drop_repeated_lines(docs).select(*(new.get(c, F.col(f"document.`{c}`")) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    return pack_sequences(token_pieces(docs, queries.word_tokenizer(), end_id=1, capacity=4096), capacity=4096)


STAGES = [
    ("quality classifier", choose_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
