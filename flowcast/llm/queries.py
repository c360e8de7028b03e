"""The corpus operators with production parameters, each over its whole table.

Every query takes a session and the folder that holds the input tables, and
returns ids and digests of what its operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowcast.llm.decontamination import contaminated_passages
from flowcast.llm.jaccard_join import jaccard_groups
from flowcast.llm.language_id import fit_languages, identify_languages
from flowcast.llm.line_dedup import drop_repeated_lines
from flowcast.llm.near_duplicates import near_duplicates
from flowcast.llm.neighbours import nearest_neighbours
from flowcast.llm.packing import pack_sequences, token_pieces
from flowcast.llm.quality import fit_importance, resample
from flowcast.llm.substring_dedup import remove_repeated_passages
from flowcast.llm.token_shards import read_token_shards, write_token_shards
from flowcast.llm.warc import read_archives, write_archives
from flowcast.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """A tokenizer file that every executor has at the same place."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, up to an edit of every tenth word."""
    return contaminated_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go when packed into few sequences of 4096."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"), word_tokenizer(), end_id=1, capacity=4096)
    return pack_sequences(pieces, capacity=4096)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as web archives and read back, with copies stored once."""
    archives = write_archives(_table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"), min_revisit_bytes=0)
    records = read_archives(archives).where("gap is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def good_examples(labels: DataFrame) -> DataFrame:
    """Labelled documents, good if of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble labelled good ones, with their log importance weight."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_importance(documents, good_examples(_table(spark, tables_dir, "labels")))
    return resample(documents, model).select("document.doc_id", "log_weight")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 % or more."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written as searchable shards and read back."""
    folder = new_run_dir(spark, "tokens")
    shards = write_token_shards(_table(spark, tables_dir, "documents"), folder, word_tokenizer(), end_id=2)
    read = read_token_shards(shards)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 13 words or more are kept only in their first document."""
    result = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return result.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left in each document once lines that two documents or more hold are kept only in the first."""
    result = drop_repeated_lines(_table(spark, tables_dir, "documents"), min_chars=10, min_documents=2)
    return result.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each page, from text, markup and address; text models come from labelled documents."""
    model = fit_languages(_table(spark, tables_dir, "documents"))
    return identify_languages(_table(spark, tables_dir, "pages"), model)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 80 % or more, joined exactly."""
    return jaccard_groups(_table(spark, tables_dir, "documents"), shingle=5, percent=80)
