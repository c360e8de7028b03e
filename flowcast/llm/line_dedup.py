"""Removing lines that many documents repeat, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flowcast.llm.documents import ASCII_SPACE, ranked_id
from flowcast.session import shared_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(ASCII_SPACE))
    ascii_only = F.length(key) == F.octet_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, _UPPER, _UPPER.lower()))


def drop_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
) -> DataFrame:
    """Keep a line only in the first of the documents that hold it.

    Lines whose key (see :func:`line_key`) has at least ``min_chars``
    characters and stands in at least ``min_documents`` documents are dropped
    everywhere but in the document with the smallest id; there all its copies
    stay. All other lines stay, in order.

    Returns ``document`` (the input row as a struct), ``kept_text``, ``n_lines``
    (before dropping) and ``n_dropped``. A null or empty text is one empty line.
    Rows that share an id count as one document and are each returned; rows
    without an id count together as the last document. An empty table gives an
    empty result.

    Lines travel as 128-bit hashes. The repeated keys are stored before they are
    joined: adaptive execution splits a join's large partitions only if no
    grouping shares its shuffle. So a line that stands in a large share of all
    documents doesn't hold up a task. Texts are shuffled once, by document.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = ranked_id(F.col(id_col))
    keys = F.transform(F.split(text, "\n", -1), line_key)
    lines = (
        documents.select(rank.alias("id"), F.xxhash64(text).alias("version"), F.posexplode(keys).alias("at", "key"))
        .where(F.length("key") >= min_chars)
        .select("id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"))
    )
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.min("id").alias("first"), F.count_distinct("id").alias("n"))
        .where(F.col("n") >= min_documents)
        .select("h1", "h2", "first")
        .checkpoint()
    )
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .where(F.col("id") > F.col("first"))
        .groupBy("id", "version")
        .agg(F.collect_set("at").alias("dropped"))
    )
    split = F.split(F.coalesce(F.col("document")[text_col], F.lit("")), "\n", -1)
    return (
        documents.select(F.struct("*").alias("document"), rank.alias("id"), F.xxhash64(text).alias("version"))
        .join(dropped, ["id", "version"], "left")
        .select("document", split.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
        .select(
            "document",
            F.array_join(
                F.transform(
                    F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"),
                    lambda at: F.get("lines", at),
                ),
                "\n",
            ).alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
        )
    )
