"""Telling the language of web pages from text, markup and address together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_BITS = 16
_NOT_TEXT = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>"
_LEVELS = ("suffix", "domain", "host")


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all runs of three bytes of a text in lower case."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    runs = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (runs * np.uint32(2654435761) >> np.uint32(32 - _BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log probability of each trigram bucket in each language."""

    languages: list[str]
    logs: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Per language, the log likelihood of a text. Trigrams overlap, so each counts a third."""
        logs = self.logs

        @F.arrow_udf("array<double>")
        def weigh(texts: pa.Array) -> pa.Array:
            sums = [logs[:, trigram_buckets(x.as_py())].sum(axis=1) / 3 for x in texts]
            return pa.array(sums, pa.list_(pa.float64()))

        return weigh(text)


def fit_languages(labelled: DataFrame, max_rows: int = 20_000, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count trigrams by language over at most ``max_rows`` labelled texts, chosen by hash.

    Rows without a language are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = rows.select("lang", "text", F.xxhash64("lang", "text").alias("order"))
    limit = F.lit(2.0**64) * max_rows / F.lit(max(rows.count(), max_rows)) - 2.0**63

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                own = counts.setdefault(lang, np.zeros(1 << _BITS, np.int64))
                own += np.bincount(trigram_buckets(text.as_py()), minlength=1 << _BITS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["lang", "bucket", "n"])

    table = (
        chosen.where(F.col("order") <= limit)
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(languages), 1 << _BITS), 0.5)
    at = np.searchsorted(languages, table.column("lang").to_pylist()) if languages else np.empty(0, np.int64)
    np.add.at(counts, (at, table.column("bucket").to_numpy()), table.column("n").to_numpy())
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _shares(values: Column) -> Column:
    """Turn logs into shares that add up to 1."""
    top = F.array_max(values)
    raised = F.transform(values, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(
    pages: DataFrame, model: LanguageModel, strength: float = 5.0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The most probable language of each page, by Bayes' rule over four kinds of evidence.

    - The text without markup, by its trigrams.
    - The language that the markup declares. How far each code can be trusted is
      learnt from all pages that declare it.
    - The address: shares of languages among the other pages of the host, smoothed
      by those of its domain (the last two labels), its suffix (the last label)
      and all pages, each worth ``strength`` pages.

    Returns ``page_id``, ``lang``, ``probability`` and ``declared``. A page without
    text, markup or address is judged by what it has. Rows are judged one by one,
    whatever their id. Page texts are only read; what is joined are counts by host.
    A model fitted to no rows knows no language: ``lang`` and ``probability`` are
    then null.
    """
    n = len(model.languages)
    html = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    if not n:
        return pages.select(
            F.col(id_col).cast("long").alias("page_id"),
            F.lit(None).cast("string").alias("lang"),
            F.lit(None).cast("double").alias("probability"),
            F.nullif(declared, F.lit("")).alias("declared"),
        )
    judged = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        host.alias("host"),
        declared.alias("declared"),
        model.log_likelihoods(F.regexp_replace(html, _NOT_TEXT, " ")).alias("text"),
    ).withColumn("own", _shares(F.col("text"))).checkpoint()

    def summed(column: str = "own") -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(n)))

    def smoothed(counts: Column, prior: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, prior, lambda c, p: (F.greatest(c, F.lit(0.0)) + strength * p) / (total + strength))

    hosts = judged.groupBy("host").agg(summed().alias("host_counts"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)).checkpoint()
    everywhere = np.array([x or 0.0 for x in hosts.agg(summed("host_counts")).first()[0]]) + strength / n
    prior = F.array(*(F.lit(float(x)) for x in everywhere / everywhere.sum()))
    for name in _LEVELS[:-1]:
        sums = hosts.groupBy(name).agg(summed("host_counts").alias(f"{name}_counts"))
        hosts = hosts.join(sums, name)
        prior = smoothed(F.col(f"{name}_counts"), prior)
    hosts = hosts.select("host", "host_counts", prior.alias("prior"))

    codes = judged.groupBy("declared").agg(summed().alias("counts"))
    totals, n_codes = codes.agg(summed("counts"), F.count("*")).first()
    of_language = F.array(*(F.lit(float(x or 0) + 0.5 * n_codes) for x in totals))
    trust = codes.select("declared", F.zip_with("counts", of_language, lambda c, t: F.log((c + 0.5) / t)).alias("markup"))
    others = F.zip_with("host_counts", "own", lambda c, o: c - o)
    fused = (
        judged.join(hosts, "host")
        .join(trust, "declared")
        .withColumn("address", F.transform(smoothed(others, F.col("prior")), lambda x: F.log(x)))
        .withColumn("shares", _shares(F.zip_with(F.zip_with("text", "markup", lambda a, b: a + b), "address", lambda a, b: a + b)))
        .withColumn("probability", F.array_max("shares"))
    )
    names = F.array(*map(F.lit, model.languages))
    return fused.select(
        "page_id",
        F.element_at(names, F.array_position("shares", F.col("probability")).cast("int")).alias("lang"),
        "probability",
        F.nullif("declared", F.lit("")).alias("declared"),
    )
