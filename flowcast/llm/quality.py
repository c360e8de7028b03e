"""Choosing documents that resemble good examples, by importance resampling."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from flowcast.llm.documents import WordNumbers, ranked_id, whole_texts, window_hashes

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_BITS = 20
_RUN = 5
_TEXTS_AT_ONCE = 1000
_REPEATED = np.uint64(0x5851F42D4C957F2D)
"""Stands for a word that has been said ``_RUN`` times in a row."""


def _token_hashes(word: str) -> list[int]:
    return [xxhash.xxh3_64_intdigest(token) for token in _TOKEN.findall(word.lower())]


_WORDS = WordNumbers(_token_hashes, np.uint64, kept=200_000)


def _buckets(tokens: np.ndarray) -> np.ndarray:
    same = tokens[1:] == tokens[:-1]
    if np.count_nonzero(same) >= _RUN - 1:
        said = np.lib.stride_tricks.sliding_window_view(same, _RUN - 1).all(axis=1)
        tokens[_RUN - 1 :][said] = _REPEATED
    buckets = np.sort((window_hashes(tokens, 1) >> np.uint64(64 - _BITS)).astype(np.int32))
    return buckets[np.diff(buckets, prepend=-1) > 0]


def ngram_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hash buckets of each text's words and signs; endless repeats of a word read as one sign."""
    for at in range(0, len(texts), _TEXTS_AT_ONCE):
        yield from map(_buckets, _WORDS.of_all(pc.ascii_lower(whole_texts(texts.slice(at, _TEXTS_AT_ONCE).to_pylist()))))


@dataclass
class ImportanceModel:
    """Log importance weight per n-gram bucket, and the least weight of documents like the good ones."""

    weights: np.ndarray
    cutoff: float

    def log_weight(self, text: Column) -> Column:
        """Log of target over raw probability of a text; a text without words has 0."""
        weights = self.weights

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            return pa.array([float(weights[buckets].sum(dtype=np.float64)) for buckets in ngram_buckets(texts)], pa.float64())

        # otherwise Spark weighs texts again after filtering by weight
        return weigh.asNondeterministic()(text)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, how many texts of a partition hold it, how many of the good and of the bad ones; bucket -1 counts texts."""
    raw, target, bad = np.zeros((3, (1 << _BITS) + 1), np.int64)
    for batch in batches:
        for buckets, good in zip(ngram_buckets(batch.column("text")), batch.column("good").to_pylist()):
            for counts in [raw] if good is None else [raw, target if good else bad]:
                counts[buckets] += 1
                counts[-1] += 1
    used = np.flatnonzero(raw)
    for at in range(0, len(used), 100_000):
        own = used[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(x[own]) for x in (raw, target, bad))], ["bucket", "raw", "target", "bad"])


def _surprise(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How unlikely counts are that differ so much from the expected ones: minus the log of a bound on the chance."""
    return found * np.log(np.where(found > 0, found, 1) / np.where(found > 0, expected, 1)) + expected - found


def _beyond_chance(surprise: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Which buckets differ more than the luckiest of all would by chance.

    ``highest`` is the most surprise that a bucket's number of texts allows;
    buckets too rare to ever pass don't raise the bar for the others.
    """
    possible = np.sort(highest[highest > 0])[::-1]
    tested = np.count_nonzero(possible >= np.log(np.arange(1, len(possible) + 1)))
    return surprise > np.log(tested + 1)


def _telling(raw: np.ndarray, target: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Buckets that good texts hold less often than all texts do, or than bad ones do."""
    expected = raw * target[-1] / max(raw[-1], 1)
    rare = (target < expected) & _beyond_chance(_surprise(target, expected), expected)
    judged, share = target + bad, bad[-1] / max(target[-1] + bad[-1], 1)
    surprise = _surprise(bad, judged * share) + _surprise(target, judged * (1 - share))
    highest = judged * -np.log(share or 1)
    return rare | (bad > judged * share) & _beyond_chance(surprise, highest)


def fit_importance(
    documents: DataFrame,
    examples: DataFrame,
    max_examples: int = 20_000,
    lost: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ImportanceModel:
    """Model good text and all text by how many documents hold each hashed n-gram.

    ``examples`` has an id and a boolean ``good``; an id with several verdicts is
    good only if all are, and null verdicts don't count. At most ``max_examples``
    of them are used, chosen by hash: half for the model of good text, half to
    set the cutoff, below which a share ``lost`` of good documents falls. The
    model of raw text counts all documents.

    An n-gram weighs in only if good text has it less often than raw text, and
    if chance doesn't explain that it is rarer there than in raw text or than in
    the bad examples: good signs never make up for bad ones. Bad examples show
    with few labels what raw text, most of it good, can't. Without good examples
    nothing weighs in.
    """
    rank = ranked_id(F.col(id_col))
    judged = examples.select(rank.alias("id"), "good").where("good is not null").groupBy("id").agg(F.min("good").alias("good"))
    chosen = judged.orderBy(F.xxhash64("id"), "id").limit(max_examples).withColumn("fits", F.xxhash64("id", F.lit(1)) % 2 == 0).checkpoint()
    texts = documents.select(rank.alias("id"), F.col(text_col).alias("text"))
    fitting = chosen.where("fits").select("id", "good")
    table = (
        texts.join(F.broadcast(fitting), "id", "left")
        .select("text", "good")
        .mapInArrow(_counts, "bucket long, raw long, target long, bad long")
        .groupBy("bucket")
        .agg(*(F.sum(x).alias(x) for x in ("raw", "target", "bad")))
        .toArrow()
    )
    raw, target, bad = counts = np.zeros((3, (1 << _BITS) + 1))
    counts[:, table.column("bucket").to_numpy()] = [table.column(x).to_numpy() for x in ("raw", "target", "bad")]
    ratio = np.log((target + 0.5) / (raw * target[-1] / max(raw[-1], 1) + 0.5))
    model = ImportanceModel(np.where(_telling(raw, target, bad), np.minimum(ratio, 0), 0)[:-1].astype(np.float32), 0.0)
    held_out = texts.join(F.broadcast(chosen.where("good and not fits").select("id")), "id")
    kept = held_out.select(model.log_weight(F.col("text")).alias("weight")).groupBy().agg(F.percentile("weight", F.lit(lost)))
    model.cutoff = float(kept.first()[0] or 0.0)
    return model


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest of a column of finite doubles, found by counting ever finer ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(999)) if step > 0 else F.lit(0)
        slots = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for _, n, low, high in sorted(slots.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        if low == high:
            return low
        if n <= few:
            return sorted((x[0] for x in values.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    temperature: float = 0.05,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw as many documents, without replacement, as reach the model's cutoff.

    The chance of a document follows its importance weight to the power
    ``1 / temperature``: those with the largest sums of log weight and Gumbel
    noise are drawn. The noise comes from id, text and seed, so a repeated run
    draws the same, and repeated rows share their fate. Returns the rows drawn,
    as a struct ``document``, with their ``log_weight``.
    """
    text = F.col(text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, text, F.lit(seed)), 11) + 0.5) / 2.0**53
    weighed = documents.select(F.struct("*").alias("document"), model.log_weight(text).alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise"))
    keyed = weighed.withColumn("key", F.col("log_weight") / temperature + F.col("noise"))
    keys = keyed.select("log_weight", "key").checkpoint()
    k = keys.where(F.col("log_weight") >= model.cutoff).count()
    least = kth_largest(keys, "key", k) if k else float("inf")
    return keyed.where(F.col("key") >= least).select("document", "log_weight")
