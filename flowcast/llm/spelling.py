"""Grouping spelling variants: words one edit apart, found through products of letter counts."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from flowcast.llm.documents import even_tasks

_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_CLASSES = 3
_TILE_WORDS = 4096
_STRIPE = 512
_COUNTED_WORDS = 150_000


def count_words(documents: DataFrame, text_col: str = "text", min_letters: int = 6) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs: ``word`` and ``n``.

    Words are the longest runs of a-z and the letters U+00C0 to U+00FF, with A-Z in
    lower case. Tasks count on their own first, so a frequent word is a few rows.
    """
    run = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % min_letters)

    def total(counts: Counter) -> pa.RecordBatch:
        words = [w.lower() if w.isascii() else w.translate(_LOWER) for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > _COUNTED_WORDS:
                    yield total(counts)
                    counts.clear()
        yield total(counts)

    found = documents.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of letters, whether one replaced letter turns ``a`` into ``b``, or one inserted where ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of both lists that are one edit apart. The words of a list are equally long.

    One edit changes letter counts by a squared distance of at most two, which
    the Gram matrix of both lists gives for all pairs at once. Few others come
    that near; they are told apart by comparing letters.
    """
    if left and right and len(left[0]) > len(right[0]):
        return near_pairs(right, left)[::-1]
    found = [(np.empty(0, int), np.empty(0, int))]
    if left and right and len(right[0]) - len(left[0]) < 2:
        letters = [np.frombuffer("".join(x).encode("latin-1"), np.uint8).reshape(len(x), -1) for x in (left, right)]
        exact = np.float32 if letters[1].shape[1] < 2000 else np.float64
        used = np.unique(np.concatenate([np.unique(x) for x in letters]))
        a, b = (_letter_counts(np.searchsorted(used, x), len(used)).astype(exact) for x in letters)
        squares = (b * b).sum(axis=1)
        for start in range(0, len(a), _STRIPE):
            stripe = a[start : start + _STRIPE]
            distances = (stripe * stripe).sum(axis=1)[:, None] + squares - 2 * (stripe @ b.T)
            i, j = np.nonzero(distances <= 2)
            near = one_edit_apart(letters[0][start + i], letters[1][j])
            found.append((start + i[near], j[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _letter_counts(letters: np.ndarray, size: int) -> np.ndarray:
    """One row per word with the number of times it holds each letter."""
    places = letters + size * np.arange(len(letters))[:, None]
    return np.bincount(places.ravel(), minlength=size * len(letters)).reshape(-1, size)


def _class_counts(word: Column) -> list[Column]:
    """How many letters of each class a word has; the classes divide the alphabet evenly."""
    return [F.length(word) - F.length(F.translate(word, _LETTERS[i::_CLASSES], "")) for i in range(_CLASSES)]


def _tiles(words: DataFrame) -> DataFrame:
    """Give each word to the tiles in which it meets all words that may be near it.

    A block holds the words with equal numbers of letters of each class. One edit
    takes away a letter, adds one, or both, so it leads to the same block or to
    one of twelve others, whose words are as long or one letter longer or shorter.
    Blocks are cut into parts of about 4096 words; a tile is a pair of parts.
    """
    units = [tuple(int(i == j) for j in range(_CLASSES)) for i in range(_CLASSES)]
    ups = units + [tuple(x - y for x, y in zip(a, b)) for a, b in itertools.combinations(units, 2)]
    placed = words.select("word", "n", F.array(*_class_counts(F.col("word"))).alias("block"))
    blocks = placed.groupBy("block").agg(F.ceil(F.count("*") / _TILE_WORDS).alias("parts"))
    own = placed.join(blocks, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts")).drop("parts")

    def moved(step: tuple[int, ...], sign: int) -> Column:
        return F.array(*(F.col("block")[i] + F.lit(sign * x) for i, x in enumerate(step)))

    moves = [F.struct(moved(step, sign).alias("other"), F.lit(sign > 0).alias("low")) for step in ups for sign in (1, -1)]
    other = blocks.select(F.col("block").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("there"))
    across = own.select("*", F.inline(F.array(*moves))).join(other, "other")
    here, there = F.struct("block", "part"), F.struct(F.col("other").alias("block"), F.col("there").alias("part"))
    across = across.select("word", "n", "low", F.when(F.col("low"), _tile(here, there)).otherwise(_tile(there, here)).alias("tile"))
    inside = own.join(other, own["block"] == other["other"])
    first, last = (F.struct("block", f("part", "there").alias("part")) for f in (F.least, F.greatest))
    inside = inside.select("word", "n", (F.col("part") <= F.col("there")).alias("low"), _tile(first, last).alias("tile"))
    return across.union(inside)


def _tile(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _summary(words: list[list[str]], others: pa.Table, own: np.ndarray, near: np.ndarray) -> pa.Table:
    """For each word with near ones, how many it has and the most frequent of them, the first in order of equal ones."""
    ranks = np.argsort(np.argsort(np.array(words[1], object)))
    less = -others["n"].to_numpy()
    order = np.lexsort((ranks[near], less[near], own))
    found, first, count = np.unique(own[order], return_index=True, return_counts=True)
    best = near[order][first]
    names = pa.array([words[0][i] for i in found], pa.string()), pa.array([words[1][i] for i in best], pa.string())
    return pa.table({"word": names[0], "n_near": count.astype(np.int64), "less": less[best], "best": names[1]})


def _near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: how many there are (``n_near``) and the most frequent one (``best``, ``best_n`` times)."""

    def compared(tile: pa.Table) -> pa.Table:
        low, high = tile.filter(tile["low"]), tile.filter(pc.invert(tile["low"]))
        alone = tile["alone"][0].as_py()
        sides = low, low if alone else high
        words = [x["word"].to_pylist() for x in sides]
        pairs = near_pairs(*words)
        results = [_summary(words, sides[1], *pairs)]
        if not alone:
            results.append(_summary(words[::-1], low, *pairs[::-1]))
        return pa.concat_tables(results)

    tiles = _tiles(words).withColumn("alone", F.col("tile.low") == F.col("tile.high"))
    met = even_tasks(tiles, "tile").groupBy("tile").applyInArrow(compared, "word string, n_near long, less long, best string")
    best = F.min(F.struct("less", "best"))
    found = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", (-F.col("best.less")).alias("best_n"), F.col("best.best").alias("best"))


def spelling_variants(
    documents: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Words that occur ``min_count`` times or more, each with the more usual word that it is a variant of.

    Words are near if one letter inserted, deleted or replaced turns one into the
    other. A word's ``form`` is the most frequent word near it (of equal ones the
    first in code-point order) if that occurs at least ``ratio`` times as often,
    else null. Following forms to the last gives its ``root``: itself if it has no form.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (the number of near
    words) and ``form_n`` (how often the form occurs). Null and empty texts have
    no words, repeated rows count as often as they stand there, and an empty table
    gives no rows. The words of all documents are counted; only the vocabulary is
    compared, in blocks of bounded size.
    """
    words = count_words(documents, text_col, min_letters).where(F.col("n") >= min_count).checkpoint()
    usual = F.col("best_n") >= ratio * F.col("n")
    variants = words.join(_near_words(words), "word", "left").select(
        "word",
        F.when(usual, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n"),
    ).checkpoint()
    return variants.join(_roots(variants), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(variants: DataFrame) -> DataFrame:
    """The last form of each word that has one. Every step doubles how far words have followed their forms."""
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            return roots
