"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from flowcast.llm.documents import text_encoder

Patterns = list[tuple[tuple[int, ...], int]]
"""Lengths that share a sequence, and how many sequences are filled this way."""

_TEXTS_AT_ONCE = 500


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token counts of all documents, each followed by ``end_id``, cut only where longer than ``capacity``.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers). A null text is an empty one: just the end id.
    Every input row is a document of its own, with or without an id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode_all(part.column("text").to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own)))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _knapsack(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each room, the most weight that fits, the last length in such a choice and the room left for the others."""
    capacity = len(weights) - 1
    best = np.zeros(capacity + 1)
    last, rest = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    lengths = np.flatnonzero(weights)
    for room in range(1, capacity + 1):
        fitting = lengths[: np.searchsorted(lengths, room, "right")]
        best[room], last[room], rest[room] = best[room - 1], last[room - 1], rest[room - 1]
        if len(fitting):
            worth = weights[fitting] + best[room - fitting]
            at = int(worth.argmax())
            if worth[at] > best[room]:
                best[room], last[room], rest[room] = worth[at], fitting[at], room - fitting[at]
    return best, last, rest


def _configurations(counts: np.ndarray, rounds: int, rate: float) -> dict[tuple[int, ...], float]:
    """A fractional solution of the configuration program: how often to use each pattern.

    Each round prices the lengths and finds, with one knapsack table, the most
    valuable pattern around every length. Lengths that these patterns cover more
    than others become cheaper, those left behind dearer.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    weights = np.zeros(capacity + 1)
    weights[lengths] = lengths / capacity
    used: dict[tuple[int, ...], float] = defaultdict(float)
    covered = np.zeros(capacity + 1)
    for _ in range(rounds):
        best, last, rest = _knapsack(weights)
        valuable = weights[lengths] + best[capacity - lengths] >= (1 - rate) * best[capacity]
        for length in lengths[valuable].tolist():
            pattern, room = [length], capacity - length
            while last[room]:
                pattern.append(int(last[room]))
                room = int(rest[room])
            share = counts[length] / (rounds * pattern.count(length))
            used[tuple(sorted(pattern, reverse=True))] += share
            for x in pattern:
                covered[x] += share
        cover = covered[lengths] / counts[lengths]
        weights[lengths] *= np.exp(-rate * (cover / cover.mean() - 1))
    return used


def _best_fit(counts: np.ndarray, started: Patterns = ()) -> Patterns:
    """Best-fit decreasing, for all items of a length at once, into started sequences and new ones."""
    capacity = len(counts) - 1
    filled: Patterns = []
    groups: dict[int, Patterns] = defaultdict(list)
    is_open = np.zeros(capacity + 1, bool)

    def put(pattern: tuple[int, ...], room: int, copies: int) -> None:
        if room:
            groups[room].append((pattern, copies))
            is_open[room] = True
        else:
            filled.append((pattern, copies))

    for pattern, copies in started:
        put(pattern, capacity - sum(pattern), copies)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(is_open[length:].argmax())
            if not is_open[room]:
                each = min(capacity // length, left)
                put((length,) * each, capacity - length * each, left // each)
                left %= each
                continue
            pattern, copies = groups[room].pop()
            fits = min(copies, left)
            if copies > fits:
                groups[room].append((pattern, copies - fits))
            is_open[room] = bool(groups[room])
            put((*pattern, length), room - length, fits)
            left -= fits
    return filled + [x for group in groups.values() for x in group]


def plan_sequences(counts: np.ndarray, rounds: int = 24, rate: float = 0.1, small: float = 1 / 64) -> Patterns:
    """Patterns that hold ``counts[n]`` items of each length n in few sequences of ``len(counts) - 1``.

    The program covers lengths over a share ``small`` of a sequence. Its fractional
    solution is rounded from the fullest patterns on: each is used as often as the
    solution says, rounded up, while its lengths last. Best fit packs what remains
    and fills gaps with the small lengths. Where that ends up worse than best fit alone, as it can
    with few items, the latter is returned. The work depends on the capacity
    only, not on the number of items.
    """
    left = counts.astype(np.int64).copy()
    patterns: Patterns = []
    large = np.where(np.arange(len(left)) > small * (len(left) - 1), left, 0)
    used = _configurations(large, rounds, rate) if large.any() else {}
    for pattern, times in sorted(used.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
        own = {length: pattern.count(length) for length in pattern}
        copies = min(int(np.ceil(times)), *(int(left[x]) // n for x, n in own.items()))
        if copies > 0:
            patterns.append((pattern, copies))
            for x, n in own.items():
                left[x] -= n * copies
    patterns = _best_fit(left, patterns)
    plain = _best_fit(counts)
    return min(patterns, plain, key=lambda found: sum(copies for _, copies in found))


def pack_sequences(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes, with few sequences and no gaps.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver.
    The pieces of one length are interchangeable; they are numbered in salted
    groups, so that a length many pieces share is spread over tasks, and take the
    places planned for that length in turn. The input is checkpointed, so that it
    isn't computed twice. Lengths must lie between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    row = F.struct(*(F.col(f"`{c}`") for c in pieces.columns))
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.select(
        row.alias("row"), F.col(length_col).cast("int").alias("length"), F.pmod(F.xxhash64(row), F.lit(salts)).alias("salt")
    ).checkpoint()
    groups = rows.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    before = np.cumsum(counts) - counts

    places = []
    sequence, taken = 0, before.copy()
    for pattern, copies in plan_sequences(counts):
        offset = 0
        for length in pattern:
            places.append((taken[length], sequence, offset))
            taken[length] += copies
            offset += length
        sequence += copies
    first, sequences, offsets = (np.array(x, np.int64) for x in zip(*sorted(places))) if places else [np.empty(0, np.int64)] * 3

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        number = before[lengths.to_numpy()] + numbers.to_numpy()
        at = np.searchsorted(first, number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - first[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    salted = Window.partitionBy("length", "salt")
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        rows.withColumn("number", F.row_number().over(salted.orderBy("row")) - 1)
        .join(starts, ["length", "salt"])
        .select("row", place("length", F.col("number") + F.col("before")).alias("place"))
        .select("row.*", "place.*")
    )
