"""Mining hard negatives: vectors of another label that come close to an anchor, by exact integer products.

Scores of many candidates come from few multiplications. The components of a
block's candidates lie side by side in the fields of one wide integer, made
positive by a bias so that fields don't borrow from each other. Multiplying
that integer by an anchor's component multiplies all fields at once; the sum
over all components holds every candidate's score, plus a known bias.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from flowcast.llm.documents import even_tasks

_CANDIDATES = 8192
_ANCHORS = 4096
_LIMIT = 2**63 - 1


class PackedVectors:
    """Rows of integers whose products with another row are all computed at once.

    ``bound`` is the largest distance from zero of any component of either side.
    """

    def __init__(self, rows: np.ndarray, bound: int):
        self.bound = bound
        self.count, self.size = rows.shape
        bits = (self.size * (2 * bound) ** 2).bit_length()
        self.width = next((width for width in (4, 8) if bits < 7 * width), bits // 8 + 1)
        biased = integers(rows, self.width > 8) + bound
        self.sums = biased.sum(axis=1)
        self.packed = [int.from_bytes(self._fields(column), "little") for column in biased.T]

    def _fields(self, column: np.ndarray) -> bytes:
        if self.width <= 8:
            return column.astype(f"<u{self.width}").tobytes()
        return b"".join(x.to_bytes(self.width, "little") for x in column)

    def products(self, row: np.ndarray) -> np.ndarray:
        """The inner product of each packed row with this one, exact within 64 bits and cut off at their limits."""
        own = [int(x) for x in row]
        total = sum((x + self.bound) * fields for x, fields in zip(own, self.packed)).to_bytes(self.count * self.width, "little")
        if self.width <= 8:
            return np.frombuffer(total, f"<u{self.width}").astype(np.int64) - self.bound * (self.sums + sum(own))
        sums = [int.from_bytes(total[i : i + self.width], "little") for i in range(0, len(total), self.width)]
        exact = np.array(sums, object) - self.bound * (self.sums + sum(own))
        return np.clip(exact, -_LIMIT, _LIMIT).astype(np.int64)


def integers(rows: np.ndarray, wide: bool) -> np.ndarray:
    """Whole doubles as integers: of 64 bits, or of any size if ``wide``."""
    return np.vectorize(int, otypes=[object])(rows) if wide else rows.astype(np.int64)


def highest(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Of the positions ``among``, those of the ``k`` highest scores, ties in order."""
    if len(among) > 4 * k:
        least = np.partition(scores[among], len(among) - k)[len(among) - k]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:k]]


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of equal length; missing components are 0."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector.values.to_numpy()
    return rows


def _usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows with an id, a label and a finite vector, once per id, with scaled and rounded components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform(vector, lambda x: x * scale - F.pmod(x * scale, F.lit(1.0)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    first = F.min(F.struct(F.col(label_col).cast("long").alias("label"), rounded.alias("vector")))
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(first.alias("row")).select("id", "row.*")


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, dict], Iterator[tuple[int, ...]]]


def _search(anchors: DataFrame, candidates: DataFrame, by_label: bool, search: Search, columns: list[str], bound: int, size: int) -> DataFrame:
    """Let every anchor meet all candidates, or those of its label, and return what ``search`` finds in each block.

    ``search`` gets scores, ids and labels of a block's candidates, by ascending id, and an anchor.
    Both sides are cut into blocks, those of a frequent label too, and a task holds one
    block of each. Anchors are few: candidates are copied once for some thousand of them.
    """
    group = F.col("label") if by_label else F.lit(0).cast("long")
    here = anchors.groupBy(group.alias("group")).agg(F.ceil(F.count("*") / _ANCHORS).alias("here"))
    there = candidates.groupBy(group.alias("group")).agg(F.ceil(F.count("*") / _CANDIDATES).alias("there"))
    parts = here.join(there, "group").checkpoint()
    parts = parts if by_label else F.broadcast(parts)  # a single row

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        placed = rows.withColumn("group", group).join(parts, "group")
        return placed.select("group", F.pmod(F.xxhash64("id"), own).alias(own), met.alias(other), *rows.columns)

    def found(tile: pa.Table) -> pa.Table:
        left, right = tile.filter(tile["anchor"]), tile.filter(pc.invert(tile["anchor"])).sort_by("id")
        results: list[tuple[int, ...]] = []
        if left.num_rows and right.num_rows:
            packed = PackedVectors(_matrix(right["vector"], size), bound)
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            for row, anchor in zip(_matrix(left["vector"], size), left.drop_columns(["vector"]).to_pylist()):
                results += search(packed.products(row), ids, labels, anchor)
        values = zip(*results) if results else [[]] * len(columns)
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in values], columns)

    tiles = dealt(anchors.withColumn("anchor", F.lit(True)), "here", "there").unionByName(
        dealt(candidates.withColumn("anchor", F.lit(False)), "there", "here"), allowMissingColumns=True
    )
    keys = ["group", "here", "there"]
    return even_tasks(tiles, *keys).groupBy(*keys).applyInArrow(found, ", ".join(f"{c} long" for c in columns))


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor, the vectors of its label that are closest to it, each with close ones of other labels.

    A score is the inner product of two vectors, after their components are
    multiplied by ``scale`` and rounded down. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Each is
    returned with the ``negatives`` highest scores of other labels that lie
    between ``low`` and ``high`` hundredths of its own; closer ones may well be
    positives that are labelled wrongly. Ties go to the smaller id.

    ``anchors`` are rows of ``vectors``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with null or
    non-finite components. Of rows that share an id, the first by label and
    vector counts. A shorter vector ends in zeros. Scores beyond 64 bits count as the
    nearest number of 64 bits. Empty tables give no rows.
    """
    names = id_col, label_col, vector_col, scale
    rows = _usable(vectors, *names).checkpoint()
    chosen = anchors.select(F.col(id_col).cast("long").alias("id")).distinct()
    chosen = rows.join(chosen, "id", "left_semi").checkpoint()
    farthest = F.array_max(F.transform("vector", F.abs))
    bound, size = rows.agg(F.max(farthest), F.max(F.size("vector"))).first()
    bound, size = max(int(bound or 0), 1), max(size or 0, 1)

    def same_label(scores, ids, labels, anchor):
        for i in highest(scores, np.flatnonzero(ids != anchor["id"]), positives):
            yield anchor["id"], ids[i], scores[i]

    def other_label(scores, ids, labels, anchor):
        others = labels != anchor["label"]
        for positive in anchor["positives"]:
            least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
            within = others & (scores >= least) & (scores <= most)
            for i in highest(scores, np.flatnonzero(within), negatives):
                yield anchor["id"], positive["id"], positive["score"], ids[i], scores[i]

    close = _search(chosen, rows, True, same_label, ["anchor_id", "id", "score"], bound, size)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    kept = close.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    kept = kept.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    far = _search(chosen.join(kept, "id").checkpoint(), rows, False, other_label, columns, bound, size)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
