"""Joining documents whose word shingles overlap, exactly, by their distances from pivots.

The Jaccard distance of two sets is a metric, so what is known about distances
from a common pivot bounds the distance between two documents. Documents
without a common shingle lie at distance 1 from each other, and so from any
pivot; pivots are therefore chosen among documents that share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from flowcast.llm.documents import even_tasks, original_id, ranked_id
from flowcast.llm.near_duplicates import connected_components, shingles

_PIVOTS = 8
_SMALL_REGION = 24
_BLOCK_SHINGLES = 1_000_000
_TEXTS_AT_ONCE = 200
_SETS_REMEMBERED = 1_000_000


class Region:
    """Documents of a region with their shingle sets and the groups that they are known to belong to."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        self.sizes = np.array([len(x) for x in sets])
        self.ends = np.cumsum(self.sizes)
        _, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.labels, self.percent = labels.copy(), percent
        self.marked = np.zeros(self.codes.max() + 1, np.int64)
        self.links: list[tuple[int, int]] = []

    def distances(self, one: int) -> np.ndarray:
        """The distance of every document from this one; links those that are near enough."""
        own = self.codes[self.ends[one] - self.sizes[one] : self.ends[one]]
        self.marked[own] = 1
        common = np.add.reduceat(self.marked[self.codes], self.ends - self.sizes)
        self.marked[own] = 0
        union = self.sizes + self.sizes[one] - common
        for other in np.flatnonzero(100 * common >= self.percent * union).tolist():
            if self.labels[other] != self.labels[one]:
                self.links.append((one, other))
                self.labels[self.labels == self.labels[other]] = self.labels[one]
        return 1 - common / union

    def join(self) -> list[tuple[int, int]]:
        """Links that join all groups of this region which some pair of similar documents joins.

        Pivots take the members nearest to them. A member also visits each cell
        whose pivot is at most two link distances farther from it than its own,
        since by the triangle inequality no other cell can hold a partner of it.
        Cells are joined the same way. Where pivots don't tell members apart, those are compared.
        """
        reach = 2 * (1 - self.percent / 100) + 1e-9
        waiting = [np.arange(len(self.sizes))]
        while waiting:
            members = waiting.pop()
            pivots = members[np.unique(self.labels[members], return_index=True)[1]][:_PIVOTS]
            if len(pivots) < 2:
                continue
            if len(members) > _SMALL_REGION:
                apart = np.array([self.distances(p) for p in pivots])[:, members]
                cells = apart <= apart.min(axis=0) + reach
                cells[:, np.isin(members, pivots)] = False
                if cells.sum() < 2 * len(members):
                    waiting += [members[cell] for cell in cells]
                    continue
            self._compare(members)
        return self.links

    def _compare(self, members: np.ndarray) -> None:
        """Measure members against all others until they belong to the largest group."""
        names, first, sizes = np.unique(self.labels[members], return_index=True, return_counts=True)
        main = members[first[sizes.argmax()]]
        for one in members[self.labels[members] != names[sizes.argmax()]].tolist():
            if self.labels[one] != self.labels[main]:
                self.distances(one)


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col)
    return documents.select(ranked_id(F.col(id_col)).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _member(own: np.ndarray) -> int:
    """The hash of a shingle set, as a signed number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).view(np.int64))


def _sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row the hash of its shingle set (``node``), the set's size and, once per task, its smallest shingle hashes.

    Similar sets of ``n`` shingles differ in at most ``d``, the part of ``n`` that
    lies beyond ``percent``. So of the ``2 * d + 2`` shingles with the smallest
    hashes they share more than ``d``.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                seen = seen if len(seen) < _SETS_REMEMBERED else set()
                nodes, sizes, samples = [], [], []
                for text in part.column("text"):
                    own = shingles(text.as_py(), size)
                    node = int(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).view(np.int64))
                    nodes.append(node)
                    sizes.append(len(own))
                    samples.append(own[:0] if node in seen else own[: 2 * (len(own) * (100 - percent) // 100) + 2])
                    seen.add(node)
                ends = np.cumsum([0, *map(len, samples)]).astype(np.int32)
                sample = pa.ListArray.from_arrays(ends, np.concatenate(samples).view(np.int64))
                columns = [part.column("id"), part.column("version"), pa.array(nodes), pa.array(sizes), sample]
                yield pa.RecordBatch.from_arrays(columns, ["id", "version", "node", "n", "sample"])

    return texts.mapInArrow(hashed, "id long, version long, node long, n long, sample array<long>")


def _rare_shared(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Some rare shingles of each set, of which any similar set has one; without those that no other has.

    Sets that share more than ``d`` of their smallest hashes still share one after
    each has dropped its ``d`` most frequent. What many documents repeat is dropped
    that way. One shuffle counts the shingles. Each has one row per distinct set
    and task, so that even the most frequent one is a small part of all rows.
    """
    same = Window.partitionBy("shingle")
    counts = {"held": F.count("*"), "low": F.min("node"), "high": F.max("node")}
    held = sets.select("node", F.explode("sample").alias("shingle")).select("*", *(x.over(same).alias(name) for name, x in counts.items()))
    shared = held.where("low < high").groupBy("node").agg(F.array_sort(F.collect_set(F.struct("held", "shingle"))).alias("shared"))
    wanted = F.size("shared") - F.floor(F.col("n") * (100 - percent) / 100)
    rare = shared.join(classes.select("node", "n"), "node").where(wanted > 0)
    return rare.select("node", F.explode(F.slice("shared", F.lit(1), wanted.cast("int"))).alias("x")).select("node", "x.shingle")


def _regions(members: DataFrame) -> DataFrame:
    """Shingles that two or more members share, with those. Of shingles with equal members one stays."""
    sign = [F.bit_xor(F.xxhash64(F.lit(i), F.col("node"))).alias(f"sign{i}") for i in range(2)]
    counted = members.groupBy("shingle").agg(F.count("*").alias("held"), *sign).where("held > 1")
    chosen = counted.groupBy("held", "sign0", "sign1").agg(F.min("shingle").alias("shingle"))
    return members.join(chosen.select("shingle").checkpoint(), "shingle")


def _pivot_distances(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """For each pair of a pivot and a text the numbers of shingles in common and in all."""

    @F.arrow_udf("long")
    def shared(pivots: pa.Array, others: pa.Array) -> pa.Array:
        common, known, own = [], None, np.empty(0, np.uint64)
        for pivot, other in zip(pivots.to_pylist(), others.to_pylist()):
            if pivot != known:
                known, own = pivot, shingles(pivot, size)
            common.append(len(np.intersect1d(own, shingles(other, size), assume_unique=True)))
        return pa.array(common, pa.int64())

    pivot, other = (texts.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("text").alias(f"text_{x}")) for x in ("pivot", "node"))
    measured = pairs.join(other, "node").join(pivot, "pivot").withColumn("common", shared("text_pivot", "text_node"))
    return measured.select("pivot", "node", "common", (F.col("n_pivot") + F.col("n_node") - F.col("common")).alias("union"))


def _region_links(regions: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the groups (``label``) of each region. Large regions are dealt out in pairs of blocks."""

    def joined(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        sets = [shingles(x.as_py(), size) for x in rows["text"]]
        links = np.array(Region(sets, rows["label"].to_numpy(), percent).join(), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    rows = regions.join(texts.select("node", "n"), "node")
    blocks = rows.groupBy("region").agg(F.ceil(F.sum("n") / _BLOCK_SHINGLES).alias("blocks")).checkpoint()
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = rows.join(blocks, "region").select("region", "label", "node", own.alias("own"), other.alias("other"))
    tiles = tiles.select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "label", "node")
    keys = ["region", "i", "j"]
    met = even_tasks(tiles.join(texts.select("node", "text"), "node"), *keys)
    return met.groupBy(*keys).applyInArrow(joined, "a long, b long").distinct()


def jaccard_groups(
    documents: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by similar texts; no link is missed.

    A text's set holds its distinct shingles of ``shingle`` words (split at ASCII
    white space, A-Z in lower case). Two documents are linked if their sets'
    intersection is at least ``percent`` hundredths of their union. A text with
    fewer words is one shingle; one without words (null, empty) is linked with nothing.

    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to. Repeated rows are each returned. Rows without an id rank
    last and have a null component only among themselves. An empty table gives no rows.

    1. Equal sets are one member from here on, so copies cost nothing.
    2. Similar sets share one of their rarest shingles. Members that share one form a region.
    3. Each region has a pivot. Members near it are linked; members of different
       groups can only be linked if their distances from the pivot are alike, so
       the region is cut into rings, and members also visit the next ring.
    4. Rings that still hold several groups are put together by their largest group,
       and joined by more pivots (:class:`Region`).
    """
    if percent <= 50:
        raise ValueError("percent must be above 50")
    documents = _texts(documents, id_col, text_col)
    hashed = _sets(documents, shingle, percent)  # twice: to store all samples would take more disk than the texts
    sets = hashed.drop("sample").checkpoint()
    one = F.min(F.struct("id", "version")).alias("one")
    classes = sets.where("n > 0").groupBy("node").agg(one, F.first("n").alias("n")).select("node", "one.*", "n").checkpoint()
    regions = _regions(_rare_shared(hashed, classes, percent).checkpoint()).checkpoint()
    meeting = classes.join(regions.select("node").distinct(), "node")
    texts = documents.join(meeting, ["id", "version"]).dropDuplicates(["node"]).select("node", "n", "text").checkpoint()

    pivots = regions.groupBy("shingle").agg(F.min("node").alias("pivot")).checkpoint()
    members = regions.join(pivots, "shingle").where("node != pivot").checkpoint()
    apart = _pivot_distances(members.select("pivot", "node").distinct(), texts, shingle).checkpoint()
    links = apart.where(F.col("common") * 100 >= F.col("union") * percent).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    labels = connected_components(links)

    ring = F.floor((F.col("union") - F.col("common")) / F.col("union") / (1 - percent / 100 + 1e-9))
    ringed = members.join(apart.select("pivot", "node", ring.alias("ring")), ["pivot", "node"]).join(labels, "node", "left")
    ringed = ringed.select("shingle", F.explode(F.array("ring", F.col("ring") + 1)).alias("ring"), "node", F.coalesce("label", "node").alias("label"))
    held = ringed.groupBy("shingle", "ring", "label").agg(F.count("*").alias("held"))
    mixed = held.groupBy("shingle", "ring").agg(F.max_by("label", F.struct("held", "label")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    unsettled = ringed.join(mixed.checkpoint(), ["shingle", "ring"]).select(F.col("main").alias("region"), "node", "label").distinct().checkpoint()
    if not unsettled.isEmpty():
        labels = connected_components(links.union(_region_links(unsettled, texts, shingle, percent)).checkpoint())

    grouped = classes.select("node", "id").join(labels, "node", "left").select("node", "id", F.coalesce("label", "node").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("id").alias("component")).checkpoint()
    components = grouped.join(smallest, "label").select("node", "component").checkpoint()
    return sets.join(components, "node", "left").select(
        original_id(F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"), original_id(F.coalesce("component", "id")).alias("component_id")
    )
