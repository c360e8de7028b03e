"""Nearest neighbours of vectors, by beam search in robust-pruned directed graphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from flowcast.llm.documents import original_id, ranked_id

_BATCH = 512
# Queries that search a shard together; more are dealt into parts, each with a copy of the shard.
_QUERIES = 20_000


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _distances(vectors: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances between each query and its own row of vectors."""
    found = vectors[at] - queries[:, None]
    return np.einsum("ijk,ijk->ij", found, found)


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a greedy walk finds for each query, nearest first, with squared distances.

    All walks start at node 0 and always go on from the nearest node they
    haven't left yet. ``graph`` lists each node's targets, -1 for none. Places
    that stay empty hold node -1 at an infinite distance.
    """
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf)
    nodes[:, 0], far[:, 0] = 0, _distances(vectors, np.zeros((len(queries), 1), int), queries)[:, 0]
    left = np.zeros((len(queries), beam), bool)
    while True:
        waiting = np.where(left, np.inf, far)
        at = waiting.argmin(axis=1)
        going = np.isfinite(waiting[rows, at])
        if not going.any():
            return nodes, far
        active = np.flatnonzero(going)
        at = at[active]
        left[active, at] = True
        targets = graph[nodes[active, at]]
        new = (targets >= 0) & ~(targets[:, :, None] == nodes[active][:, None]).any(axis=2)
        reached = np.where(new, _distances(vectors, targets, queries[active]), np.inf)
        all_far = np.hstack([far[active], reached])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, best, 1)
        nodes[active] = np.take_along_axis(np.hstack([nodes[active], np.where(new, targets, -1)]), best, 1)
        left[active] = np.take_along_axis(np.hstack([left[active], np.zeros_like(new)]), best, 1)


def robust_prune(vectors: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Diverse near targets for each owner: take the nearest, then skip what lies much nearer to it than to the owner.

    "Much" is the factor ``slack`` on distances. -1 stands for no candidate.
    """
    ordered = np.sort(candidates, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    ordered[ordered == owners[:, None]] = -1
    far = np.where(ordered >= 0, _distances(vectors, ordered, vectors[owners]), np.inf)
    rows = np.arange(len(owners))
    kept = np.full((len(owners), degree), -1)
    for place in range(degree):
        at = far.argmin(axis=1)
        some = np.isfinite(far[rows, at])
        if not some.any():
            break
        chosen = np.where(some, ordered[rows, at], -1)
        kept[:, place] = chosen
        between = _distances(vectors, ordered, vectors[chosen])
        far[(slack**2 * between <= far) & some[:, None]] = np.inf
        far[rows, at] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, seed: int = 1) -> np.ndarray:
    """A directed graph for greedy search: at most ``degree`` targets per node, all reachable ones near or diverse.

    Starts from random targets. Each node's neighbours are proposed by a search
    for it, pruned, and linked back; nodes with too many targets are pruned again.
    """
    size = len(vectors)
    random = np.random.default_rng(seed)
    graph = random.integers(0, size, (size, degree))
    graph[graph == np.arange(size)[:, None]] = -1
    order = random.permutation(size)
    for own in np.array_split(order, -(-size // _BATCH)):
        found, _ = beam_search(vectors, graph, vectors[own], beam)
        graph[own] = robust_prune(vectors, own, np.hstack([found, graph[own]]), degree, slack)
        sources, places = np.nonzero(graph[own] >= 0)
        targets = graph[own][sources, places]
        by_target = np.argsort(targets, kind="stable")
        sources, targets = own[sources[by_target]], targets[by_target]
        linked, starts, counts = np.unique(targets, return_index=True, return_counts=True)
        back = np.full((len(linked), counts.max(initial=0)), -1)
        back[np.repeat(np.arange(len(linked)), counts), np.arange(len(targets)) - np.repeat(starts, counts)] = sources
        for part in np.array_split(np.arange(len(linked)), -(-len(linked) // _BATCH) or 1):
            graph[linked[part]] = robust_prune(vectors, linked[part], np.hstack([graph[linked[part]], back[part]]), degree, slack)
    return graph


def _usable(vector: str) -> str:
    return f"{vector} is not null and forall({vector}, x -> x is not null and abs(x) < double('infinity')) and exists({vector}, x -> x != 0)"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 4000,
    degree: int = 32,
    beam: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query, the ``k`` nearest other rows that graph search finds, by Euclidean distance.

    Both tables have an id and a vector; a row with the query's own id is no
    candidate. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the distance in double precision; ties go to the smaller id. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do those
    of another length than most.

    Repeated rows count once. Equal vectors are one node with its ``k + 1``
    smallest ids, which is all a result can need; so copies neither fill a shard
    nor the graph. Nodes are dealt
    by hash into shards of about ``shard_size``, each with a graph of its own.
    Every query searches every shard, and the best are merged. A task holds one
    shard and at most about ``_QUERIES`` queries at a time, however many there are.
    """
    def usable(rows: DataFrame) -> DataFrame:
        picked = rows.select(ranked_id(F.col(id_col)).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return picked.where(_usable("vector"))

    lengths = usable(vectors).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths[0] if lengths else 0
    copies = Window.partitionBy("hash").orderBy("id")
    nodes = (
        usable(vectors)
        .where(F.size("vector") == length)
        .distinct()
        .withColumn("hash", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("hash")
        .agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
        .checkpoint()
    )
    shards = -(-nodes.count() // shard_size) or 1

    def index(table: pa.Table) -> pa.Table:
        graph = build_graph(_matrix(table.column("vector"), length).astype(np.float32), degree, beam // 2)
        targets = pa.FixedSizeListArray.from_arrays(pa.array(graph.ravel(), pa.int32()), degree).cast(pa.list_(pa.int32()))
        columns = {
            "shard": table.column("shard"),
            "node": pa.array(range(len(table)), pa.int32()),
            "vector": table.column("vector").cast(pa.list_(pa.float64())),
            "ids": table.column("ids").cast(pa.list_(pa.int64())),
            "targets": targets,
        }
        return pa.table(columns)

    indexed = (
        nodes.select(F.pmod(F.xxhash64("hash"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")
        .groupBy("shard")
        .applyInArrow(index, "shard int, node int, vector array<double>, ids array<bigint>, targets array<int>")
        .checkpoint()
    )
    asked = usable(queries).where(F.size("vector") == length).distinct()
    parts = -(-asked.count() // _QUERIES) or 1
    dealt = asked.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int"))

    def search(shard: pa.Table, part: pa.Table) -> pa.Table:
        results = []
        if len(shard):
            shard = shard.sort_by("node")
            points, graph = _matrix(shard.column("vector"), length), _matrix(shard.column("targets"), degree)
            near_points, ids = points.astype(np.float32), shard.column("ids").to_pylist()
            for start in range(0, len(part), _BATCH):
                block = part.slice(start, _BATCH)
                wanted = _matrix(block.column("vector"), length)
                found, _ = beam_search(near_points, graph, wanted.astype(np.float32), beam)
                for query, vector, near in zip(block.column("id").to_pylist(), wanted, found):
                    near = near[near >= 0]
                    exact = np.sqrt(((points[near] - vector) ** 2).sum(axis=1)).tolist()
                    results += sorted((d, i, query) for d, x in zip(exact, near) for i in ids[x] if i != query)[:k]
        scores, others, own = list(zip(*results)) or [[], [], []]
        return pa.table({"query": pa.array(own, pa.int64()), "id": pa.array(others, pa.int64()), "score": pa.array(scores, pa.float64())})

    nearest = Window.partitionBy("query").orderBy("score", "id")
    return (
        indexed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .groupBy("shard", "part")
        .cogroup(dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("shard", "part"))
        .applyInArrow(search, "query long, id long, score double")
        .distinct()
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select(original_id(F.col("query")).alias("query_id"), "rank", original_id(F.col("id")).alias("vec_id"), "score")
    )
