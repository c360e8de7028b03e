"""Finding near-duplicate documents with HyperMinHash sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from flowcast.llm.documents import original_id, ranked_id, window_hashes, word_hashes

_BUCKETS = 128
_VALUE_BITS = 57
_MANTISSA_BITS = 10
_BLOCK = 2048


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = (text or "").encode().lower().split()
    return np.unique(window_hashes(word_hashes(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash of sorted hashes: per bucket, the smallest hash's leading zeros and first bits after them.

    The top bits of a hash are its bucket. Empty buckets are 0.
    """
    buckets = (hashes >> np.uint64(_VALUE_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    mantissas, exponents = np.frexp((hashes[first] & np.uint64(2**_VALUE_BITS - 1)).astype(np.float64) + 0.5)
    zeros = _VALUE_BITS - np.maximum(exponents, 0)
    found = np.zeros(_BUCKETS, np.uint16)
    found[buckets[first]] = 1 + (np.maximum(zeros, 0) << _MANTISSA_BITS) + ((2 * mantissas - 1) * 2**_MANTISSA_BITS).astype(np.int64)
    return found


def band_rows(similarity: float, missed: float = 1e-6) -> int:
    """The most registers a band can have while sets of that similarity share one, but for a chance of ``missed``."""
    fitting = [r for r in range(1, _BUCKETS) if (1 - similarity**r) ** (_BUCKETS // r) <= missed]
    return max(fitting, default=1)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key per sketch and band of registers; empty registers take the value of the next full one."""
    at = np.where(sketches > 0, np.arange(_BUCKETS), 2 * _BUCKETS)
    after = np.minimum.accumulate(np.hstack([at, at + _BUCKETS])[:, ::-1], axis=1)[:, ::-1][:, :_BUCKETS] % _BUCKETS
    full = np.take_along_axis(sketches, after, axis=1).astype(np.uint64)
    keys = np.zeros((len(sketches), _BUCKETS // rows), np.uint64) + np.arange(_BUCKETS // rows, dtype=np.uint64)
    for row in range(rows):
        keys = (keys ^ full[:, row : keys.shape[1] * rows : rows]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def zero_chances(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes, how likely a register has 0, 1, 2... leading zeros."""
    below = 2.0 ** -np.arange(_VALUE_BITS)
    each = sizes[:, None] / _BUCKETS
    return (1 - below / 2) ** each - (1 - below) ** each


def may_reach(a: np.ndarray, b: np.ndarray, chances_a: np.ndarray, chances_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches' estimated similarity comes within five standard errors of the wanted one.

    Equal registers also occur by chance: two smallest hashes may have as many
    leading zeros (see :func:`zero_chances`) and then the same bits. That share
    is taken off first.
    """
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=-1), 1)
    equal = ((a == b) & (a > 0)).sum(axis=-1) / used
    chance = (chances_a * chances_b).sum(axis=-1) / 2**_MANTISSA_BITS
    estimate = (equal - chance) / (1 - chance)
    return estimate >= similarity - 5 * np.sqrt(similarity * (1 - similarity) / used)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), _BUCKETS)


def _sketched(documents: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x.as_py(), size) for x in batch.column("text")]
            nodes = np.array([xxhash.xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)
            columns = [batch.column("id"), batch.column("version"), pa.array(nodes), pa.array([len(x) for x in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([registers(x).tobytes() for x in sets], pa.binary())], ["id", "version", "node", "n", "sketch"]
            )

    text = F.col(text_col)
    rows = documents.select(ranked_id(F.col(id_col)).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    return rows.mapInArrow(sketch, "id long, version long, node long, n long, sketch binary")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph of ``a`` and ``b`` reaches, as ``node`` and ``label``.

    Every step takes the smallest label next to a node and then that label's own
    label, so that long chains shrink fast. Steps are checkpointed.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        closer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("label").alias("onward"))
        stepped = closer.join(onward, "next").select("node", F.least("next", "onward").alias("next"), "label").checkpoint()
        labels = stepped.select("node", F.col("next").alias("label"))
        if stepped.where("next < label").isEmpty():
            return labels


def _overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least that many hundredths of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of classes that are similar enough: first by their sketches, then by their full shingle sets."""

    @F.arrow_udf("boolean")
    def promising(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        return pa.array(may_reach(_matrix(a), _matrix(b), *(zero_chances(n.to_numpy()) for n in (size_a, size_b)), percent / 100))

    @F.arrow_udf("boolean")
    def confirmed(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        known, own = None, np.empty(0, np.uint64)
        for one, other in zip(a.to_pylist(), b.to_pylist()):
            if one != known:
                known, own = one, shingles(one, size)
            found.append(_overlap(own, shingles(other, size), percent))
        return pa.array(found, pa.bool_())

    a, b = (texts.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("size", "sketch", "text"))) for x in "ab")
    near = pairs.join(a, "a").join(b, "b").where(promising("sketch_a", "sketch_b", "size_a", "size_b"))
    return near.where(confirmed("text_a", "text_b")).select("a", "b").checkpoint()


def _mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of bands that still hold several components, with their component as ``label``."""
    labelled = members.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    parts = labelled.groupBy("band", "label").agg(F.count("*").alias("n"))
    bands = parts.groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    return labelled.join(bands.where("labels > 1").select("band", "n", "main"), "band")


def _last_links(mixed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the components that still share a band, from comparing all their members.

    Members outside a band's main component visit all its members, block by
    block. A task returns a link only if it joins what was apart there, so the
    result is no longer than the input, however many pairs are similar.
    """
    here, guests = F.ceil(F.col("n") / _BLOCK), F.ceil((F.col("n") - F.col("main.n")) / _BLOCK)
    member = F.struct("node", "label", "size", "sketch", "text").alias("member")
    rows = mixed.join(texts, "node")

    def block(count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), count)

    stay = rows.select("band", block(here).alias("here"), F.explode(F.sequence(F.lit(0).cast("long"), guests - 1)).alias("guest"), F.lit(False).alias("visits"), member)
    visit = rows.where("label != main.label").select(
        "band", F.explode(F.sequence(F.lit(0).cast("long"), here - 1)).alias("here"), block(guests).alias("guest"), F.lit(True).alias("visits"), member
    )
    met = stay.union(visit).groupBy("band", "here", "guest").agg(F.collect_list(F.struct("visits", "member")).alias("members"))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compared(bands: pa.Array, groups: pa.Array) -> pa.Array:
        links = [_joining_links(band, group.values, size, percent) for band, group in zip(bands.to_pylist(), groups)]
        return pa.array(links, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return met.select(F.explode(compared("band", "members")).alias("link")).select("link.*").distinct().checkpoint()


def _joining_links(band: int, rows: pa.StructArray, size: int, percent: int) -> list[dict]:
    """Links between visitors and others of a band that join two components. Pairs are left to the first band they share."""
    visits = np.array(rows.field("visits").to_pylist(), bool)
    node, label, sizes = (rows.field("member").field(c).to_numpy().copy() for c in ("node", "label", "size"))
    sketch, text = _matrix(rows.field("member").field("sketch")), rows.field("member").field("text")
    chances, bands = zero_chances(sizes), band_keys(sketch, band_rows(percent / 100))
    sets: dict[int, np.ndarray] = {}

    def own(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingles(text[i].as_py(), size)
        return sets[i]

    links = []
    for i in np.flatnonzero(visits).tolist():
        others = np.flatnonzero(~visits & (label != label[i]))
        shared = bands[others] == bands[i]
        others = others[bands[i][shared.argmax(axis=1)] == band]
        others = others[may_reach(sketch[i], sketch[others], chances[i], chances[others], percent / 100)]
        for j in others.tolist():
            if label[i] != label[j] and _overlap(own(i), own(j), percent):
                links.append({"a": int(node[i]), "b": int(node[j])})
                label[label == label[j]] = label[i]
    return links


def near_duplicates(
    documents: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by similar texts.

    A text's set holds its distinct shingles of ``shingle`` words (split at ASCII
    white space, A-Z in lower case). Two documents are linked if their sets'
    intersection is at least ``percent`` hundredths of their union. A text with
    fewer words is one shingle; one without words is linked with nothing.

    Returns per row ``doc_id``, ``version`` (``xxhash64`` of the text),
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (true for one text of each group: that id's, or its smallest
    version if rows share the id). Rows without an id rank last.

    Texts with equal sets form one class, so copies cost nothing further on.
    Classes meet in bands of sketch registers; a pair at the threshold misses all
    bands with a chance under one in a million. In each band all classes are
    compared with one of them, which links large groups without comparing all
    their pairs. Only where a band still holds several components are their members
    compared with each other.
    """
    sketched = _sketched(documents, id_col, text_col, shingle).checkpoint()
    text = F.col(text_col)
    classes = (
        sketched.where("n > 0")
        .groupBy("node")
        .agg(F.min(F.struct("id", "version")).alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
        .select("node", "first.*", "n", "sketch")
        .checkpoint()
    )
    rows = band_rows(percent / 100)

    @F.arrow_udf("array<long>")
    def bands(sketches: pa.Array) -> pa.Array:
        keys = band_keys(_matrix(sketches), rows)
        return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())

    banded = classes.select("node", F.explode(bands("sketch")).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "band").checkpoint()
    meeting = members.select("node").distinct().join(classes.withColumnRenamed("n", "size"), "node")
    texts = documents.select(ranked_id(F.col(id_col)).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    texts = texts.join(meeting, ["id", "version"]).dropDuplicates(["node"]).select("node", "size", "sketch", "text").checkpoint()

    pairs = members.where("a != node").select("a", F.col("node").alias("b")).distinct()
    links = _similar(pairs, texts, shingle, percent)
    labels = connected_components(links)
    members = members.where("n > 2").select("band", "node")
    mixed = _mixed(members, labels).checkpoint()
    if not mixed.isEmpty():
        labels = connected_components(links.union(_last_links(mixed, texts, shingle, percent)))

    # a text without words is a group of its own
    group = F.when(F.col("n") > 0, F.struct(F.coalesce("label", "node").alias("label"), F.lit(None).cast("long").alias("id")))
    alone = F.struct(F.lit(0).cast("long").alias("label"), F.col("id").alias("id"))
    grouped = sketched.drop("sketch").join(labels, "node", "left").withColumn("group", F.coalesce(group, alone))
    firsts = grouped.groupBy("group").agg(F.min(F.struct("id", "version")).alias("first"))
    return grouped.join(firsts, grouped["group"].eqNullSafe(firsts["group"])).select(
        original_id(F.col("id")).alias("doc_id"),
        "version",
        F.col("n").alias("n_shingles"),
        original_id(F.col("first.id")).alias("component_id"),
        (F.struct("id", "version") == F.col("first")).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The documents without near-duplicates: of each group of :func:`near_duplicates`, one row stays."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    kept = near_duplicates(documents, **options).where("kept").select(ranked_id(F.col("doc_id")).alias("id"), "version").distinct()
    rows = documents.select(F.struct("*").alias("document"), ranked_id(F.col(id_col)).alias("id"), F.xxhash64(F.col(text_col)).alias("version"))
    return rows.join(kept, ["id", "version"]).dropDuplicates(["id", "version"]).select("document.*")
