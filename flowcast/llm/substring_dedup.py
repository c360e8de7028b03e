"""Removing passages that earlier documents already hold, word for word."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowcast.llm.documents import ranked_id, window_hashes, word_hashes

_WINDOWS_PER_BUCKET = 2_000_000
_BYTES_PER_WORD = 6
_STORED_BYTES = 9


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _more_bits(words: np.ndarray, window: int) -> np.ndarray:
    """32 further hash bits of each window, independent of its first 64."""
    swapped = words >> np.uint64(32) | words << np.uint64(32)
    return (window_hashes(swapped, window) >> np.uint64(32)).astype(np.uint32)


def _stored(hashes: np.ndarray, more: np.ndarray, bucket_bits: int) -> bytes:
    """Each window's hash bytes, the highest first, from the first that its bucket's number doesn't tell."""
    told = bucket_bits // 8
    both = np.hstack([hashes.astype(">u8").view(np.uint8).reshape(-1, 8), more.astype(">u4").view(np.uint8).reshape(-1, 4)])
    return both[:, told : told + _STORED_BYTES].tobytes()


def _whole(stored: bytes, bucket: int, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo :func:`_stored`; further bits that weren't stored are 0."""
    told = bucket_bits // 8
    both = np.zeros((len(stored) // _STORED_BYTES, 12), np.uint8)
    both[:, :told] = np.frombuffer((bucket >> bucket_bits % 8).to_bytes(told, "big"), np.uint8)
    both[:, told : told + _STORED_BYTES] = np.frombuffer(stored, np.uint8).reshape(-1, _STORED_BYTES)
    hashes, more = (np.ascontiguousarray(x) for x in (both[:, :8], both[:, 8:]))
    return hashes.view(">u8").ravel().astype(np.uint64), more.view(">u4").ravel().astype(np.uint32)


def _is_new(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    changes = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.r_[True, changes][: len(columns[0])]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    return np.flatnonzero(_is_new(*columns))


def _by_document(ids: np.ndarray, hashes: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Group hashes by their document's id; ids must be sorted."""
    starts = _starts(ids)
    ends = [*starts[1:], len(ids)]
    return ids[starts].tolist(), [hashes[a:b].tobytes() for a, b in zip(starts, ends)]


def _packed(numbers: np.ndarray) -> bytes:
    """Non-negative numbers in the fewest bytes each, then that width."""
    kind = np.min_scalar_type(numbers.max() if len(numbers) else 0)
    return numbers.astype(kind).tobytes() + bytes([kind.itemsize])


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data[:-1], f"<u{data[-1]}").astype(np.int64)


def _hashed_windows(batches: Iterator[pa.RecordBatch], window: int, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket of hashes, and one with what the batch alone can decide.

    Of a window that several documents of the batch hold, only the smallest id
    needs to be compared with other batches: the others already have an earlier
    document. So a passage that is everywhere sends one entry per batch.
    """
    for batch in batches:
        ids = batch.column("id").to_numpy()
        texts = batch.column("text")
        order = np.argsort(ids, kind="stable")
        parts, more_parts = [], []
        for i in order:
            words = word_hashes(_words(texts[int(i)].as_py()))
            parts.append(window_hashes(words, window))
            more_parts.append(_more_bits(words, window))
        hashes = np.concatenate([np.empty(0, np.uint64), *parts])
        more = np.concatenate([np.empty(0, np.uint32), *more_parts])
        if not len(hashes):
            continue
        ids = np.repeat(ids[order], [len(x) for x in parts])
        del parts, more_parts
        by_hash = np.argsort(hashes, kind="stable")
        new = _is_new(hashes[by_hash], more[by_hash])
        first = by_hash[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))[~new]]
        later = by_hash[~new]
        known = np.sort(later[ids[later] > ids[first]])
        alone = np.ones(len(hashes), bool)
        alone[later] = False
        owners, packed_hashes = _by_document(ids[known], hashes[known])
        keys = [-1 - owner for owner in owners]
        packed_ids: list[bytes | None] = [None] * len(keys)
        sizes: list[bytes | None] = [None] * len(keys)
        hashes, more, ids = hashes[alone], more[alone], ids[alone]
        buckets = (hashes >> np.uint64(64 - bucket_bits)).astype(np.uint16 if bucket_bits <= 16 else np.uint32)
        by_bucket = np.argsort(buckets, kind="stable")
        hashes, more, ids = hashes[by_bucket], more[by_bucket], ids[by_bucket]
        numbers, starts = np.unique(buckets[by_bucket], return_index=True)
        for number, start, end in zip(numbers.tolist(), starts, [*starts[1:], len(hashes)]):
            own = ids[start:end]
            runs = _starts(own)
            keys.append(number)
            packed_ids.append(own[:1].tobytes() + _packed(np.diff(own[runs])))
            sizes.append(_packed(np.diff(np.r_[runs, len(own)])))
            packed_hashes.append(_stored(hashes[start:end], more[start:end], bucket_bits))
        columns = [pa.array(x, pa.binary()) for x in (packed_ids, sizes, packed_hashes)]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *columns], ["bucket", "ids", "sizes", "hashes"])


def _entries(ids: bytes, sizes: bytes) -> np.ndarray:
    """The document id of each hash of a bucket row."""
    return np.repeat(np.cumsum(np.r_[np.frombuffer(ids[:8], np.int64), _unpacked(ids[8:])]), _unpacked(sizes))


def _repeated_windows(table: pa.Table, bucket_bits: int) -> pa.Table:
    """For the rows of one bucket: by document, the hashes that an earlier document holds."""
    bucket = table.column("bucket")[0].as_py()
    if bucket < 0:
        owners = [-1 - bucket] * len(table)
        blobs = table.column("hashes").to_pylist()
    else:
        rows = list(zip(*(table.column(c).to_pylist() for c in ("ids", "sizes", "hashes"))))
        ids = np.concatenate([_entries(i, s) for i, s, _ in rows])
        hashes, more = _whole(b"".join(h for *_, h in rows), bucket, bucket_bits)
        order = np.argsort(hashes, kind="stable")
        if len(_starts(hashes[order])) < len(_starts(hashes[order], more[order])):
            order = np.lexsort((more, hashes))
        hashes, more, ids = hashes[order], more[order], ids[order]
        starts = _starts(hashes, more)
        first = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.r_[starts, len(ids)]))
        late = np.flatnonzero(ids > first)
        late = late[np.argsort(ids[late], kind="stable")]
        owners, blobs = _by_document(ids[late], hashes[late])
    return pa.table({"id": pa.array(owners, pa.int64()), "repeated": pa.array(blobs, pa.binary())})


def _without_repeats(text: str | None, repeated: list[bytes] | None, window: int) -> dict:
    words = _words(text)
    spans: list[dict] = []
    kept = words
    if repeated:
        hashes = window_hashes(word_hashes(words), window)
        starts = np.flatnonzero(np.isin(hashes, np.frombuffer(b"".join(repeated), np.uint64)))
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
        covered = np.cumsum(edges[:-1]) > 0
        turns = np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8)))
        spans = [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]
        kept = [w for w, gone in zip(words, covered.tolist()) if not gone]
    return {"kept_text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept), "removed": spans}


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a ``window`` of words that an earlier document holds.

    Words are what ASCII white space separates. A window repeats if the same
    word sequence also starts in a document with a smaller id; overlapping and
    touching repeated windows merge into maximal intervals. Windows are judged
    on the input, so chains of copies all go back to the first holder.

    Returns ``document`` (the input row as a struct), ``kept_text`` (the other
    words, joined by one space), ``n_words``, ``n_removed`` and ``removed`` (the
    intervals as word positions, end excluded). A null text has no words. Rows
    that share an id count as one document; rows without an id count together
    as the last document.

    Documents are compared by window hashes of 80 bits, 88 from about 0.8 TB of
    text on and 96 from about 200 TB on: among n windows, n**2 / 2**(bits + 1)
    pairs are expected to be equal by chance, 0.00001 in 30 GB and less than one in
    100 TB. Hashes are dealt out by their top bits in packed form, about 9 bytes
    a window, into buckets whose number follows the size of the texts, so that
    the memory of a task stays the same. An empty table gives an empty result.
    """
    text = F.col(text_col)
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(8, math.ceil(math.log2(max(1, size / _BYTES_PER_WORD / _WINDOWS_PER_BUCKET))))
    repeated = (
        documents.select(ranked_id(F.col(id_col)).alias("id"), text.alias("text"))
        .mapInArrow(
            lambda batches: _hashed_windows(batches, window, bits),
            "bucket long, ids binary, sizes binary, hashes binary",
        )
        .groupBy("bucket")
        .applyInArrow(lambda table: _repeated_windows(table, bits), "id long, repeated binary")
        .groupBy("id")
        .agg(F.collect_list("repeated").alias("repeated"))
    )

    @F.arrow_udf("kept_text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>")
    def cleaned(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = [_without_repeats(t.as_py(), m.as_py(), window) for t, m in zip(texts, marks)]
        kind = pa.struct(
            [
                ("kept_text", pa.string()),
                ("n_words", pa.int64()),
                ("n_removed", pa.int64()),
                ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ]
        )
        return pa.array(rows, kind)

    return (
        documents.select(F.struct("*").alias("document"), ranked_id(F.col(id_col)).alias("id"))
        .join(repeated, "id", "left")
        .select("document", cleaned(F.col("document")[text_col], "repeated").alias("result"))
        .select("document", "result.*")
    )
