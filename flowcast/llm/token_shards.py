"""Token ids in compressed files that can be searched without unpacking: a wavelet matrix per shard."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowcast.llm.documents import even_tasks, original_id, ranked_id, text_encoder
from flowcast.llm.files import read_file, write_file

_MAGIC = b"WVM1"
_TEXTS_AT_ONCE = 1000


class WaveletMatrix:
    """A sequence of ids as bit-planes, the highest bit first.

    Below each plane, all ids with a 0 there come before those with a 1, in
    order. With the number of ones before each word of a plane, single ids,
    counts and occurrences are found in as many steps as an id has bits.
    """

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in planes]

    @classmethod
    def from_ids(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the planes of unsigned ids."""
        planes, zeros = [], []
        ids = ids.astype(np.min_scalar_type(ids.max(initial=0)))
        for bit in reversed(range(int(ids.max(initial=0)).bit_length())):
            is_one = (ids & ids.dtype.type(1 << bit)) != 0
            packed = np.zeros(-(-len(ids) // 64) * 8, np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(is_one, bitorder="little")
            planes.append(packed.view("<u8"))
            zeros.append(len(ids) - int(np.count_nonzero(is_one)))
            below = np.empty_like(ids)
            np.compress(~is_one, ids, out=below[: zeros[-1]])
            np.compress(is_one, ids, out=below[zeros[-1] :])
            ids = below
        return cls(len(ids), planes, zeros)

    def to_ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.min_scalar_type((1 << len(self.planes)) - 1)
        ids = np.zeros(self.size, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            is_one = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").view(bool)
            upper = np.empty_like(ids)
            upper[~is_one] = ids[:zeros]
            upper[is_one] = ids[zeros:] | kind.type(1 << bit)
            ids = upper
        return ids

    def _rank(self, level: int, at: int) -> int:
        """Ones before a position of a plane."""
        word, bit = divmod(at, 64)
        rest = int(self.planes[level][word]) & ((1 << bit) - 1) if bit else 0
        return int(self._ones[level][word]) + rest.bit_count()

    def _select(self, level: int, n: int, one: bool) -> int:
        """Position of the n-th (from 0) one or zero of a plane."""
        ones = self._ones[level]
        before = ones if one else np.arange(len(ones)) * 64 - ones
        word = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self.planes[level][word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits == one)[n - int(before[word])])

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            one = int(self.planes[level][at // 64]) >> (at % 64) & 1
            found = found << 1 | one
            at = zeros + ones if one else at - ones
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def find(self, token: int, n: int) -> int:
        """Position of the n-th occurrence (from 0) of an id."""
        start, end = self._range(token, 0, self.size)
        if not 0 <= n < end - start:
            raise IndexError(f"id {token} has {end - start} occurrences")
        at = start + n
        for level in reversed(range(len(self.planes))):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            at = self._select(level, at - self.zeros[level] if one else at, one)
        return at


def pack_shard(ids: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """A shard file: magic bytes, the length of a JSON header, the header, compressed parts.

    The parts are the documents' ids and token counts as 64-bit integers, then the planes.
    """
    matrix = WaveletMatrix.from_ids(ids)
    packer = zstandard.ZstdCompressor(level=1)
    parts = [packer.compress(np.ascontiguousarray(x).tobytes()) for x in (doc_ids.astype("<i8"), sizes.astype("<i8"), *matrix.planes)]
    head = json.dumps({"size": matrix.size, "zeros": matrix.zeros, "parts": [len(x) for x in parts]}).encode()
    return b"".join([_MAGIC, len(head).to_bytes(4, "little"), head, *parts])


def open_shard(data: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The wavelet matrix of a shard file, its documents' ids and their token counts."""
    if data[:4] != _MAGIC:
        raise ValueError("not a token shard")
    at = 8 + int.from_bytes(data[4:8], "little")
    head = json.loads(data[8:at])
    parts = []
    for size in head["parts"]:
        parts.append(zstandard.ZstdDecompressor().decompress(data[at : at + size]))
        at += size
    doc_ids, sizes = (np.frombuffer(x, "<i8") for x in parts[:2])
    return WaveletMatrix(head["size"], [np.frombuffer(x, "<u8") for x in parts[2:]], head["zeros"]), doc_ids, sizes


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode all texts, each followed by ``end_id``, and write them in ascending order of id.

    Documents are dealt out by ranges of ids; each task writes one shard after
    another, of about ``shard_tokens`` tokens (documents stay whole), to
    ``folder``, which all executors must reach. Returns the list of shards, which
    is stored there too: ``shard`` (its address), ``first`` (tokens in all shards
    before it), ``n_documents`` and ``n_tokens``.

    A null text is an empty one. Rows that share an id are documents of their
    own, side by side; rows without an id come last.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        held: list[np.ndarray] = []
        ranks: list[int] = []
        number, tokens, part = 0, 0, 0

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(x) for x in held])
            name = f"tokens-{part:06d}-{number:06d}.wvm"
            address = write_file(folder, name, pack_shard(np.concatenate(held), np.array(ranks), sizes))
            row = {"part": part, "number": number, "shard": address, "n_documents": len(held), "n_tokens": tokens}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                rows = batch.slice(at, _TEXTS_AT_ONCE)
                part = rows.column("part")[0].as_py()
                for rank, ids in zip(rows.column("id").to_pylist(), encoder.encode_all(rows.column("text").to_pylist())):
                    held.append(np.append(ids, np.uint32(end_id)))
                    ranks.append(rank)
                    tokens += len(held[-1])
                    if tokens >= shard_tokens:
                        yield flush()
                        held, ranks, number, tokens = [], [], number + 1, 0
        if held:
            yield flush()

    order = ("id", F.xxhash64("text"))
    (
        documents.select(ranked_id(F.col(id_col)).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(shards, "part long, number long, shard string, n_documents long, n_tokens long")
        .write.parquet(f"{folder}/shards")
    )
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return documents.sparkSession.read.parquet(f"{folder}/shards").select(
        "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first"), "n_documents", "n_tokens"
    )


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Read the documents of shard files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it) and
    ``ids``, as little-endian unsigned 32-bit integers in a row.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, doc_ids, sizes = open_shard(read_file(row["shard"]))
                ids = matrix.to_ids().astype("<u4")
                ends = np.cumsum(sizes)
                starts = ends - sizes
                for at in range(0, len(sizes), _TEXTS_AT_ONCE):
                    own = slice(at, at + _TEXTS_AT_ONCE)
                    texts = [ids[a:b].tobytes() for a, b in zip(starts[own], ends[own])]
                    columns = [pa.array(doc_ids[own]), pa.array(row["first"] + starts[own]), pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "ids"])

    spread = even_tasks(shards.select("shard", "first"), "shard")
    return spread.mapInArrow(documents, "id long, start long, ids binary").select(
        original_id(F.col("id")).alias("doc_id"), "start", "ids"
    )
