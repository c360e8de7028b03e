"""Finding benchmark items inside documents, also slightly edited ones."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowcast.llm.documents import window_hashes, word_hashes

# Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_SPACELESS = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
_WORD = re.compile(rf"[^\W{_SPACELESS}]+|[{_SPACELESS}]")
_ANCHOR_WORDS = 8
_FILTER_BITS = 22
_TEXTS_AT_ONCE = 500


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, without punctuation. In scripts without spaces each letter is a word."""
    return word_hashes(_WORD.findall((text or "").lower()))


def edit_distance(pattern: list[int], text: list[int], anywhere: bool) -> tuple[int, int]:
    """Myers' bit-parallel edit distance: the fewest edits between a pattern and a stretch of text, and its end.

    The stretch starts anywhere or at the text's start. Of equal ends the first counts.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        across = equal | down
        equal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(equal | up) & full, up & equal
        edits += bool(more & top) - bool(less & top)
        more, less = more << 1 | (not anywhere), less << 1
        up, down = (less | ~(across | more)) & full, more & across & full
        best = min(best, (edits, end))
    return best


class ItemIndex:
    """Benchmark items, each split into one piece more than it may have edits.

    Whatever the edits, one piece stays whole. Pieces are found by a hash of
    their first words and then compared in full.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], edit_share: float):
        self.items = items
        self.edits = [int(edit_share * len(words)) for _, words in items]
        anchors = defaultdict(list)
        for item, (_, words) in enumerate(items):
            edges = np.linspace(0, len(words), self.edits[item] + 2).astype(int)
            for start, end in zip(edges[:-1], edges[1:]):
                size = min(int(end - start), _ANCHOR_WORDS)
                anchors[size].append((int(window_hashes(words[start : start + size], size)[0]), item, int(start), int(end)))
        self.anchors = {}
        for size, found in anchors.items():
            found.sort()
            hashes = np.array([x[0] for x in found], np.uint64)
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.anchors[size] = hashes, seen, [x[1:] for x in found]

    def matches(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, where it holds an item: ``item_id``, ``edits``, and the word positions ``start`` and ``end``."""
        own = [plain_words(x) for x in texts]
        ends = np.cumsum([len(x) for x in own])
        words = np.concatenate([np.empty(0, np.uint64), *own])
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        for size, (hashes, seen, pieces) in self.anchors.items():
            windows = window_hashes(words, size)
            for at in np.flatnonzero(seen[windows >> np.uint64(64 - _FILTER_BITS)]).tolist():
                low, high = np.searchsorted(hashes, windows[at], "left"), np.searchsorted(hashes, windows[at], "right")
                text = int(np.searchsorted(ends, at, "right"))
                for item, start, end in pieces[low:high]:
                    piece = self.items[item][1][start:end]
                    if at + len(piece) <= ends[text] and np.array_equal(words[at : at + len(piece)], piece):
                        near[text, item].add(at - start - int(ends[text]) + len(own[text]))
        found: list[list[dict]] = [[] for _ in texts]
        for (text, item), starts in near.items():
            found[text] += self._verified(own[text], item, sorted(starts))
        return found

    def _verified(self, text: np.ndarray, item: int, starts: list[int]) -> Iterator[dict]:
        item_id, words = self.items[item]
        allowed, pattern = self.edits[item], words.tolist()
        done = -1
        for start in starts:
            low = max(0, start - allowed)
            if start + allowed < done:
                continue
            region = text[low : start + len(pattern) + allowed].tolist()
            edits, end = edit_distance(pattern, region, anywhere=True)
            if edits <= allowed:
                _, size = edit_distance(pattern[::-1], region[:end][::-1], anywhere=False)
                done = low + end
                yield {"item_id": item_id, "edits": edits, "start": done - size, "end": done}


_MATCH = pa.struct([("item_id", pa.int64()), ("edits", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def item_matches(
    benchmark: DataFrame,
    text: Column,
    edit_share: float = 0.1,
    min_words: int = 1,
    block_words: int = 500_000,
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> list[Column]:
    """Columns that list the benchmark items found in a text, one per block of the benchmark.

    Items match up to an edit of every tenth word (``edit_share``), whatever their
    case and punctuation. Items under ten words match without edits. All items
    with a word are searched; ``min_words`` leaves out shorter ones, which may match by
    chance. Null items have no words. A benchmark of any size is read in
    blocks of at most ``block_words`` words (or one item), each of which is sent
    to all tasks on its own.
    """

    def column(items: list[tuple[int, np.ndarray]]) -> Column:
        index = ItemIndex(items, edit_share)

        @F.arrow_udf("array<struct<item_id: long, edits: long, start: long, end: long>>")
        def found(texts: pa.Array) -> pa.Array:
            rows = []
            for at in range(0, len(texts), _TEXTS_AT_ONCE):
                rows += index.matches(texts.slice(at, _TEXTS_AT_ONCE).to_pylist())
            return pa.array(rows, pa.list_(_MATCH))

        return found(text)

    columns, block, size = [], [], 0
    for row in benchmark.select(F.col(item_id_col).cast("long"), item_text_col).distinct().toLocalIterator():
        words = plain_words(row[1])
        if len(words) < min_words:
            continue
        if block and size + len(words) > block_words:
            columns.append(column(block))
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    return columns + ([column(block)] if block else [])


def contaminated_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Where documents hold benchmark items: ``doc_id``, ``item_id``, ``edits``, and word positions ``start`` and ``end``.

    Options are those of :func:`item_matches`. Documents are only read, never
    shuffled. Null and empty texts hold nothing; every input row is searched on
    its own, whatever its id.
    """
    found = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.flatten(F.array(F.array().cast("array<struct<item_id: long, edits: long, start: long, end: long>>"), *item_matches(benchmark, F.col(text_col), **options))).alias("found"),
    )
    return found.select("doc_id", F.inline("found"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item (see :func:`item_matches`)."""
    for found in item_matches(benchmark, F.col(text_col), **options):
        documents = documents.where(F.size(found) == 0)
    return documents
