"""What the corpus operators share: document keys, words and token ids."""

from __future__ import annotations

import codecs
import functools
import itertools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

LAST_ID = 2**63 - 1
"""Stands for a missing document id: such rows rank after all others, as one document."""

ASCII_SPACE = " \t\n\x0b\f\r"
_CACHED_HASHES = 200_000
_CACHED_WORDS = 400_000


def ranked_id(column: Column) -> Column:
    """The document id as a long that is never null, so it can be compared and joined."""
    return F.coalesce(column.cast("long"), F.lit(LAST_ID))


def original_id(column: Column) -> Column:
    """Turn an id made by :func:`ranked_id` back into the document's own."""
    return F.when(column != LAST_ID, column)


def even_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by key to several tasks for each core.

    Adaptive execution merges partitions of few bytes. Where small rows cause long
    work, that would leave it to one task; a stated number of partitions stays.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


class _HashedWords(dict):
    """Word to 64-bit hash; forgets everything when full, so long runs stay small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_HASHES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHED_WORDS = _HashedWords()


def word_hashes(words: list[bytes] | list[str]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(_HASHED_WORDS.__getitem__, words), np.uint64, len(words))


@functools.cache
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of every run of ``window`` consecutive words.

    The array is shorter than the input by ``window - 1``; empty if that leaves nothing.
    """
    size = len(words) - window + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    powers = _powers(window)
    hashes = np.zeros(size, np.uint64)
    for i in range(window):
        hashes += words[i : i + size] * powers[window - 1 - i]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def whole_texts(texts: Iterable[str | None]) -> pa.Array:
    """Texts as an Arrow array of any size; a null text is an empty one."""
    return pa.array([text or "" for text in texts], pa.large_string())


class WordNumbers(dict):
    """Turns texts into numbers, a distinct word at a time; words repeat, so their numbers are kept.

    When more than ``kept`` words are held, all are forgotten, so long runs stay small.
    """

    def __init__(self, numbers_of: Callable[[str], list[int]], kind: type[np.unsignedinteger], kept: int):
        super().__init__()
        self._numbers_of, self._kind, self._kept = numbers_of, kind, kept
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._numbers, self._starts = np.empty(0, self._kind), np.zeros(1, np.int64)
        self._new, self._new_sizes = [], []

    def __missing__(self, word: str) -> int:
        numbers = self._numbers_of(word)
        self._new += numbers
        self._new_sizes.append(len(numbers))
        code = self[word] = len(self)
        return code

    def of_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The numbers of each text's words in a row; words end at ASCII white space."""
        if len(self) > self._kept:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = np.fromiter(map(self.__getitem__, words.dictionary.to_pylist()), np.int32, len(words.dictionary))
        if self._new_sizes:
            self._numbers = np.concatenate([self._numbers, np.array(self._new, self._kind)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(self._new_sizes)])
            self._new, self._new_sizes = [], []
        codes = words.indices.to_numpy()
        starts = self._starts[known]
        sizes = (self._starts[known + 1] - starts)[codes]
        ends = np.cumsum(np.append(0, sizes))
        numbers = self._numbers[np.repeat(starts[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *pc.list_value_length(split).to_pylist()])].tolist()
        return [numbers[a:b] for a, b in itertools.pairwise(bounds)]


def _without_cache(tokenizer: Tokenizer) -> BPE:
    """The tokenizer's model without its own cache, which costs more than it saves where each word comes once."""
    model = json.loads(tokenizer.to_str())["model"]
    merges = [tuple(pair) for pair in model.pop("merges")]
    options = {k: v for k, v in model.items() if k not in ("type", "vocab") and v is not None}
    return BPE(vocab=model["vocab"], merges=merges, cache_capacity=0, **options)


class TextEncoder:
    """Encodes texts with a public tokenizer, one distinct word at a time.

    ASCII white space always separates tokens of this tokenizer family, so a
    text's ids are those of its words in a row. Of plain words, each run of
    letters or signs is looked up in the tokenizer's model; other words pass
    through the whole tokenizer.
    """

    _RUNS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    _NOT_PLAIN = re.compile("['\\s\u0130]|<\\||[^\\x00-\u024F]")

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._lookup = _without_cache(tokenizer).tokenize
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        self._letters = "".join(chr(b if b in visible else next(hidden)) for b in range(256))
        self._signs: dict[str, list[int]] = {chr(b): self._run_ids(chr(b)) for b in range(33, 127) if not chr(b).isalpha()}
        self._words = WordNumbers(self._word_ids, np.uint32, _CACHED_WORDS)

    def _run_ids(self, run: str) -> list[int]:
        signs = run if run.isascii() and run.isprintable() else codecs.charmap_decode(run.encode(), "strict", self._letters)[0]
        return [token.id for token in self._lookup(signs)]

    def _word_ids(self, word: str) -> list[int]:
        if word.isascii():
            if word.isalpha():
                return self._run_ids(word.lower())
            if word[:-1].isalpha() and word[-1] in self._signs:
                return self._run_ids(word[:-1].lower()) + self._signs[word[-1]]
        if self._NOT_PLAIN.search(word) or not unicodedata.is_normalized("NFC", word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        found: list[int] = []
        for run in self._RUNS.findall(word.lower()):
            found += self._signs.get(run) or self._run_ids(run)
        return found

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text (none for a null text), without special tokens."""
        whole = whole_texts(texts)
        return self._words.of_all(pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole)))


class PlainEncoder:
    """Encodes whole texts with any tokenizer file, slower than :class:`TextEncoder`."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text (none for a null text), without special tokens."""
        found = self._tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]


# The settings of tokenizer files whose texts can be encoded word by word.
_LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _works_by_word(tokenizer: Tokenizer) -> bool:
    settings = json.loads(tokenizer.to_str())
    steps = (settings["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    return (
        settings["normalizer"] == _LOWER_CASE
        and [x["type"] for x in steps[1:]] == ["ByteLevel"]
        and steps[0].get("pattern") == {"Regex": _WORD_PATTERN}
        and not steps[1]["add_prefix_space"]
        and all(x["content"].startswith("<|") for x in settings["added_tokens"])
    )


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_path: str) -> TextEncoder | PlainEncoder:
    """The process's encoder for a tokenizer file; tasks of one worker share its words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return TextEncoder(tokenizer) if _works_by_word(tokenizer) else PlainEncoder(tokenizer)
