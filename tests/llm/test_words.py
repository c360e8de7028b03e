"""Numbers of words are worked out once, and few are kept. All texts here are made up for the tests."""

import os
import re

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from flowcast.llm.documents import TextEncoder, WordNumbers, whole_texts, window_hashes
from flowcast.llm.quality import ImportanceModel, ngram_buckets, resample

TEXTS = ["one two\tone", None, "", " \n", "three  one\x0bone two ", "ÉTÉ ΟΔΟΣ, ΟΔΟΣ", "no " * 9 + "yes"]


def test_each_word_is_worked_out_once_and_old_ones_are_forgotten():
    asked = []

    def letters(word):
        asked.append(word)
        return [ord(x) for x in word]

    words = WordNumbers(letters, np.uint32, kept=5)
    for _ in range(2):
        for text, found in zip(TEXTS, words.of_all(whole_texts(TEXTS))):
            assert found.tolist() == [ord(x) for x in re.sub("[ \t-\r]", "", text or "")]
    assert len(asked) == 2 * len(set(asked))
    words.of_all(whole_texts(["new"]))
    assert len(words) == 1
    assert words.of_all(whole_texts([])) == []


def test_buckets_equal_those_of_whole_texts():
    texts = pa.array(["left out", *TEXTS]).slice(1)
    for text, found in zip(TEXTS, ngram_buckets(texts), strict=True):
        tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
        hashes = [0x5851F42D4C957F2D if i > 3 and len(set(tokens[i - 4 : i + 1])) == 1 else xxhash.xxh3_64_intdigest(x) for i, x in enumerate(tokens)]
        assert found.tolist() == np.unique(window_hashes(np.array(hashes, np.uint64), 1) >> np.uint64(44)).tolist()


def test_an_encoder_keeps_less_than_half_a_million_words():
    encoder = TextEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    encoder.encode_all([" ".join(map(str, range(450_000)))])
    encoder.encode_all(["new"])
    assert len(encoder._words) == 1


def test_drawn_texts_are_weighed_once(spark):
    documents = spark.createDataFrame([(i, f"made up {i}") for i in range(9)], "doc_id long, text string")
    drawn = resample(documents, ImportanceModel(np.zeros(1 << 20, np.float32), 0.0)).select("document.doc_id", "log_weight")
    assert drawn._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert drawn.count() == 9
