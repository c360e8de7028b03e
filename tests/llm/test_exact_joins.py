"""Overlapping documents, spelling variants and hard negatives against brute force.

All texts, words and vectors here are made up for the tests; odd rows included.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from flowcast.llm.hard_negatives import PackedVectors, hard_negatives
from flowcast.llm.jaccard_join import Region, jaccard_groups
from flowcast.llm.spelling import near_pairs, spelling_variants

RANDOM = random.Random(11)
WORDS = [f"{a}{b}" for a in "bcdfgklmnprstvz" for b in ("a", "en", "ior", "ull")]
TEXT_SCHEMA = "doc_id long, text string, node long, row string, label long"


def prose(n):
    return [RANDOM.choice(WORDS) for _ in range(n)]


def edited(words, share):
    return [RANDOM.choice(WORDS) if RANDOM.random() < share else w for w in words]


def documents(spark, texts):
    """Texts under ascending ids, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 0, "clash", None) for row in texts], TEXT_SCHEMA)


def sets_of(text):
    words = re.findall(r"[^\x20\t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_overlapping_documents_equal_brute_force(spark):
    base, common = prose(120), prose(60)
    texts = [" ".join(edited(base, RANDOM.choice([0, 0.01, 0.03, 0.05]))) for _ in range(60)]
    texts += [" ".join(common + prose(RANDOM.randrange(4, 60))) for _ in range(40)]
    texts += ["one two", "ONE\ttwo ", "É a b c d e", "é a b c d e", "", "  ", None, " ".join(prose(20_000)), *texts[:3]]
    rows = [*enumerate(texts), (0, texts[0])]
    sets = [sets_of(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group[:60])) < 60
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_groups(documents(spark, rows)).collect()]
    assert sorted(found) == sorted((i, len(sets[i]), group[i]) for i, _ in rows)


def test_documents_without_an_id_and_empty_tables(spark):
    text = " ".join(prose(30))
    found = jaccard_groups(documents(spark, [(None, text), (7, text), (None, "")])).collect()
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in found)) == [(0, 0), (0, 7), (7, 7)]
    assert jaccard_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        jaccard_groups(documents(spark, []), percent=50)


def test_pivots_lose_no_link_between_groups():
    """Clusters of close sets, some of them joined by a set in between."""
    generator = np.random.default_rng(3)
    sets = []
    for _ in range(12):
        base = generator.integers(0, 2**40, 60)
        for _ in range(12):
            own = base.copy()
            own[generator.integers(0, 60, generator.integers(1, 9))] = generator.integers(0, 2**40)
            sets.append(np.unique(own).astype(np.uint64))
    links = Region(sets, np.arange(len(sets)), 80).join()
    reached, expected = np.arange(len(sets)), np.arange(len(sets))
    for a, b in links:
        reached[reached == reached[a]] = reached[b]
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            linked = 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common)
            assert linked or (a, b) not in links and (b, a) not in links
            if linked:
                expected[expected == expected[a]] = expected[b]
    assert all((reached[a] == reached[b]) == (expected[a] == expected[b]) for a in range(len(sets)) for b in range(a))


def edits(a, b):
    """The plain table of edit distances."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_variants_equal_brute_force(spark):
    words = ["stream", "strem", "steam", "streams", "stram", "rivière", "riviere", "rivère", "aaaaaa", "aaaaaaa", "flower", "flowers", "lowers", "master", "stream" * 50]
    counts = {w: n for w, n in zip(words, [900, 9, 150, 30, 5, 60, 12, 2, 5, 25, 40, 8, 40, 7, 6])}
    text = [w.upper() if w == "master" else w for w, n in counts.items() for _ in range(n)]
    RANDOM.shuffle(text)
    rows = [(i, " 7,".join(text[i::5])) for i in range(5)] + [(None, None), (5, ""), (5, "x-y")]
    usual = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in usual if edits(w, v) == 1] for w in usual}
    form = {w: min(v, key=lambda x: (-usual[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if usual[f] >= 5 * usual[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(near[w]), usual.get(form.get(w))) for w, n in usual.items()}
    assert {tuple(r) for r in spelling_variants(documents(spark, rows)).collect()} == expected
    assert spelling_variants(documents(spark, [])).isEmpty()


def test_letter_counts_find_all_words_one_edit_apart():
    words = ["".join(RANDOM.choice("abé") for _ in range(n)) for n in (4, 5) for _ in range(60)]
    for left, right in ((words[:60], words[60:]), (words[60:], words[:60]), (words[:60], words[:60]), (words[:60], [])):
        found = set(zip(*(x.tolist() for x in near_pairs(left, right))))
        assert found == {(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if edits(a, b) == 1}


@pytest.mark.parametrize("largest", [3, 300, 10**6, 10**12])
def test_packed_products_are_exact(largest):
    generator = np.random.default_rng(largest)
    rows = generator.integers(-largest, largest + 1, (40, 9)).astype(float)
    packed = PackedVectors(rows, largest)
    for row in rows:
        exact = [sum(int(x) * int(y) for x, y in zip(row, other)) for other in rows]
        assert packed.products(row).tolist() == [max(min(x, 2**63 - 1), 1 - 2**63) for x in exact]


def test_hard_negatives_equal_brute_force(spark):
    generator = np.random.default_rng(5)
    vectors = [(i, [float(np.float32(x)) for x in generator.normal(0.05, 0.2, 8)], int(generator.choice([0, 0, 0, 1, 2]))) for i in range(120)]
    vectors += [(i + 120, vector, label) for i, vector, label in vectors[:6]]  # ties
    odd = [(200, None, 1), (201, [1.0, None], 1), (202, [math.inf], 1), (203, [math.nan], 1), (204, [0.1], None), (None, [0.1], 1), vectors[0]]
    names = "vec_id long, embedding array<float>, label int"
    frame = spark.createDataFrame(vectors + odd, names)
    whole = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in vectors}
    expected = set()
    for anchor in (i for i in whole if i % 20 == 0):
        scores = {i: sum(x * y for x, y in zip(whole[anchor][0], v)) for i, (v, _) in whole.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if whole[i][1] == whole[anchor][1]][:5]:
            close = [i for i in ranked if whole[i][1] != whole[anchor][1] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            expected |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(close[:10], 1)}
    found = [tuple(r) for r in hard_negatives(frame, frame.where("vec_id % 20 = 0")).collect()]
    assert len(found) == len(expected) > 50 and set(found) == expected
    assert hard_negatives(frame.limit(0), frame.limit(0)).isEmpty()


def test_pipeline_keeps_whole_clean_documents(spark):
    """Each document left in the packed sequences is there with all its tokens, none holds a benchmark item."""
    import corpus_pipeline
    from flowcast.llm.decontamination import contaminated_passages

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing" and pieces
    lengths = Counter()
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert piece.start == lengths[piece.doc_id]
        lengths[piece.doc_id] += piece.length
    source = spark.read.parquet(f"{folder}/documents.parquet")
    leaks = contaminated_passages(source, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert not {r.doc_id for r in leaks.collect()} & set(lengths)
