"""Corpus operators on small rows, odd ones included, against brute force or an exact round trip.

All texts, ids and damaged bytes here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowcast.llm import neighbours, queries
from flowcast.llm.decontamination import contaminated_passages, drop_contaminated, edit_distance
from flowcast.llm.documents import text_encoder
from flowcast.llm.language_id import fit_languages, identify_languages
from flowcast.llm.line_dedup import drop_repeated_lines
from flowcast.llm.near_duplicates import keep_one_of_each, near_duplicates
from flowcast.llm.neighbours import nearest_neighbours
from flowcast.llm.packing import pack_sequences, plan_sequences, token_pieces
from flowcast.llm.quality import fit_importance, kth_largest, resample
from flowcast.llm.substring_dedup import _repeated_windows, _stored, _whole, remove_repeated_passages
from flowcast.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards
from flowcast.llm.warc import format_record, read_archives, salvage, write_archives

SCHEMA = "doc_id long, text string, id long, document string, kept boolean"
RANDOM = random.Random(7)
WORDS = [f"{a}{b}" for a in "bcdfgklmnprstvz" for b in ("a", "en", "ior", "ull")]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


PASSAGE = prose(60)
BASE = prose(200).split()
ROWS = [
    (1, PASSAGE + "\nShared line of text\n" + prose(30)),
    (2, prose(20) + "\n  SHARED line of text\t\n" + PASSAGE),
    (3, " ".join(BASE)),
    (4, " ".join(BASE[:100] + ["changed"] + BASE[101:])),
    (4, " ".join(BASE[:100] + ["changed"] + BASE[101:])),
    (5, None),
    (6, ""),
    (None, "Shared line of text"),
    (None, None),
    (7, prose(6000)),
    (8, "é ß <|endoftext|> it's 2024!"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 0, "clash", None) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def rank(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def test_lines_stay_only_in_their_first_document(documents):
    found = drop_repeated_lines(documents).select("document.doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert len(found) == len(ROWS)
    by_id = {r.doc_id: r for r in found if r.doc_id}
    assert (by_id[1].n_dropped, by_id[2].n_dropped, by_id[4].n_dropped) == (0, 2, 0)
    assert by_id[2].kept_text == ROWS[1][1].split("\n")[0]
    assert sorted((r.n_lines, r.n_dropped) for r in found if r.doc_id is None) == [(1, 0), (1, 1)]


def test_passages_stay_only_in_their_first_document(documents):
    found = remove_repeated_passages(documents, window=13).select("document.doc_id", "kept_text", "n_removed", "removed").collect()
    first = {}
    for doc_id, text in ROWS:
        words = (text or "").split()
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, rank(doc_id)), rank(doc_id))
    expected = []
    for doc_id, text in ROWS:
        words = (text or "").split()
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < rank(doc_id) for j in range(i, i + 13)}
        expected.append((rank(doc_id), " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)))
    assert sorted((rank(r.doc_id), r.kept_text, r.n_removed) for r in found) == sorted(expected)
    assert all(r.n_removed == sum(x.end - x.start for x in r.removed) for r in found)


def test_a_line_in_most_documents_is_split_over_tasks(spark):
    """With thresholds low enough for few rows, adaptive execution splits the join on a line's hash."""
    texts = [(i, f"one line that they all hold\n{prose(3)} {i}") for i in range(20_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(8).checkpoint()
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {name: spark.conf.get(name, None) for name in low}
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        cleaned = drop_repeated_lines(documents)
        assert sum(r.n_dropped for r in cleaned.collect()) == len(texts) - 1
        assert "skew=true" in cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("bits", [8, 13, 16, 21, 24])
def test_windows_with_partly_equal_hashes_are_told_apart(bits):
    """Made-up hashes: the first 64 bits are equal, the further ones are not."""
    hashes = np.array([2**63 + 5] * 4 + [2**63 + 6], np.uint64)
    more = np.array([1, 2, 1, 3, 1], np.uint32) << np.uint32(24)
    bucket = 2 ** (bits - 1)
    stored = _stored(hashes, more, bits)
    assert len(stored) == 9 * len(hashes)
    whole, further = _whole(stored, bucket, bits)
    assert whole.tolist() == hashes.tolist() and (further >> 24).tolist() == [1, 2, 1, 3, 1]
    # documents 10 to 14 with one window each; the last byte tells the width of the numbers before it
    ids = np.array([10], "<i8").tobytes() + bytes([1, 1, 1, 1]) + bytes([1])
    sizes = bytes([1, 1, 1, 1, 1]) + bytes([1])
    rows = pa.table({"bucket": [bucket], "ids": [ids], "sizes": [sizes], "hashes": [stored]})
    found = _repeated_windows(rows, bits).to_pylist()
    assert found == [{"id": 12, "repeated": hashes[:1].tobytes()}]


def test_near_duplicates_are_grouped(documents):
    found = near_duplicates(documents, shingle=5, percent=80).collect()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id}
    assert len(found) == len(ROWS)
    assert groups == {i: 3 if i == 4 else i for i, _ in ROWS if i}
    kept = [r.doc_id for r in keep_one_of_each(documents, shingle=5, percent=80).collect()]
    assert sorted(kept, key=rank) == [1, 2, 3, 5, 6, 7, 8, None, None]


def test_edited_benchmark_items_are_found(spark, documents):
    words = PASSAGE.split()
    edited = " ".join(words[10:20] + ["new"] + words[21:40]).upper() + "."
    items = spark.createDataFrame([(1, edited), (2, prose(30)), (3, None), (4, "ba")], "item_id long, text string")
    found = [tuple(r) for r in contaminated_passages(documents, items, min_words=5).collect()]
    assert sorted(found) == [(1, 1, 1, 10, 40), (2, 1, 1, 34, 64)]
    assert drop_contaminated(documents, items, min_words=5).count() == len(ROWS) - 2
    assert contaminated_passages(documents, items.limit(0)).count() == 0
    one_by_one = contaminated_passages(documents, items, min_words=5, block_words=1)
    assert sorted(tuple(r) for r in one_by_one.collect()) == sorted(found)


def test_short_items_and_scripts_without_spaces_are_found(spark):
    """Made-up items of one to four words, and sentences that \\w+ takes for a single word."""
    texts = ["Say: what is DNA?", "what was dna", "他说：今天的天气非常好。明天", "今天的天气不好", "สวัสดีครับ", None, ""]
    items = ["What is DNA", "dna", "今天的天气非常好", "สวัสดี", "!?", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contaminated_passages(documents, benchmark).collect()}
    assert found == {(0, 0, 0), (0, 1, 0), (1, 1, 0), (2, 2, 0), (4, 3, 0)}
    assert [r.doc_id for r in drop_contaminated(documents, benchmark).orderBy("doc_id").collect()] == [3, 5, 6]


def test_payloads_of_other_records_are_whole_and_checked():
    """Made-up records as other tools write them: extracted text, and a page whose payload digest is wrong."""
    text = b"first paragraph\r\n\r\nsecond paragraph"
    digest = format_record(0, "u", text, None, "2000-01-01T00:00:00Z").split(b"WARC-Payload-Digest: ")[1].split(b"\r\n")[0]

    def record(kind, digest):
        return b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Type: text/plain\r\nWARC-Payload-Digest: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, digest, len(text), text)

    found = salvage(record(b"conversion", digest) + record(b"resource", digest[:-3] + b"AAA") + record(b"conversion", b"md5:0"))
    assert [x["payload"] for x in found.records] == [text, text]
    assert [why for _, _, why in found.gaps] == ["payload digest differs"]


def test_archives_and_shards_are_read_by_many_tasks(spark, folder, tokenizer_path):
    texts = spark.createDataFrame([(i, prose(3), prose(3)) for i in range(400)], "doc_id long, text string, url string")
    archives = write_archives(texts.selectExpr("doc_id AS page_id", "url", "text AS html").repartition(16), folder)
    shards = write_token_shards(texts, f"{folder}/tokens", tokenizer_path, end_id=2)
    assert read_archives(archives).rdd.getNumPartitions() >= 8
    assert read_token_shards(shards).rdd.getNumPartitions() >= 8


def test_bit_parallel_distance_equals_the_plain_table():
    for _ in range(300):
        a, b = ([RANDOM.randint(0, 3) for _ in range(RANDOM.randint(1, 9))] for _ in "ab")
        for anywhere in (True, False):
            row = [0 if anywhere else j for j in range(len(b) + 1)]
            for i, x in enumerate(a, 1):
                new = [i]
                for j, y in enumerate(b, 1):
                    new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
                row = new
            assert edit_distance(a, b, anywhere) == min((d, j) for j, d in enumerate(row))


def test_encoding_equals_the_tokenizer(tokenizer_path):
    plain, own = Tokenizer.from_file(tokenizer_path), text_encoder(tokenizer_path)
    signs = [*map(chr, range(0x250)), *"'ſΣσςé́ \n中ｱ😀\x85½Ⅷ", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(RANDOM.choice(signs) for _ in range(RANDOM.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, own.encode_all(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_other_tokenizer_files_give_their_own_ids(spark, documents, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = read_token_shards(write_token_shards(documents, folder, path, end_id=50256)).collect()
    expected = [(rank(i), plain.encode(t or "", add_special_tokens=False).ids + [50256]) for i, t in ROWS]
    assert sorted((rank(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(expected)


def test_packing_leaves_no_gaps(documents, tokenizer_path):
    pieces = token_pieces(documents, tokenizer_path, end_id=1, capacity=512)
    packed = pack_sequences(pieces, 512).collect()
    encoder = Tokenizer.from_file(tokenizer_path)
    total = sum(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ROWS)
    assert sum(r.length for r in packed) == total
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        assert [x for x, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= -(-total // 512) + 1
    assert pack_sequences(pieces.limit(0), 512).count() == 0


def test_plans_hold_every_item_and_come_close_to_the_bound():
    lengths = np.random.default_rng(1).integers(1, 1025, 20_000)
    counts = np.bincount(lengths, minlength=1025)
    plan = plan_sequences(counts)
    held = np.zeros_like(counts)
    for pattern, copies in plan:
        assert sum(pattern) <= 1024
        np.add.at(held, list(pattern), copies)
    assert (held == counts).all()
    assert sum(copies for _, copies in plan) <= 1.01 * lengths.sum() / 1024


def test_token_shards_give_back_all_ids(documents, tokenizer_path, folder):
    shards = write_token_shards(documents, folder, tokenizer_path, end_id=2, shard_tokens=1000)
    found = read_token_shards(shards).orderBy("start").collect()
    encoder = Tokenizer.from_file(tokenizer_path)
    expected = [(rank(i), encoder.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in ROWS]
    assert sorted((rank(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(expected)
    assert [rank(r.doc_id) for r in found] == sorted(rank(i) for i, _ in ROWS)
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()


@pytest.mark.parametrize("size", [0, 1, 64, 1000])
def test_wavelet_matrix_answers_like_a_list(size):
    ids = np.random.default_rng(size).integers(0, 40, size).astype(np.uint32)
    matrix = WaveletMatrix.from_ids(ids)
    assert (matrix.to_ids() == ids).all()
    assert [matrix.access(i) for i in range(size)] == ids.tolist()
    for token in (0, 3, 39, 99):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places)
        assert matrix.count(token, size // 3, size // 2) == sum(size // 3 <= x < size // 2 for x in places)
        assert [matrix.find(token, n) for n in range(len(places))] == places


def test_archives_give_back_all_pages(spark, folder):
    rows = [(3, "http://a/ b", "<p>é"), (1, None, "<p>é"), (2, "http://c", None), (4, "http://d", ""), (None, "x", "<p>é"), (5, "e", "y" * 99_999)]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = read_archives(archives).collect()
    assert not any(r.gap for r in found)
    assert sorted((rank(r.page_id), r.payload_bytes, r.refers_to) for r in found) == [
        (1, 5, None), (2, 0, None), (3, 5, 1), (4, 0, 2), (5, 99_999, None), (2**63 - 1, 5, 1),
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_records_after_damage_are_salvaged(compressed):
    records = [format_record(i, "u", prose(50).encode(), None, "2000-01-01T00:00:00Z") for i in range(5)]
    stored = [zlib.compress(r, wbits=31) for r in records] if compressed else records
    damaged = bytearray(b"".join(stored))
    start, end = len(stored[0]), len(stored[0]) + len(stored[1])
    damaged[end - 40 : end - 30] = b"\x00" * 10
    found = salvage(bytes(damaged))
    assert [r["head"]["x-page-id"] for r in found.records] == ["0", "2", "3", "4"]
    assert [gap[:2] for gap in found.gaps] == [(start, end)]
    assert len(salvage(bytes(damaged) + stored[0][:-20]).gaps) == 2
    assert salvage(b"").records == []


def test_documents_like_the_good_ones_are_drawn(spark):
    good = [(i, prose(80)) for i in range(600)]
    bad = [(i, re.sub(r"(\w+)", r"\1 ###", prose(80))) for i in range(600, 900)]
    documents = spark.createDataFrame([*good, *bad, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i < 600) for i in range(0, 900, 2)] + [(1, None)], "doc_id long, good boolean")
    model = fit_importance(documents, labels)
    drawn = {r.doc_id for r in resample(documents, model).select("document.doc_id").collect()}
    assert len(drawn & set(range(600))) >= 590 and not drawn & set(range(600, 900))
    nothing = fit_importance(documents, labels.limit(0))
    assert resample(documents, nothing).count() == documents.count()
    assert resample(documents.limit(0), nothing).count() == 0


def test_few_rejected_examples_are_enough(spark):
    # "grobzig" is a made-up insult, too rare for its absence from the good examples to tell anything
    texts = [(i, prose(40) + (" grobzig" if i % 20 == 0 else "")) for i in range(800)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 20 > 0) for i in range(800) if i % 40 == 0 or i % 10 == 1], "doc_id long, good boolean")
    drawn = {r.doc_id for r in resample(documents, fit_importance(documents, labels)).select("document.doc_id").collect()}
    assert drawn == {i for i in range(800) if i % 20}


def test_kth_largest_equals_sorting(spark):
    values = [RANDOM.gauss(0, 9) for _ in range(500)] + [3.0] * 50
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 77, 300, 550):
        assert kth_largest(frame, "x", k, few=10) == sorted(values, reverse=True)[k - 1]


def test_languages_of_held_out_pages(spark):
    # four made-up languages with letters of their own
    spoken = {lang: [f"{a}{b}{c}" for a in letters for b in "aeo" for c in letters] for lang, letters in {"en": "thwy", "de": "zfkp", "fr": "qujx", "es": "lmrn"}.items()}
    say = lambda lang: " ".join(RANDOM.choice(spoken[lang]) for _ in range(40))
    model = fit_languages(spark.createDataFrame([(lang, say(lang)) for lang in spoken for _ in range(20)] + [(None, "x"), ("en", None)], "lang string, text string"))
    pages = [(i, f"http://{lang}.example.org/{i}", f"<html lang='{lang}'><p>{say(lang)}</p>", lang) for i, lang in enumerate(list(spoken) * 10)]
    pages += [(90, "http://de.example.org/x", "", "de"), (91, "nonsense", f"<html lang='fr'>{say('en')}", "en")]
    odd = [(92, None, None, None), (None, "http://", "<html", None)]
    frame = spark.createDataFrame(pages + odd, "page_id long, url string, html string, host string")
    found = {r.page_id: r.lang for r in identify_languages(frame, model).collect()}
    assert len(found) == len(pages) + 2
    assert all(found[i] == lang for i, _, _, lang in pages)
    assert identify_languages(frame.limit(0), model).count() == 0
    unknown = identify_languages(frame, fit_languages(spark.createDataFrame([], "lang string, text string"))).collect()
    assert len(unknown) == len(found) and {(r.lang, r.probability) for r in unknown} == {(None, None)}
    assert {r.page_id: r.declared for r in unknown}[91] == "fr"


def test_empty_tables_give_empty_results(spark, folder, tokenizer_path):
    none = spark.createDataFrame([], "doc_id long, text string, page_id long, url string, html string")
    assert drop_repeated_lines(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert read_archives(write_archives(none, f"{folder}/pages")).count() == 0
    assert read_token_shards(write_token_shards(none, f"{folder}/tokens", tokenizer_path, end_id=2)).count() == 0


def test_neighbours_are_found_among_copies_and_odd_vectors(spark):
    points = np.random.default_rng(3).normal(size=(900, 16)).astype(np.float32).round(3)
    points[100:400] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (1003, [1.0]), (1004, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_size=200).collect()
    hits = total = 0
    for query in range(0, 900, 20):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(900), far)).tolist() if i != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(score - far[i]) < 1e-12 for _, i, score in own)
        hits, total = hits + len(set(best) & {i for _, i, _ in own}), total + 10
    assert hits / total >= 0.95
    assert len(found) == total
    assert nearest_neighbours(vectors.limit(0), vectors, k=3).count() == 0


@pytest.mark.parametrize("shard_size", [4000, 50])
def test_repeated_rows_take_no_places_among_neighbours(spark, shard_size):
    points = np.random.default_rng(5).normal(size=(200, 8)).round(3)
    points[20:40] = points[0]
    once = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    twice = once.union(once)
    found = nearest_neighbours(twice, twice.where("vec_id % 20 = 0"), k=10, shard_size=shard_size).collect()
    expected = []
    for query in range(0, 200, 20):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(200), far)).tolist() if i != query][:10]
        expected += [(query, rank, i) for rank, i in enumerate(best, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == expected


def test_queries_in_several_parts_find_the_same_and_meet_one_shard_at_a_time(spark, monkeypatch):
    points = np.random.default_rng(6).normal(size=(150, 8)).round(3)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "_QUERIES", 4)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=5, shard_size=50)
    plan = found._jdf.queryExecution().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan.replace("FlatMapCoGroupsInArrow", "")
    expected = []
    for query in range(0, 150, 10):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(150), far)).tolist() if i != query][:5]
        expected += [(query, rank, i) for rank, i in enumerate(best, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == expected


@pytest.mark.parametrize("query", [queries.repeated_lines, queries.benchmark_leaks])
def test_queries_cover_the_odd_tables(spark, data_root, query):
    assert query(spark, str(data_root / "odd")).count() > 0
