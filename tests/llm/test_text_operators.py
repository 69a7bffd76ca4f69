"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cashloom.llm import (
    decontaminate,
    hashing,
    jaccard,
    neighbours,
    packing,
    passages,
    personal_data,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from cashloom.llm.components import components
from cashloom.llm.hashing import mix
from cashloom.llm.tables import stored, text_session
from cashloom.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, node string"
ODD = [None, "", " ", "a", "one two three four", "é日本😀 x", "<|endoftext|>it's\x1cB\x85c", "word " * 3000]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(1)
    pool = [f"w{i}" for i in range(400)]
    return lambda n: [rng.choice(pool) for _ in range(n)]


def frame(spark, texts):
    """Texts with ids from 0, a null id, a repeated row and columns whose names clash with inner ones."""
    rows = [(i, t, "s", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "lost id", None, None)], SCHEMA)


def test_repeated_strings_match_brute_force(spark, words):
    rng = random.Random(2)
    shared = [" ".join(words(250)) for _ in range(3)]
    texts = [*ODD, *(" ".join(words(30)) + rng.choice(shared)[rng.randrange(400) :] for _ in range(20))]
    data = [(t or "").encode() for t in [*texts, texts[0], "lost id"]]
    places: dict[bytes, list] = {}
    for k, text in enumerate(data):
        for i in range(len(text) - 399):
            places.setdefault(text[i : i + 400], []).append((k, i))
    keep = [np.ones(len(t), bool) for t in data]
    for found in places.values():
        for k, i in found if len(found) > 1 else ():
            keep[k][i : i + 400] = False
    want = {k: bytes(np.frombuffer(t, np.uint8)[m]) for k, (t, m) in enumerate(zip(data, keep))}
    got = repeats.remove_repeats(frame(spark, texts), keep_first=False).collect()
    assert len(got) == len(data)
    assert all(bytes(r.kept) == want[r.doc_id] for r in got if r.doc_id is not None)


@pytest.mark.parametrize("group_rows", [4000, 2])
def test_first_copy_stays(spark, words, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    passage = " ".join(words(200))
    texts = [" ".join(words(20)) + passage, passage + " ".join(words(20)), " ".join(words(9)) + passage]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(rows).collect()}
    assert kept[0] == texts[0]
    assert passage not in kept[1] + kept[2]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = frame(spark, ODD)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    counts = token_counts.count_tokens(docs).collect()
    assert all(r.n_tokens == len(ids[r.doc_id]) for r in counts if r.doc_id is not None)
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path)
    read = token_files.read_token_files(spark, path).collect()
    assert len(read) == len(ODD) + 2
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 1] for r in read if r.doc_id is not None)
    starts = sorted((r.start, r.n_tokens) for r in token_files.token_digests(spark, path).collect())
    assert [s for s, _ in starts] == np.cumsum([0, *(n for _, n in starts[:-1])]).tolist()


def test_words_with_equal_hashes_keep_their_own_tokens():
    import numpy as np
    from tokenizers import Tokenizer

    from cashloom.llm.hashing import range_hashes
    from cashloom.llm.tokens import WordTokenizer, tokenizer_path

    # Letters by the parity of the bits of their position: swapping both letters keeps the hash.
    parity = [bin(k).count("1") % 2 for k in range(2048)]
    one, two = ("".join(pair[b] for b in parity) for pair in ("ab", "ba"))
    data = np.frombuffer((one + two).encode(), np.uint8)
    assert len(set(range_hashes(data, np.array([0, 2048]), np.array([2048, 4096])).tolist())) == 1
    library, ours = Tokenizer.from_file(tokenizer_path()), WordTokenizer(tokenizer_path())
    for texts in ([f"x {one} {two} {two}"], [two, one, "", two]):
        blob = [t.encode() for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in blob])))
        ids, at = ours.encode(np.frombuffer(b"".join(blob), np.uint8), offsets)
        for text, start, end in zip(texts, at, at[1:]):
            assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids


def test_numbers_of_every_width_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert token_files.unpack_numbers(*token_files.pack_numbers(numbers), len(numbers)).tolist() == numbers.tolist()


def test_packing_fills_sequences_without_gaps(spark, words):
    texts = [*ODD, *(" ".join(words(n)) for n in range(5, 200, 7))]
    rows = packing.pack_documents(frame(spark, texts), capacity=256).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-total // 256) + 1


def test_similar_groups_match_brute_force(spark, words):
    rng = random.Random(5)
    base, texts = words(60), list(ODD)
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randrange(5)):
            own[rng.randrange(60)] = "changed"
        texts.append(" ".join(own))
    texts += [" ".join(base[:12] + words(rng.randrange(1, 80))) for _ in range(40)]

    def shingle_set(text):
        own = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = jaccard.similar_groups(frame(spark, texts)).filter("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def test_unrelated_texts_with_one_id_both_stay(spark, words):
    first, second = " ".join(words(40)), " ".join(words(40))
    rows = [(1, first), (1, second), (1, second), (2, first + " more"), (3, ""), (None, first)]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (1, second), (3, ""), (None, first)], key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 130)}}


def test_shared_passages_are_found_and_clean_texts_left_alone(spark, words):
    passage = [f"p{i}" for i in range(60)]
    changed = [*passage[:30], "other", *passage[31:]]
    texts = [" ".join(f"t{k}x{i}" for i in range(90)) for k in range(8)]
    texts[2] += " " + " ".join(passage)
    texts[5] = " ".join(passage) + " " + texts[5]
    texts[6] += " " + " ".join(changed)
    found = passages.shared_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(5, 2), (6, 2)}
    assert {(r.begin_word, r.end_word) for r in found if r.doc_id == 5} == {(0, 60)}


def shingle_hashes(text):
    return hashing.shingles(hashing.words(np.frombuffer(text.encode(), np.uint8))[2])


def test_a_changed_word_anywhere_leaves_the_passage_whole():
    passage = [f"p{i}" for i in range(60)]
    other = shingle_hashes(" ".join(["x y z", *passage, "u v w"]))
    for k in range(60):
        own = shingle_hashes(" ".join(["a b c", *passage[:k], "changed", *passage[k + 1 :], "d e f"]))
        found = passages.compare_passages(own, other, 46, 0.8)
        # Near an end, the part without the changed word may be all that both have.
        assert len(found) == 1 and found[0][1] - found[0][0] >= 51, k


def test_exact_passages_are_found_beside_other_common_text():
    first, second, line = ([f"{c}{i}" for i in range(n)] for c, n in (("p", 104), ("q", 70), ("l", 9)))
    own = [*first, *(f"a{i}" for i in range(16)), *line, *(f"b{i}" for i in range(30)), *second]
    other = [*second, *(f"c{i}" for i in range(30)), *first, *(f"d{i}" for i in range(16)), *line]
    found = passages.compare_passages(shingle_hashes(" ".join(own)), shingle_hashes(" ".join(other)), 46, 0.8)
    assert {(begin, end, score) for begin, end, _, _, score in found} == {(0, 100, 1.0), (159, 225, 1.0)}


def test_passages_unlike_the_first_document_meet_the_others(spark):
    passage = [f"p{i}" for i in range(120)]
    # The first document has only parts of the passage, each too short to be reported.
    texts = [" ".join(" ".join([*passage[i : i + 30], *(f"v{i}x{j}" for j in range(60))]) for i in range(0, 120, 30))]
    texts += [" ".join([*(f"t{k}x{i}" for i in range(60)), *passage, *(f"u{k}x{i}" for i in range(60))]) for k in (1, 2)]
    found = passages.shared_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.other_id, r.begin_word, r.end_word) for r in found} == {(2, 1, 60, 180)}


def test_benchmark_items_are_found_with_edits(spark, words):
    items = [" ".join(words(40)) for _ in range(6)]
    texts = [" ".join(words(50)) for _ in range(8)]
    texts[1] += " " + items[0] + " end"
    texts[3] = items[2].upper().replace(" ", "\n") + texts[3]
    texts[4] += items[3].replace("1", "", 3)
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.benchmark_leaks(frame(spark, [*texts, *ODD]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 0, 0), (3, 2, 0), (4, 3, 3)}
    left = decontaminate.without_leaks(frame(spark, texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {0, 2, 5, 6, 7, None}


def test_items_cut_off_at_the_border_of_a_document_are_found(words):
    item, before, after = (" ".join(words(n)) for n in (50, 40, 40))
    index = decontaminate.ItemIndex([(7, item)], 0.8)
    texts = [before + " " + item[:-15], after, before, item[15:] + " " + after, item, item[12:]]
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    found = index.search(np.concatenate(data), np.cumsum([0, *map(len, data)]))
    assert [(row, edits) for _, row, _, _, edits in found] == [(0, 15), (3, 15), (4, 0), (5, 12)]


def test_copies_at_the_edit_limit_and_long_items_edited_at_the_start_are_found(words):
    short, long = "".join(words(40))[:50], " ".join(words(1500))
    # One edit in each of the first 320 groups of nine characters leaves no seed there.
    edited = "".join("#" + long[i + 1 : i + 9] for i in range(0, 2880, 9)) + long[2880:]
    indexes = decontaminate.item_indexes([(0, short), (1, long)], 0.8)
    texts = [np.frombuffer(t.encode(), np.uint8) for t in (short[:40], edited)]
    found = [index.search(t, np.array([0, len(t)])) for index, t in zip(indexes, texts)]
    assert [[row[4] for row in rows] for rows in found] == [[10], [320]]


def test_strict_spans_and_masking(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.org, 10.0.0.255 or 300.1.1.1; card 4111 1111 1111 1111 call +1 (202) 555-0100."
    docs = frame(spark, [text, *ODD])
    row = personal_data.find_personal_data(docs).filter("doc_id = 0").select("base").first()
    kinds = [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in row.base]
    assert kinds == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")
    ]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "é mail <email>, <ip> or 300.1.1.1; card <card> call <phone>."
    assert [masked[i + 1] for i in range(len(ODD))] == ODD


def test_toxic_words_are_learned(spark, words):
    rng = random.Random(8)
    rows = [(i, " ".join([*words(60), *(["vilest"] * (i % 3 == 0)), *words(rng.randrange(40))])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model).filter(toxicity.held_out()).collect()
    right = [(r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in scored]
    assert np.mean(right) > 0.95
    assert toxicity.score_toxicity(frame(spark, ODD), model).filter("toxicity between 0 and 1").count() == len(ODD) + 2


def test_toxicity_follows_the_share_of_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC_TEXTS", 20)
    monkeypatch.setattr(toxicity, "CLEAN_TEXTS", 40)
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("the same words in every text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs.limit(1), toxicity.toxicity_model(docs, labels)).first()
    assert abs(scored.toxicity - 0.1) < 0.03


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(3).standard_normal((600, 16))
    points[7] = points[8]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (None, [1.0] * 16)]
    rows = [*((i, p.tolist()) for i, p in enumerate(points)), *odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(distance)[:10].tolist()))
    assert len(got) == 120 and hits >= 108


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        repeats.remove_repeats(docs),
        token_counts.count_tokens(docs),
        token_files.read_token_files(spark, path),
        packing.pack_documents(docs),
        jaccard.similar_groups(docs),
        passages.shared_passages(docs),
        decontaminate.benchmark_leaks(docs, benchmark),
        personal_data.find_personal_data(docs),
        toxicity.score_toxicity(docs, toxicity.toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))),
        neighbours.nearest(vectors, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_regions_inside_another_of_the_same_key_are_left_out():
    keys, low, high = np.random.default_rng(5).integers(0, 9, (3, 400)).astype(np.int64)
    high += low
    regions = list(zip(keys.tolist(), low.tolist(), high.tolist()))
    widest = {
        (k, a, b) for k, a, b in regions if not any(k == l and c <= a and b <= d and (a, b) != (c, d) for l, c, d in regions)
    }
    kept = [regions[i] for i in np.flatnonzero(passages.outermost(keys, low, high))]
    assert sorted(kept) == sorted(widest)
    assert not len(passages.outermost(keys[:0], low[:0], high[:0]))


def test_a_repeated_phrase_gives_one_region_for_its_minima():
    own = np.tile(shingle_hashes(" ".join(f"p{i}" for i in range(30))), 40)
    found = [passages.compact_windows(mix(own + np.uint64(k)), 46) for k in (1, 2)]
    at, low, high = (np.concatenate(x) for x in zip(*found))
    function = np.repeat([0, 1], [len(x[0]) for x in found])
    value = np.where(function == 0, *(mix(own + np.uint64(k))[at].view(np.int64) for k in (1, 2)))
    every = np.ones(len(at), bool)
    names = ["value", "function", "at", "low", "high", "unmatched", "wanted"]
    windows = pa.StructArray.from_arrays([pa.array(x) for x in (value, function, at, low, high, every, every)], names)
    rows = [pa.array([1]), pa.array([1]), pa.ListArray.from_arrays([0, len(at)], windows)]
    batch = pa.RecordBatch.from_arrays(rows, ["doc_key", "doc_id", "own"])
    (regions,) = passages._two_minima(46)(iter([batch]))
    assert len(at) > 50
    assert regions.num_rows == 1


def test_common_places_are_counted_for_each_pair_of_its_own():
    parts = [np.array(x, np.uint64) for x in ([1, 2, 2, 3], [], [7, 8], [5])]
    others = [np.array(x, np.uint64) for x in ([2, 3, 9], [1], [1, 2, 5], [5, 5])]
    assert passages.common_places(parts, others).tolist() == [3, 0, 0, 1]


def test_shuffle_files_go_when_their_step_is_stored(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return set(re.findall(r"shuffle_(\d+)_", blocks.getAllFiles().mkString(" ")))

    before = shuffles()
    stored(text_session(spark).range(1000).groupBy(F.col("id") % 7).count(), "counts")
    ends = time.time() + 20
    while shuffles() - before and time.time() < ends:
        time.sleep(0.1)
    assert not shuffles() - before
