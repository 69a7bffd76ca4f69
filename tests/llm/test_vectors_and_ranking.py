"""Language prediction, vector codes and ranked search on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cashloom.llm import codes, language, ranking

WORDS = {
    "en": "the and of with house water this that have from their would there which",
    "de": "der und die nicht haus wasser diese schon über müssen für straße einen nach",
    "fr": "le et les avec maison eau cette déjà être où garçon leur dans après",
}


def known(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 != 2


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        lang = rng.choice(list(WORDS))
        text = " ".join(rng.choices(WORDS[lang].split(), k=rng.choice([6, 30, 200])))
        rows.append((i, text.upper() if i % 5 == 0 else text, lang, "score"))
    odd = [(900, None, "en", "s"), (901, "", None, "s"), (902, "12 34 !? 😀", "de", "s"), (903, "der " * 50_000, None, None)]
    odd += [(904, "the", "en", "s"), rows[0]]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, score string")
    found = language.predict_languages(docs, language.language_model(docs)).collect()
    assert len(found) == len(rows) + len(odd)
    got = {r.doc_id: r for r in found}
    unseen = [(i, lang) for i, _, lang, _ in rows if not known(i)]
    right = [got[i].lang_pred == lang for i, lang in unseen]
    assert len(unseen) > 50 and np.mean(right) >= 0.95
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 and not (r.accepted and r.lang_pred == "und") for r in found)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.predict_languages(docs, language.language_model(docs)).collect()} == {"und"}
    empty = docs.limit(0)
    assert language.predict_languages(empty, language.language_model(empty)).count() == 0


def plain_codes(rows: list[tuple[int, list[float]]]) -> tuple[dict[int, list], np.ndarray]:
    """Codes and codebooks worked out one part at a time."""
    rows = sorted(rows)
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // 8
    out, books = {i: [] for i, _ in rows}, []
    for part in range(8):
        points = {i: v[part * width : (part + 1) * width] for i, v in whole.items()}
        book = [list(points[i]) for i in list(points)[:16]]

        def best(p: list[int]) -> tuple[int, int]:
            return min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book))

        for _ in range(6):
            own: dict[int, list] = {}
            for p in points.values():
                own.setdefault(best(p)[1], []).append(p)
            for k, members in own.items():
                book[k] = [sum(column) // len(members) for column in zip(*members)]
        for i, p in points.items():
            out[i].append(best(p))
        books.append(book)
    return out, np.array(books)


@pytest.mark.parametrize("cell_rows", [50_000, 100])
def test_vector_codes_match_plain_rounds(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(codes, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(6)
    rows = [(int(i), (rng.standard_normal(16) * rng.choice([0.1, 1])).tolist()) for i in rng.permutation(150) + 3]
    # A third of all rows share one vector.
    rows += [(1000 + i, rows[0][1]) for i in range(70)]
    want, books = plain_codes(rows)
    bad = [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [1.0] * 8]
    labels = [(i, v, i % 3 or None, "c") for i, v in rows] + [(5000 + i, v, 1, "c") for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(labels, "vec_id long, embedding array<double>, label int, code string")
    usable = codes.usable_vectors(vectors)
    found = codes.fit_codebooks(usable)
    assert np.array_equal(found, books)
    got = codes.with_label_error(codes.encode(usable, found)).collect()
    assert {r.vec_id: r.code for r in got} == {i: [k for _, k in parts] for i, parts in want.items()}
    errors = {i: sum(d for d, _ in parts) for i, parts in want.items()}
    assert {r.vec_id: r.error for r in got} == errors
    sums = Counter()
    for i, error in errors.items():
        sums[i % 3 or None] += error
    assert all(r.label_error == sums[r.label] for r in got) and len(got) == len(rows)


def test_codes_of_few_huge_and_no_vectors(spark):
    rows = [(1, [1e300] * 8), (2, [-1e300] * 8), (2, [0.0] * 8)]
    vectors = codes.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = codes.fit_codebooks(vectors)
    assert found.shape == (8, 2, 1)
    assert codes.encode(vectors, found).count() == 3
    none = codes.usable_vectors(vectors.limit(0))
    assert codes.encode(none, codes.fit_codebooks(none)).count() == 0
    assert codes.fingerprint(np.array([[1, -2]])) == hashlib.sha256(b"1,-2").hexdigest()


def plain_ranking(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]]) -> list[tuple]:
    """Every document scored for every item, term by term."""

    def terms(text: str | None) -> list[str]:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
            )
            scored += [(-score, doc)] if score > 0 else []
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    return out


def test_ranking_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PASS_ITEMS", 4)
    monkeypatch.setattr(ranking, "PIECE", 40)
    monkeypatch.setattr(ranking, "TILE_TERMS", 7)
    rng = random.Random(8)
    pool = [f"w{i}" for i in range(40)] + ["Émile", "x_y", "日本", "A-B"]
    docs = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 60)))) for i in range(120)]
    # Equal texts tie at the border of the first ten.
    docs += [(200 + i, docs[3][1]) for i in range(25)] + [(300, None), (301, ""), (302, "word " * 40_000)]
    items = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 9)))) for i in range(9)]
    items += [(20, None), (21, "absent"), (22, docs[3][1]), (23, "w1 " * 5000)]
    frames = [
        spark.createDataFrame([(*r, 1, "s") for r in docs], "doc_id long, text string, rank int, score string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ]
    got = sorted(tuple(r) for r in ranking.rank_documents(*frames).collect())
    assert got == sorted(plain_ranking(docs, items))
    assert ranking.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert ranking.rank_documents(frames[0], frames[1].limit(0)).count() == 0


def test_tiles_keep_partial_sums_exact():
    usual = np.array([[5, 0, 7], [26_000, 3, 1]])
    assert all(w.dtype == float and w.sum(axis=1).max() * ranking.MOST_IMPACT < 2**53 for _, w in ranking.weight_tiles(usual))
    (_, tile), = ranking.weight_tiles(np.array([[10**11, 1]]))
    assert tile.dtype == np.int64
