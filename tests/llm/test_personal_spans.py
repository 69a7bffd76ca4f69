"""Strict personal-data spans against a plain version; all addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from cashloom.llm import jobs, personal_data
from cashloom.session import new_work_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    return sorted(
        (m.start(), k, kind, m.end())
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m.group())
    )


def test_counts_and_spans_match_plain_search(spark):
    rng = random.Random(9)
    pieces = ["a@b.co", "x.y+z@mail-1.example.org", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "é日本😀"]
    pieces += ["4111-1111-1111-1112", "+44 20 7946 0958", "+1 (555) 010-9999", "+1", "@", ".", "7", "word", "a@b", "0012.1.1.01"]
    texts = ["".join(p + rng.choice(["", " ", ", ", "\n"]) for p in rng.choices(pieces, k=rng.randrange(12))) for _ in range(300)]
    texts += ["a@b.co 10.0.0.1, " * 1500, None, "", "call +44 20 7946 0958 or a@b.co, c@d.org"]
    path = new_work_dir(spark, "personal-texts")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    for row in jobs.personal_spans(spark, path).collect():
        want = plain_spans(texts[row.doc_id])
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s[2] == kind for s in want) for kind in PATTERNS]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) - {""} <= set(row.spans.split(","))


def test_very_long_runs_and_clashing_names(spark):
    texts = ["1" * 200_000, "a@b" + ".c" * 100_000, "1." * 100_000, "+" + "1 " * 100_000, "1 " * 100_000, "a@b.co"]
    rows = [(i, t, "base", "spans", "candidates", "row") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string, spans string, candidates string, row string")
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[5].asDict() == {
        "doc_id": 5, "text": "<email>", "base": "base", "spans": "spans", "candidates": "candidates", "row": "row"
    }
    assert masked[1].text == "<email>"
    found = personal_data.find_personal_data(docs)
    assert found.filter("candidates = 'candidates' and size(base) > 0").count() >= 2
