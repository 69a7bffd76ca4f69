"""Cutting CSV text into records and fields, against Python's csv module; the texts are made up for the test."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from cashloom.operators.csv_ingest import csv_ingest, rejected_files
from cashloom.sources.csv_text import fields, records

NAMES = ["Date", "Merchant", "Category", "Account", "Original Statement", "Notes", "Amount", "Tags"]
ROW = {
    "Date": "2026-01-03", "Merchant": 'Café "Uno", Inc ', "Category": "Dining", "Account": "Card",
    "Original Statement": " S 1", "Notes": "two\r\nlines,\n\nand more", "Amount": "-12.75", "Tags": "",
}
FILE = "csv_id long, household_id long, file_path string, file_name string, content string"


def written(header, rows, quoting, end):
    out = io.StringIO()
    writer = csv.writer(out, quoting=quoting, lineterminator=end)
    writer.writerow(header)
    writer.writerows([[r.get(name, "x") for name in header] for r in rows])
    return out.getvalue()


def test_records_and_fields_match_the_csv_module(spark):
    rng = random.Random(3)
    pieces = ["a", "b c", ",", '"', "\n", "\r\n", "é日本", " ", "''", "1.50"]
    tables, texts = [], []
    for k in range(60):
        width = rng.randrange(2, 6)
        table = [["".join(rng.choices(pieces, k=rng.randrange(4))) for _ in range(width)] for _ in range(rng.randrange(1, 7))]
        out = io.StringIO()
        csv.writer(out, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        tables.append(table)
        texts.append(("﻿" if k % 3 == 0 else "") + out.getvalue().rstrip("\n" if k % 2 else ""))
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = df.select("id", F.transform(records(F.col("text")), fields).alias("rows")).collect()
    assert [r.rows for r in sorted(got)] == tables


def test_order_width_and_quoting_of_columns_change_nothing(spark):
    plain = [n for n in NAMES if n != "Tags"]
    wide = ["", *[f"Extra {i}" for i in range(40)], *reversed(plain), ""]
    rows = [ROW, ROW | {"Amount": "(5.00)", "Date": "soon"}]
    texts = [
        written(plain, rows, csv.QUOTE_MINIMAL, "\n"),
        "﻿" + written(wide, rows, csv.QUOTE_ALL, "\r\n"),
        "\n\n" + written(plain, rows, csv.QUOTE_MINIMAL, "\r\n").rstrip("\r\n"),
    ]
    files = [(i, 7, f"/landing/7/t{i}.csv", f"t{i}.CSV" if i else "t.csv", t) for i, t in enumerate(texts)]
    files += [(8, 7, "/landing/7/t.csv.part", "t.csv.part", texts[0][:90]), (9, 7, "p", "page.csv", "<html>\n<body>sign in</body>")]
    files += [(10, 7, "p", "empty.csv", ""), (11, 7, "p", "header.csv", ",".join(NAMES))]
    files = spark.createDataFrame(files, FILE)
    got: dict[int, list] = {}
    for r in csv_ingest(files).orderBy("csv_id", "record_no").collect():
        got.setdefault(r.csv_id, []).append(tuple(r)[2:])
    assert set(got) == {0, 1, 2} and got[0] == got[1] == got[2]
    first, second = got[0]
    assert first[0] == 1 and first[2:8] == ('Café "Uno", Inc ', "Dining", "Card", " S 1", "two\r\nlines,\n\nand more", None)
    assert first[-1] is True and second[-1] is False
    rejected = {r.csv_id: r.missing_columns for r in rejected_files(files).collect()}
    assert rejected == {9: ["Date", "Merchant", "Category", "Account", "Amount"], 10: ["Date", "Merchant", "Category", "Account", "Amount"]}


def test_very_long_fields_and_files(spark):
    note = 'word ""quoted"", ' * 60_000
    text = "Date,Merchant,Category,Account,Amount,Notes\n" + f'2026-01-01,Shop,Food,Card,-1,"{note}"\n' + "2026-01-01,Shop,Food,Card,-1,\n" * 30_000
    files = spark.createDataFrame([(1, 7, "p", "t.csv", text)], FILE)
    rows = csv_ingest(files)
    assert rows.count() == 30_001
    assert rows.where("record_no = 1").first().notes == note.replace('""', '"')
