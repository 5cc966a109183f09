"""Typing of uploaded text rows, validation reasons and CSV round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from tillroll.operators import cleaning, rfm
from tillroll.sources import csv_io, landed
from tillroll.sources.tables import LANDED_LINES_SCHEMA

# Made-up uploaded rows, one per typing case.
ROWS = [
    ("f.csv", 2, "1", "A", "MUG", "12", "1/26/2023 8:47", "2.55", "17850", "UK"),
    ("f.csv", 3, "2", "A", "MUG", " 6", "2024-05-16 16:18:00", "1.50", "12345.0", "UK"),
    ("f.csv", 4, "3", "A", "MUG", "twelve", "1/26/2023 8:47", "2.55", "1", "UK"),
    ("f.csv", 5, "4", "A", "MUG", "12.0", "1/26/2023 8:47", "2.55", "1", "UK"),
    ("f.csv", 6, "5", "A", "MUG", "3", "2/30/2024 10:00", "2.55", "1", "UK"),
    ("f.csv", 7, "6", "A", "MUG", "3", "19.02.2024 11:59", "2.55", "1", "UK"),
    ("f.csv", 8, "7", "A", "MUG", "3", "1/26/2023 8:47", "1,25", "1", "UK"),
    ("f.csv", 9, "8", "A", "MUG", "3", "1/26/2023 8:47", "£2.55", "1", "UK"),
    ("f.csv", 10, "NA", "", "n/a", "NaN", "", "NULL", "nan", "UK"),
    ("f.csv", 11, "1", "A", "MUG", "12", "1/26/2023 8:47", "2.55", "17850", "UK"),
    ("f.csv", 11, "1", "A", "MUG", "12", "1/26/2023 8:47", "2.55", "17850", "UK"),
    ("f.csv", 11, "1", "A", "MUG", "12", "1/26/2023 8:47", "2.55", "17850", "UK"),
]


def test_validation_reasons(spark):
    got = landed.validate_landed(spark.createDataFrame(ROWS, LANDED_LINES_SCHEMA)).collect()
    by_line = {}
    for r in got:
        by_line.setdefault(r["line_no"], []).append(r)
    assert by_line[2][0]["reason"] is None
    assert by_line[2][0]["invoice_ts"] == dt.datetime(2023, 1, 26, 8, 47)
    assert by_line[3][0]["quantity"] == 6 and by_line[3][0]["customer_id"] == "12345.0"
    assert [by_line[n][0]["reason"] for n in (4, 5, 6, 7, 8, 9, 10)] == [
        "bad_quantity", "bad_quantity", "bad_date", "bad_date", "bad_price", "bad_price", "bad_quantity"]
    assert by_line[10][0]["invoice_no"] is None and by_line[10][0]["stock_code"] is None
    assert sorted(r["reason"] or "" for r in by_line[11]) == ["", "repeat", "repeat"]
    assert len(got) == len(ROWS)


def test_copies_are_numbered(spark):
    df = spark.createDataFrame([("x", 1)] * 25, "a string, b int")
    numbered = landed.number_copies(df)
    assert sorted(r["copy_no"] for r in numbered.collect()) == list(range(1, 26))


def test_upload_round_trip(spark, tmp_path):
    # Made-up upload with quotes, commas and accents, written as Latin-1.
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '536365,85123A,"WHITE HANGING HEART, T-LIGHT",6,12/1/2010 8:26,2.55,17850,United Kingdom\n'
        '536366,22633,"SIGN ""HOME"" CAFÉ",6,2010-12-01 08:28:00,1.85,,France\n'
        "536367,84879,CRÈME MUG,twelve,12/1/2010 8:34,NA,13047,United Kingdom\n"
    )
    (tmp_path / "upload_a.csv").write_bytes(text.encode("latin-1"))
    rows = sorted(csv_io.read_order_csv(spark, str(tmp_path)).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [2, 3, 4]
    assert rows[0]["file_name"] == "upload_a.csv"
    assert rows[0]["description"] == "WHITE HANGING HEART, T-LIGHT"
    assert rows[1]["description"] == 'SIGN "HOME" CAFÉ' and rows[1]["customer_id"] is None
    assert rows[1]["invoice_ts"] == dt.datetime(2010, 12, 1, 8, 28)
    assert rows[2]["quantity"] is None and rows[2]["unit_price"] is None
    assert rows[2]["description"] == "CRÈME MUG"


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 'say "hi"', 1.5), ("line\nbreak", " x ", 2.0), ("", None, None), ("United Kingdom ", "", 0.0)],
                               "k string, v string, n double")
    path = str(tmp_path / "report")
    csv_io.write_csv_report(df, path, single_file=True)
    back = csv_io.read_csv_report(spark, path, df.schema)
    assert set(map(tuple, back.collect())) == set(map(tuple, df.collect()))


def test_columns_match_by_name_and_reach_the_analysis(spark, tmp_path):
    # Made-up upload with columns in another order, one of them unknown.
    head = "Country, InvoiceNo ,StockCode,Channel,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
    rows = "".join(f"France,{n},A{n % 3},web,MUG,{n},12/{n}/2010 8:26,2.5,C{n % 5}\n" for n in range(1, 21))
    (tmp_path / "orders.csv").write_text(head + rows)
    lines = csv_io.read_order_csv(spark, str(tmp_path))
    assert {(r.country, r.stock_code) for r in lines.collect()} == {("France", f"A{k}") for k in range(3)}
    clean = cleaning.clean_transactions(lines)
    assert {"file_name", "line_no"} <= set(clean.columns)
    assert rfm.segment_revenue(rfm.rfm_table(clean)).agg({"customers": "sum"}).first()[0] == 5


def test_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("InvoiceNo,StockCode\n1,A\n")
    with pytest.raises(Exception, match="no column Description"):
        csv_io.read_order_csv(spark, str(tmp_path)).collect()


def test_records_match_a_csv_parser_in_any_split(spark, tmp_path):
    # Made-up uploads: line breaks, quotes and commas inside fields, a quote inside plain text, blank lines.
    rng = random.Random(4)
    bits = ["MUG", 'SAY ""HI""', "a,b", "two\nlines", "\r\n", "\n", "\n\nthree", "É", ""]
    want = {}
    for n in range(3):
        names = [*csv_io.UPLOAD_HEADER, "Channel", "amount"][::-1 if n == 1 else 1]
        rows = []
        for i in range(300):
            text = "".join(rng.choice(bits) for _ in range(rng.randrange(6)))
            row = {"InvoiceNo": str(i), "StockCode": '7" PLATE', "Description": f'"{text}"', "Quantity": "1", "InvoiceDate": "12/1/2010 8:26",
                   "UnitPrice": "2.5", "CustomerID": "1", "Country": "France", "Channel": "web", "amount": "x"}
            rows.append(",".join(row[h] for h in names) + ("\n" if i % 50 == 0 else ""))
        end = "\r\n" if n == 2 else "\n"
        text = end.join([",".join(f" {h}\t" for h in names), *rows, ""])
        (tmp_path / f"f{n}.csv").write_bytes(text.encode("latin-1"))
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        want |= {(f"f{n}.csv", k): dict(zip(names, r, strict=True)) for k, r in enumerate(records[1:], 2)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "5000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = csv_io.read_order_csv(spark, str(tmp_path)).collect()
            assert {(r.file_name, r.line_no): (r.invoice_no, r.stock_code, r.description, r.Channel, r.amount_given) for r in got} == {
                k: (v["InvoiceNo"], v["StockCode"], v["Description"] or None, v["Channel"], v["amount"]) for k, v in want.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
