"""Product CSV files: quotes, column order, bad records, and appends to the encoded catalogue."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from atelier.plans import catalog
from atelier.sources.csv_files import PRODUCT_COLUMNS, parse_files, read_files

COLUMNS = list(PRODUCT_COLUMNS)
# Made-up products
PLAIN = ["7", "Men", "Adults-Men", "Shirts", "Blue", "Fall", "Casual", "2012", "Acme", "9.5", "{}", "Shop"]
ODD = ["8", ' "Men" ', "Adults,Men", "a\nb", "c\r\nd", "", "NA", "2013", '"', "10", ",", "\n"]


def _text(rows, order=COLUMNS, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end, quoting=quoting)
    writer.writerow(order)
    writer.writerows([[row[COLUMNS.index(c)] for c in order] for row in rows])
    return out.getvalue()


def _parsed(spark, texts, tokens=("NA", "")):
    files = spark.createDataFrame(list(enumerate(texts)), "file_no long, content string")
    missing = spark.createDataFrame([(t,) for t in tokens], "token string")
    return {(r.file_no, r.record_no): tuple(r)[2:] for r in parse_files(files, missing).collect()}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_text_is_kept_exactly_in_any_column_order(spark, end, quoting):
    shuffled = random.Random(1).sample(COLUMNS, len(COLUMNS))
    got = _parsed(spark, [_text([PLAIN, ODD], end=end, quoting=quoting), _text([PLAIN, ODD], shuffled, end, quoting)])
    plain = (None, 7, "Men", "Adults-Men", "Shirts", "Blue", "Fall", "Casual", 2012, "Acme", 9.5, "{}", "Shop")
    odd = (None, 8, ' "Men" ', "Adults,Men", "a\nb", "c\r\nd", None, None, 2013, '"', 10.0, ",", "\n")
    assert got == {(0, 1): plain, (0, 2): odd, (1, 1): plain, (1, 2): odd}


def test_bad_records_have_a_reason_and_keep_their_number(spark):
    records = ["1,2,3", "x1,b,1", "", "2.5,b,1", "3,b", "4,b,1e", "NA,NA,NA", "5\n", '6,"b', "c\",2"]
    text = "sku,gender,price\n" + "\n".join(records)
    got = {n: row[:3] + (row[10],) for (_, n), row in _parsed(spark, [text, "", None, "sku\n"]).items()}
    assert got == {
        1: (None, 1, "2", 3.0), 2: ("bad_sku", None, "b", 1.0), 3: ("bad_sku", None, "b", 1.0), 4: (None, 3, "b", None),
        5: ("bad_price", 4, "b", None), 6: (None, None, None, None), 7: (None, 5, None, None), 8: (None, 6, "b\nc", 2.0)}
    assert _parsed(spark, ["sku\n1,2"])[0, 1][0] == "too_many_fields"


def test_files_are_numbered_by_name(spark, workdir):
    for name, text in (("b.csv", "sku\n2"), ("a.csv", "sku\n1")):
        with open(os.path.join(workdir, name), "w") as file:
            file.write(text)
    assert sorted(map(tuple, read_files(spark, workdir).collect())) == [(1, "sku\n1"), (2, "sku\n2")]


@pytest.fixture
def tables(spark, workdir):
    old = [[str(i), g, "Adults", "Shirts", "Blue", "Fall", "Casual", "2012", b, p, "{}", "Shop"]
           for i, (g, b, p) in enumerate([("Men", "Bee", "5"), ("Women", "Ant", "7"), ("Men", "Cow", "5"), ("", "Cow", "5")])]
    row = lambda r: [PRODUCT_COLUMNS[c] == "string" and v or {"long": int, "int": int, "double": float}.get(
        PRODUCT_COLUMNS[c], str)(v) for c, v in zip(COLUMNS, r)]
    schema = ", ".join(f"{c} {t}" for c, t in PRODUCT_COLUMNS.items())
    spark.createDataFrame([[i, *row(r)] for i, r in enumerate(old)], f"line_no long, {schema}").write.parquet(
        f"{workdir}/catalog_raw.parquet")
    new = [[*PLAIN[:1], "Boys", *PLAIN[2:8], b, p, "{}", "Shop"] for b, p in (("Dog", "7"), ("Ant", "6"), ("Cat", "1"), ("NA", "2"))]
    spark.createDataFrame([(2, _text(new[2:])), (1, _text(new[:2]))], "file_no long, content string").write.parquet(
        f"{workdir}/catalog_csv.parquet")
    spark.createDataFrame([("NA",), ("",)], "token string").write.parquet(f"{workdir}/missing_tokens.parquet")
    return workdir


def test_new_products_continue_ids_and_codes(spark, tables):
    for _ in range(2):   # the second run finds all done
        got = catalog.catalog_append_products(spark, tables, f"{tables}/out").collect()
        # brands: Ant 0, Bee 1, Cow 2, then Cat 3, Dog 4; prices: 5, 7, then 1, 6; Boys comes after Men and Women
        assert sorted((r.ItemID, r.gender, r.brandName, r.price) for r in got) == [(4, 2, 4, 1), (5, 2, 0, 3), (6, 2, 3, 2)]
    lines = spark.read.text(f"{tables}/out/stored/*").union(spark.read.text(f"{tables}/out/appended/*"))
    assert lines.count() == 6


def test_the_encoded_catalogue_reads_back(spark, tables):
    got = {r.column: tuple(r)[1:] for r in catalog.catalog_encoded_roundtrip(spark, tables).collect()}
    assert len(got) == 8 and got["brandName"] == (3, 3, 0, 0, 0, 3) and got["price"] == (3, 3, 0, 0, 0, 1)


def test_deviations_are_counted_and_written(spark, workdir):
    from atelier.sources.item_records import parse_item_lines
    ones = lambda i: (i, *[1] * 8)
    prepared = spark.createDataFrame([ones(1), ones(2), ones(3)], "ItemID long, " + ", ".join(f"{c} long" for c in catalog.FEATURES))
    line = lambda i, **other: str({"ItemID": i, **{c: 1 for c in catalog.FEATURES}, **other}).replace("'", '"')
    back = spark.createDataFrame([(1, line(1)), (2, line(2, gender=5)), (3, "{"), (4, line(9))], "line_no long, line string")
    report = catalog.roundtrip_report(prepared, parse_item_lines(back), workdir)
    got = {r.column: tuple(r)[1:] for r in report.collect()}
    assert got["gender"] == (3, 1, 1, 1, 1, 7) and got["year"] == (3, 2, 0, 1, 1, 3)
    assert spark.read.parquet(f"{workdir}/deviations").count() == 1 + 8 + 8
    assert [r.reason for r in spark.read.parquet(f"{workdir}/unreadable").collect()] == ["malformed"]


def test_a_long_token_list_is_joined(spark, monkeypatch):
    from atelier.operators import encoding
    monkeypatch.setattr(encoding, "LISTED_TOKENS", 1)
    df = spark.createDataFrame([("NA", 1), ("a", 2), (None, 3), ("na", 4)], "s string, n int")
    tokens = spark.createDataFrame([("NA",), ("NA",), ("x",), (None,)], "token string")
    got = sorted(map(tuple, encoding.null_tokens(df, tokens).collect()), key=lambda r: r[1])
    assert got == [(None, 1), ("a", 2), (None, 3), ("na", 4)]
