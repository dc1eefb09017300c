"""Catalogue cleaning and label encoding on a tiny made-up export."""

from __future__ import annotations

from atelier.operators.encoding import drop_incomplete, encode, label_dictionary, null_tokens, number_rows

ROWS = [(1, 1, "Women", 10, "Adults-Women"), (2, 2, "Men", 2, "Adults-Men"), (3, 3, "Boys", 7, None),
        (4, 4, "NA", 5, "Adults-Men"), (5, 5, "Men", 9, "Adults-Men"), (6, 6, " Men", 9, "na")]


def test_tokens_drop_encode_and_number(spark):
    raw = spark.createDataFrame(ROWS, "line_no long, sku long, gender string, size int, ageGroup string")
    clean = null_tokens(raw, ["NA", ""])
    kept = drop_incomplete(clean, ["sku", "gender", "size", "ageGroup"]).drop("ageGroup")
    assert sorted(r.line_no for r in kept.collect()) == [1, 2, 5, 6]
    dictionary = {(r.column, r.text, r.number): r.code
                  for r in label_dictionary(kept, ["gender", "size"]).collect()}
    # strings by code point: ' Men' < 'Men' < 'Women'; numbers numerically: 2 < 9 < 10
    assert dictionary == {("gender", " Men", None): 0, ("gender", "Men", None): 1,
                          ("gender", "Women", None): 2, ("size", None, 2.0): 0,
                          ("size", None, 9.0): 1, ("size", None, 10.0): 2}
    enc = encode(kept, label_dictionary(kept, ["gender", "size"]), ["gender", "size"], keep=["line_no"])
    ids = number_rows(kept.select("line_no"), "line_no", "ItemID")
    got = sorted((r.ItemID, r.gender, r.size) for r in enc.join(ids, "line_no").collect())
    assert got == [(1, 2, 2), (2, 1, 0), (3, 1, 1), (4, 0, 1)]


def test_numbering_has_no_gaps_for_any_partitioning(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "line_no").repartition(7)
    got = sorted(r.n for r in number_rows(df, "line_no", "n").collect())
    assert got == list(range(1, df.count() + 1))
