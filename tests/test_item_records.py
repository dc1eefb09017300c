"""Parsing item record lines: accepted items, reasons, duplicates and conflicts."""

from __future__ import annotations

from atelier.sources.item_records import item_id_conflicts, parse_item_lines

# Made-up record lines, one per case; several are deliberately broken.
LINES = [
    (1, '{"ItemID": 1, "a": 1, "b": 2.5}'),
    (2, '  {"b": 3, "ItemID": 2, "a": 1}  '),
    (3, '{"ItemID": "3", "a": 4}'),
    (4, '{"ItemID": 4, "a": 1'),
    (5, '[1, 2]'),
    (6, '{"a": 1}'),
    (7, '{"ItemID": "x7", "a": 1}'),
    (8, '{"ItemID": 8.0, "a": 1}'),
    (9, '{"ItemID": 9}'),
    (10, '{"ItemID": 10, "a": null}'),
    (11, '{"ItemID": 11, "a": "0"}'),
    (12, '{"ItemID": 12, "a": true}'),
    (13, '{"ItemID": 1, "b": 2.5, "a": 1}'),
    (14, '{"ItemID": 2, "a": 9}'),
    (15, '{"ItemID": 15, "a": 1} trailing'),
    (16, '{"ItemID": 16, "a": NaN}'),
    (17, '{"ItemID": 17, "a": [1]}'),
    (18, '{"ItemID": " 18", "a": 1}'),
    (19, ''),
    (20, '{"ItemID": 20, "Price": 1e2, "attr_001": -3}'),
]


def test_reasons_and_accepted(spark):
    parsed = parse_item_lines(spark.createDataFrame(LINES, "line_no long, line string"))
    reasons = {r.line_no: r.reason for r in parsed.rejects.collect()}
    assert reasons == {
        4: "malformed", 5: "malformed", 6: "no_id", 7: "bad_id", 8: "bad_id", 9: "no_features",
        10: "bad_value", 11: "bad_value", 12: "bad_value", 13: "duplicate_id", 14: "duplicate_id",
        15: "malformed", 16: "malformed", 17: "bad_value", 18: "bad_id", 19: "malformed"}
    items = {r.item_id: dict(r.features) for r in parsed.items.collect()}
    assert items == {1: {"a": 1.0, "b": 2.5}, 2: {"a": 1.0, "b": 3.0}, 3: {"a": 4.0},
                     20: {"Price": 100.0, "attr_001": -3.0}}
    counted = {r.line_no for r in parsed.items.collect()}
    assert counted.isdisjoint(reasons) and counted | set(reasons) == {n for n, _ in LINES}


def test_conflicts(spark):
    parsed = parse_item_lines(spark.createDataFrame(LINES, "line_no long, line string"))
    got = {r.item_id: (r.n_lines, r.kept_line_no, r.identical)
           for r in item_id_conflicts(parsed).collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False)}
