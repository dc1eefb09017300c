"""Phrases, similar sets and filter audits against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np

from atelier.llm import collocations, filter_audit
from atelier.llm.clusters import classes_within, components
from atelier.llm.signature_tree import similar_components, similar_pairs

SCHEMA = "doc_id long, text string, lang string, score string"   # the last column clashes with a result's
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _documents(rng):
    """Texts of few words, some near copies, and odd rows."""
    words = ["the", "Of", "é", "new", "York", "a|b", "X", "city"]
    texts = []
    for i in range(60):
        text = rng.choices(words, range(8, 0, -1), k=rng.choice([1, 2, 5, 60]))
        texts.append("".join(word + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for word in text))
    for i in range(10):
        base = [f"w{i}x{j}" for j in range(80)]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(80)] = f"r{rng.random()}"
            texts.append(" ".join(copy))
    texts += ["", None, None, " \n", "one", "one two", "ONE two", texts[5], texts[5], "word " * 20_000]
    return [(i, text, rng.choice(["en", "en", "de", None, ""]), "x") for i, text in enumerate(texts)]


def _phrases(rows, min_count):
    grams = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = [word for word in re.split("[ \t]+", piece) if word]
            for n in (1, 2, 3):
                grams["und" if lang is None else lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in grams.items():
        often = [g for g, n in f.items() if len(g) > 1 and n >= min_count]
        total = sum(n for g, n in f.items() if len(g) == 1)
        scored = []
        for g in often:
            if len(g) == 2 and any(100 * f[h] >= 50 * f[g] for h in often if len(h) == 3 and g in (h[:2], h[1:])):
                continue
            score, k = min((10 ** 6 * f[g] ** 2 // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -f[g], " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, total, -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(scored), 1)]
    return sorted(found)


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rows = _documents(random.Random(2))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = _phrases(rows, 5)
    assert sorted(map(tuple, collocations.collocations(docs, 5).collect())) == wanted
    top = [row for row in wanted if row[1] <= 3]
    assert sorted(map(tuple, collocations.collocations(docs, 5, 3).collect())) == top
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_runs_of_burst_subtrees_merge_to_the_same_counts():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.5, 5000).clip(2, 60).astype(np.uint64)
    follow = np.where(rng.random(5000) < 0.2, 0, 2).astype(np.uint8)
    follow[-2:] = 0
    hot = np.array([2, 3], np.uint64)
    import pyarrow as pa
    runs = [collocations._runs(ids, follow, hot, 4), collocations._runs(ids, follow, hot, 4)]
    whole, got = pa.Table.from_batches(runs), Counter()
    for part in range(4):
        table = whole.filter(pa.compute.equal(whole["part"], part))
        for row in collocations._merged(hot, 6)(table).to_pylist() if len(table) else []:
            got[row["w1"], row["w2"], row["w3"]] += row["n"]
    wanted = Counter()
    for i in np.flatnonzero(follow):
        a, b, c = map(int, ids[i:i + 3])
        wanted.update({(a, b, None): 2, (a, b, c): 2})
    assert got == {path: n for path, n in wanted.items() if n >= 6}


def _classes(ids, linked):
    label = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_similar_components_equal_all_pairs(spark):
    rows = _documents(random.Random(3))
    sets = {}
    for i, text, *_ in rows:
        words = [w for w in re.split("[ \t-\r]+", (text or "").translate(LOWER)) if w]
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    linked = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    label = _classes(sets, linked)
    assert len(set(label.values())) < len(rows) - 10   # some are alike
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert similar_components(docs.limit(0)).count() == 0


def test_blocks_of_a_large_cluster_lose_no_class(spark):
    rng, sets = random.Random(5), []
    for _ in range(2):
        base = [rng.getrandbits(64) for _ in range(60)]
        for _ in range(50):
            items = set(base)
            for _ in range(rng.randrange(6)):
                items.discard(rng.choice(base))
                items.add(rng.getrandbits(64))
            sets.append(np.sort(np.array(list(items), np.uint64)))
    members = spark.createDataFrame([(i // 50, i, bytearray(s.tobytes())) for i, s in enumerate(sets)],
                                    "cluster long, doc long, items binary")
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
    label = _classes(range(100), [(i, k) for i in range(100) for k in range(i) if near(sets[i], sets[k])])
    got = {r.doc: r.label for r in classes_within(members, similar_pairs, block_docs=10).collect() if r.doc != r.label}
    assert got == {i: low for i, low in label.items() if i != low}


def test_a_chain_of_a_thousand_links_is_one_component(spark):
    got = components(spark.range(1, 1000).selectExpr("id as a", "id - 1 as b"))
    assert {r.label for r in got.collect()} == {0} and got.count() == 1000


def test_filter_audit_equals_sql(spark):
    rows = _documents(random.Random(4))
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, score VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    con.execute("CREATE TABLE labels (doc_id BIGINT, quality INT, toxic INT)")
    con.executemany("INSERT INTO labels VALUES (?, ?, ?)", labels)
    found = con.execute(filter_audit.FILTER_INTERACTIONS_SQL)
    assert [c[0] for c in found.description] == got.columns
    assert sorted(found.fetchall()) == sorted(map(tuple, got.collect()))
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
