"""Each operator against a brute-force version, a round trip or held-out labels.

All texts are made up for the tests, including addresses, numbers and secrets.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from atelier.llm import (bpe, licenses, mixing, mtree, multiset_hash, pii, prob_minhash, quality,
                         suffix_dedup, url_filter)

WORDS = [a + b + c for a in ("ka", "mo", "ti", "é", "su") for b in "lnrst" for c in ("a", "en", "ig", "o")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


def documents(spark, texts, **extra):
    """Documents with further columns whose names operators might use themselves."""
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), 7, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, part int, score double")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    plain = [prose(rng, rng.randrange(1, 200)) for _ in range(60)]
    near = [t.replace(t.split(" ")[9], "changed", 1) for t in plain if t.count(" ") > 120]
    return [None, "", " ", "!!!", "a", "x" * 3000, *plain, *near, *plain[:5], prose(rng, 20_000)]


EMPTY = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("operator", [
    lambda d: mixing.mix(d, {"a": 1.0}),
    lambda d: multiset_hash.with_next(d, "text"),
    pii.personal_data, pii.mask_documents, licenses.scan_licenses, suffix_dedup.without_repeats,
    prob_minhash.near_duplicates,
    lambda d: bpe.encode_documents(d, bpe.vocabulary_of()),
    lambda d: quality.classify(d, d.selectExpr("doc_id", "1 as quality")),
])
def test_empty_tables_and_null_ids(spark, operator):
    assert operator(spark.createDataFrame([], EMPTY)).count() == 0
    rows = [(None, None, None, None, None), (1, "one two", None, None, None), (1, "one two", None, None, None)]
    assert operator(spark.createDataFrame(rows, EMPTY)).count() == 3


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    v = rng.integers(-40, 40, (900, 6))
    v[100:400] = v[100]   # a vector that a third of the rows share
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    df = spark.createDataFrame([*rows, (900, None)], "vec_id long, v array<long>")
    got: dict = {}
    for r in mtree.top_k(df.filter("vec_id % 50 = 0"), df, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 900, 50):
        scores = v @ v[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert got[q] == [(i, scores[i]) for i in best]


def test_vectors_with_nulls_and_non_finite_components_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>")
    got = {r.vec_id: r.v for r in df.select("vec_id", mtree.quantised(df.e).alias("v")).collect()}
    assert got == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


def test_schedule_stays_within_one_block_of_every_target():
    rng = random.Random(5)
    made = [[rng.random() ** 3 + 0.001 for _ in range(rng.randrange(1, 12))] for _ in range(60)]
    for weights in [*made, [0.999, 0.001], [19 / 2, *[1.0] * 19]]:
        total, had = sum(weights), Counter()
        for stream, block, slot in islice(mixing.schedule(weights, [10_000] * len(weights)), 5_000):
            assert block == had[stream]
            had[stream] += 1
            assert all(abs(had[s] - w / total * (slot + 1)) < 1 + 1e-9 for s, w in enumerate(weights))
        assert slot == 4_999


def test_every_source_has_a_schedule_of_its_own(spark):
    docs = spark.range(6_000).selectExpr("id AS doc_id", "concat('host', id % 1500) AS source")
    rows = mixing.mix(docs, block_documents=1).collect()
    assert len(rows) == 6_000 and all(r.stream == r.source for r in rows)
    # equally large sources are all heard once before any is heard again
    assert all(r.slot // 1_500 == r.block for r in rows)


def test_mix_places_every_document_once(spark, texts):
    rows = mixing.mix(documents(spark, texts), {"s0": 3.0, "s1": 1.0}, block_documents=2).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert len({(r.slot, r.place) for r in rows}) == len(rows)
    assert {r.stream for r in rows} == {"s0", "s1", mixing.REST}


def test_encoded_corpus_is_in_mixed_order(spark, texts):
    docs = documents(spark, texts)
    shuffled = docs.repartition(5, "text")   # as if read from several files
    rows = corpus_pipeline.encode_texts(spark, shuffled, "").collect()
    order = sorted(mixing.mix(docs).collect(), key=lambda r: (r.slot, r.place))
    assert [(r.doc_id, r.slot, r.place) for r in rows] == [(r.doc_id, r.slot, r.place) for r in order]


def test_fingerprints_tell_paragraphs_apart(spark):
    texts = ["It rained. We left.\nHe slept.", "It rained.\nWe left. He slept.", "It rained. He slept.\nWe left.",
             "1.5", "5.1", "!!!", "", "again\n" * 16_384, "again." * 16_384]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert df.select(multiset_hash.as_text(multiset_hash.fingerprint(df.text))).distinct().count() == len(texts)
    same = spark.createDataFrame([("a. b\n\nc",), ("c\na. b\n",)], "text string")
    assert same.select(multiset_hash.fingerprint(same.text).alias("f")).distinct().count() == 1


def test_fingerprints_add_up_and_ignore_order(spark):
    row = [("one two.\nthree", "four, five", "four, five\none two.\nthree", "three\none two.\nfour, five")]
    df = spark.createDataFrame(row, "a string, b string, ab string, ba string")
    f = {c: multiset_hash.fingerprint(df[c]) for c in df.columns}
    got = df.select(
        (multiset_hash.inserted(f["a"], f["b"]) == f["ab"]), f["ab"] == f["ba"],
        multiset_hash.deleted(f["ab"], f["b"]) == f["a"], f["a"] != f["b"]).first()
    assert all(got)


def test_next_document_wraps_around(spark):
    ids = [5, -3, 40, 10 ** 15, 7, 41, 2]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next.text for r in multiset_hash.with_next(df, "text").collect()}
    down = sorted(ids, reverse=True)
    assert got == {a: str(b) for a, b in zip(down, down[1:] + down[:1])}


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
          "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
          "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def strict_by_hand(text):
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "phone": 8 <= len(digits) <= 15}[kind]:
                yield (kind, m.start(), m.end())


def test_strict_personal_data_equals_plain_regexes(spark):
    rng = random.Random(2)
    parts = ["a", "@", ".", "b", "+", "1", "4111111111111111", "23", " ", "-", "(", ")", "255", "😀", "_", "me@x.org"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(500)]
    made += [None, "", "0001.2.3.4 300.1.1.1", "0" * 30_000, "a@b" + ".c" * 9_000]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.strict]
           for r in pii.personal_data(documents(spark, made)).collect()}
    assert all(got[i] == list(strict_by_hand(text or "")) for i, text in enumerate(made))


def test_masking_and_learned_spans(spark):
    made = ["write to jo@mail.example.org or +1 (202) 555-0147 now", 'password = "abc12345xyz" end', "clean text", None]
    made += [f"host 10.0.{i}.7 and mail a{i}@b.org" for i in range(40)]
    out = {r.doc_id: r for r in pii.mask_documents(documents(spark, made)).collect()}
    assert out[0].text == "write to [email] or [phone] now" and out[0].n_chars == len(out[0].text)
    assert out[1].text == "[secret] end" and out[2].text == "clean text" and out[3].text is None


def test_bpe_equals_tiktoken_and_decodes(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    made = ["".join(rng.choice("ab cd  \n\t é'sT1٣字😀\x1c.!e the ing") for _ in range(rng.randrange(50)))
            for _ in range(1500)] + ["", None, "a" * 5000, "<|endoftext|>", "=" * 9999]
    vocabulary = bpe.Vocabulary(ranks)
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, made), vocabulary), vocabulary).collect()
    for r in rows:
        text = made[r.doc_id] or ""
        assert list(memoryview(bytes(r.tokens)).cast("I")) == known.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_license_notices_with_errors(spark):
    made = ["Under the MIT License. mit-LICENSE!", "Permision is hereby granted, free of charge, to any persn obtaining a copy",
            "permission is hereby denied", None, "été apache licensé", "GNU General Public License"]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, made)).collect()}
    assert [(p.label, p.start) for p in got[0].phrases] == [("mit", 2), ("mit", 4)] and got[0].n_words == 6
    assert [(n.label, n.start, n.end, n.edits) for n in got[1].notices] == [("mit", 0, 13, 2)]
    assert not got[2].notices and not got[4].phrases and got[3].n_words == 0
    assert [(p.label, p.start) for p in got[5].phrases] == [("gpl", 1)]


def test_a_worse_notice_before_a_better_one_is_found():
    notice = licenses.Notice("mit", "licensed under the mit license")
    text = b" licensed under the mit licence licensed under the mit license "
    assert [edits for *_, edits in notice.spans(text)] == [1, 0]


@pytest.mark.parametrize("group_bytes", [suffix_dedup.GROUP_BYTES, 6_000])
def test_repeats_equal_brute_force(spark, group_bytes):
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcd é") for _ in range(rng.randrange(30, 300))) for _ in range(20)]
    parts += ["x" * 80, "ab" * 60, "x" * 55]
    made = {i * 3: "".join(rng.choice(parts)[rng.randrange(30):][:rng.randrange(400)] for _ in range(rng.randrange(5)))
            for i in range(300)}
    n, first = suffix_dedup.LENGTH, {}
    for doc in sorted(made):
        text = made[doc].encode()
        for at in range(len(text) - n + 1):
            first.setdefault(text[at:at + n], doc)
    df = spark.createDataFrame([*made.items(), (1000, None)], "doc_id long, text string")
    for r in suffix_dedup.without_repeats(df, group_bytes).collect():
        text = made.get(r.doc_id, "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - n + 1):
            if first[text[at:at + n]] < r.doc_id:
                gone[at:at + n] = b"\1" * n
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_removed, r.n_spans) == (sum(gone), sum(map(bool, bytes(gone).split(b"\0"))))


def test_rows_that_share_an_id_keep_what_no_smaller_document_has(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (2, b), (4, c), (1, a), (2, c), (3, b + a), (4, c)]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in suffix_dedup.without_repeats(apart).collect())
    assert kept == sorted([(1, a), (1, a), (2, b), (2, c), (3, ""), (4, ""), (4, "")])


def test_long_documents_lose_only_what_is_copied(spark):
    rng = random.Random(7)
    copied, own = ([rng.randbytes(100).hex() for _ in range(15_000)] for _ in range(2))
    rows = [(1, "\n".join(copied)), (2, "".join(f"{c}\t{o}\t" for c, o in zip(copied, own)))]
    kept = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[1] == rows[0][1]
    assert kept[2] == "".join(f"\t{o}\t" for o in own)


def test_many_surroundings_of_one_passage_are_told_apart(spark):
    passage = prose(random.Random(8), 40).replace("é", "e")[:44]
    docs = spark.range(300_000).selectExpr("id AS doc_id", f"concat('{passage}', lpad(hex(id), 6, '0')) AS text")
    assert suffix_dedup.without_repeats(docs).filter("n_removed > 0").count() == 0


def test_pieces_around_one_gram_are_split(spark):
    found = spark.range(4_000).selectExpr(
        "id AS doc", "id AS row", "0L AS start", "31L AS count", "5L AS gram", "CAST(repeat('x', 80) AS BINARY) AS text")
    groups = suffix_dedup.dealt_pieces(found, 40_000).groupBy("part").sum("count").collect()
    assert max(row[1] for row in groups) / 31 * 80 <= 40_000


def test_near_duplicates_at_the_threshold(spark):
    """Eight of ten shingles in common are enough; how long one word repeats makes no difference."""
    words = [f"word{i}" for i in range(14)]
    texts = [" ".join(words[:12]), " ".join(words), "other " * 12, "other " * 14]
    got = {r.doc_id: r.class_id for r in prob_minhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2}


def test_near_duplicates_equal_all_pairs(spark, texts):
    bags = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        bags.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
                    if words else Counter({text or "": 1}))
    label = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            union = len(bags[a].keys() | bags[b].keys())
            if len(bags[a].keys() & bags[b].keys()) >= 0.8 * union:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: r.class_id for r in prob_minhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == dict(enumerate(label))


def test_probability_jaccard_by_definition():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (np.sort(rng.integers(0, 12, rng.integers(1, 40))).astype(np.uint32) for _ in "ab")
        x, y = Counter(a.tolist()), Counter(b.tolist())
        wanted = sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys())
        assert prob_minhash.probability_jaccard(a, b) == pytest.approx(wanted)


def test_url_rules(spark):
    urls = {"http://A.example.org/es/x": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "https://example.org/en/123?q#f": ("example.org", "/en/123", "example.org/en/1", "block"),
            "x://org": ("org", "", None, "allow"), "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
            "http://b.com/de/?a://c": ("b.com", "/de/", "com/de/", "block"), "nothing": ("", "", None, "allow"),
            "http://b.com/de": ("b.com", "/de", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(df, url_filter.DEMO_RULES).orderBy("page_id").collect()]
    assert got == list(urls.values())


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    made = [prose(rng, 80) if i % 3 else prose(rng, 80).upper().replace(" ", "!! ") for i in range(400)] + [None, ""]
    docs = documents(spark, made)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality").filter("doc_id < 400")
    rows = [r for r in quality.classify(docs, labels).collect() if r.held_out and r.doc_id < 400]
    assert len(rows) > 50 and all(r.predicted == (r.doc_id % 3 > 0) for r in rows)


def test_report_digests(spark, data_dir):
    row = bpe.token_digests(spark, f"{data_dir}/sf0.001").orderBy("doc_id").first()
    text = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").first().text
    assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
