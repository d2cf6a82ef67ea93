"""Tokens, fingerprints, archives and private data."""

import os
import random
import re
import time

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark.sql import functions as F

from shopflow.llm import bpe, fingerprints, pii, textarrays, warc
from shopflow.llm.boosting import BoostedTrees


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, docs):
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = bpe.Bpe(spark, bpe.default_ranks_path())
    got = bpe.encode_documents(docs).withColumn("decoded", coder.decode(F.col("tokens"))).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == (r.text or "")


def test_every_token_has_a_slot_of_its_own():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    table = bpe.TokenTable.build(ranks)
    assert sorted(table.ids) == sorted(ranks.values())
    data, size = table.decode(np.array([ranks[b"hello"], ranks[b" world"]]))
    assert data.tobytes() == b"hello world" and size.tolist() == [5, 6]


def test_fingerprints_tell_texts_apart(spark, docs, rows):
    got = docs.select("text", fingerprints.fingerprint("text").alias("print")).toPandas().fillna("")
    assert (got.groupby("text").print.nunique() == 1).all()
    pairs = spark.createDataFrame(pd.DataFrame({"a": [rows[0][1], rows[0][1], rows[0][1], ""], "b": [rows[0][1], rows[2][1], rows[14][1], ""]}))
    prints = pairs.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    same, near, other, empty = [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == empty == 1 and 0.9 < near < 1 and other < 0.1
    assert prints.select(fingerprints.likeness(F.col("a"), F.col("b"), floor=0.5)).collect()[2][0] == 0


def test_next_text_goes_by_descending_id(spark):
    texts = [(i * i, f"text {i}") for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    got = {r.text: r.next_text for r in fingerprints.with_next(docs).collect()}
    assert got == {f"text {i}": f"text {(i - 1) % 50}" for i in range(50)}
    one = fingerprints.with_next(spark.createDataFrame([(7, "alone")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0].text == one[0].next_text
    assert fingerprints.with_next(docs.limit(0)).count() == 0
    # Null and equal ids: each row is the next of exactly one other.
    odd = spark.createDataFrame([(None, "a"), (None, "b"), (3, "c"), (3, "d"), (3, None), (9, "e")], "doc_id long, text string")
    got = fingerprints.with_next(odd).collect()
    assert sorted(r.next_text for r in got) == sorted(r.text or "" for r in got) and len(got) == 6
    assert {r.text for r in got if r.next_text == "e"} <= {"a", "b"}


def plain_chains(text, anchors=frozenset(fingerprints.ANCHORS)):
    """Word chains of a text of plain words: each common word, or the first, with the next two content words."""
    words = re.findall(r"[0-9a-z]+", text.lower())
    chains, last = set(), -1
    for k, word in enumerate(words):
        last = k if word in anchors else last
        if word in anchors or k == 0 or k - last > fingerprints.PATIENCE:
            chains.add((word, *[w for w in words[k + 1:] if w not in anchors][:fingerprints.CHAIN]))
    return chains


def test_chains_and_likeness_like_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["the", "of", "and", "die", "und", "le"] + ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(60)] + ["list " * 30, "a"]
    docs = spark.createDataFrame([(i, t, v) for i, t, v in zip(range(len(texts), 0, -1), texts, reversed(texts))],
                                 "doc_id long, text string, version string").repartition(5)
    monkeypatch.setattr(textarrays, "CHUNK_TEXTS", 3)
    got = fingerprints.compare_in_order(fingerprints.with_next(docs, copies="copy").drop("next_text"), "version", "copy").collect()

    def alike(one, two):
        one, two = plain_chains(one), plain_chains(two)
        return len(one & two) / len(one | two)

    assert len(got) == len(texts)
    for r in got:
        k = len(texts) - r.doc_id
        assert int(r.fingerprint.split(":")[0]) == len(plain_chains(texts[k]))
        assert abs(r.to_version - alike(texts[k], texts[-1 - k])) < 1e-9
        assert abs(r.to_next - alike(texts[k], texts[(k + 1) % len(texts)])) < 1e-9


def test_archives_round_trip(spark, scratch):
    pages = [(5, "http://a/ b", "<p>same é"), (2, None, "<p>same é"), (9, "x", "<p>same é"), (7, "y", None), (3, "z", ""),
             (None, "n", "<p>alone"), (11, "long", "word " * 50_000)] + [(k, "u", f"<p>page {k}") for k in range(20, 60)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = {r.record_id: r for r in warc.read_archives(spark, scratch).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        r = got[f"<urn:page:{'' if page is None else page}>"]
        first = min((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
        revisit = first is not None and first != page
        assert r.record_type == ("revisit" if revisit else "response") and r.payload_bytes == len((html or "").encode())
        assert r.refers_to == (f"<urn:page:{first}>" if revisit else None)
        assert revisit or bytes(r.payload).decode() == (html or "")


def test_archives_are_plain_zstandard_with_their_dictionary_ahead(spark, scratch):
    pages = spark.createDataFrame([(k, "u", f"<p>page {k}") for k in range(9)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, scratch)
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(scratch).where("length > 0").first().content
    assert content[:4] == warc.DICTIONARY_MARK
    size = int.from_bytes(content[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(content[8:8 + size])))
    text = reader.stream_reader(bytes(content), read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and text.count(b"WARC-Type: response") == 9


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.read_archives(spark, scratch).count() == 0


def test_fixed_spans_follow_their_formats():
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com 10.0.0.256 10.0.0.25; 4111 1111 1111 1111; 4111111111111112 +1 (212) 555-0100 +123"
    assert [(k, text[a:b]) for k, a, b in pii.fixed_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]


def test_fixed_formats_are_the_leftmost_matches():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "B", "1", "25", "300", ".", "@", "@", " ", "-", "_", "+", "(", "x.y", "1.2.3.4", "é", "0001"], k=rng.randint(1, 25)))
        for kind, pattern in pii.FIXED_KINDS.items():
            want = [m.span() for m in re.finditer(pattern, text) if pii._valid(kind, m[0])]
            assert [(a, b) for k, a, b in pii.fixed_spans(text) if k == kind] == want


def test_endless_words_and_numbers_take_seconds(spark):
    texts = ["7" * 5000 + ".1.1.1", "a" * 1_000_000 + "1", "1" * 1_000_000, "a@" * 300_000 + "1", "1.2." * 200_000, "(at" * 200_000 + "1",
             "+1" + "(" * 500_000, "a1b2c3d4e5f6a7b8 " * 40_000, "x" * 500_000 + " [at] mail [dot] com 1", "0" * 6000 + "10.1.1.1"]
    began = time.monotonic()
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").coalesce(1)
    got = {r.k: [(s.kind, s.end - s.start) for s in r.s] for r in rows.select("k", pii.find_private(F.col("text")).alias("s")).collect()}
    assert time.monotonic() - began < 60
    assert not {"ip", "card"} & {k for k, _ in got[0]} and got[9] == [("ip", 6008)]


def test_judge_is_right_on_examples_it_has_not_seen():
    judge = pii.Judge.fit()
    texts, private = pii.made_up_examples(2000, seed=99)
    scores = judge.trees.score(np.array([pii.features(*e) for e in texts], float))
    said = np.array([s >= judge.least[span[0]] for s, (_, span) in zip(scores, texts)])
    assert (said == private).mean() > 0.98 and private[said].mean() > 0.98


def test_private_data_is_found_and_redacted(spark, docs):
    # Made-up token and card number.
    text = 'api token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8", card 4111111111111111 and ordinary words'
    rows = spark.createDataFrame([(text,), (None,), ("",), ("nothing here 12",)], "text string")
    got = rows.select(pii.find_private(F.col("text")).alias("s"), "text").select("s", pii.redact(F.col("text"), F.col("s")).alias("out")).collect()
    assert [s.kind for s in got[0].s] == ["card", "secret"] and got[1].s == got[2].s == got[3].s == []
    assert got[0].out == 'api token = "[secret]", card [card] and ordinary words'
    assert got[3].out == "nothing here 12"


def test_boosted_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(3)
    rows = rng.random((2000, 3))
    yes = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    trees = BoostedTrees.fit(rows[:1000], yes[:1000])
    assert ((trees.score(rows[1000:]) > 0) == yes[1000:]).mean() > 0.95
