"""Mixing, boilerplate lines and quality rules on small tables worked out by hand."""

import re
from collections import Counter

import pytest

from shopflow.llm import lines, mixing, quality


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def budgets(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight again and again, as long as some source is above its limit."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_ = {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else share
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_every_budget(docs, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    want, taken = budgets(sizes), Counter()
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["size"], r.source_size) == (len(words(r.text)), sizes[r.source]) and 0 <= r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_limits_reshare_what_is_over(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 5, None: 40}
    got = mixing.source_budgets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(budgets(sizes))


def test_repeated_documents_keep_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c " * 90, "y"), (3, "", "y")], "doc_id long, text string, source string")
    out = mixing.repeat_documents(mixing.mix_sources(docs))
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == {1: 3, 2: 1}


def test_boilerplate_is_judged_per_site(spark):
    rows = [(i, f"own {i}\nmenu\n\nshared", "a" if i < 10 else "b") for i in range(13)]
    rows += [(20 + i, "copied page\nwith lines", "a") for i in range(8)] + [(40, None, "a"), (41, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_boilerplate(docs).collect()}
    assert got[1] == ("own 1\n", 4, 2)
    assert got[11] == ("own 11\n", 4, 2)
    assert got[20] == ("copied page\nwith lines", 2, 0)  # copies are one page
    assert got[40] == (None, 0, 0) and got[41] == ("", 1, 0)


def test_boilerplate_depends_on_the_share_of_pages_alone(spark):
    """Sites of 50 and 500 pages: a line on 4 % of the pages goes from both, one on a single page or on 2 % from neither."""
    rows = [(site * 1000 + i, f"own {i}" + "\noften" * (i % 25 == 0) + "\nseldom" * (i % 50 == 1), f"site {site}")
            for site, n in ((1, 50), (2, 500)) for i in range(n)]
    got = lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.n_dropped} == {d for d, text, _ in rows if "often" in text}
    assert {r.doc_id for r in got if "seldom" in r.text} == {d for d, text, _ in rows if "seldom" in text}


def test_quality_counts_like_brute_force(docs, rows):
    want = Counter()
    for doc, text, *_ in rows:
        w, text = words(text), text or ""
        full = [line for line in text.split("\n") if words(line)]
        times, covered = Counter(zip(w, w[1:], w[2:])), set()
        for k, phrase in enumerate(zip(w, w[1:], w[2:])):
            covered |= {k, k + 1, k + 2} if times[phrase] > 1 else set()
        want[doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered),
             len(w) < 50 or 100 * len(covered) > 50 * len(w)] += 1
    got = quality.measure(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got) == want


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    """Made-up texts: 60 ordinary ones, and two whose words carry symbols or run together."""
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ter", "s") for b in ("n", "ra", "tion", "es", "u", "be")]
    ordinary = [(i, " ".join(vocabulary[(i * 7 + k * k) % 30] + str(k) for k in range(80 + i)), "en", "a") for i in range(60)]
    junk = [(100, " ".join(f"$$${k}###|" for k in range(90)), "en", "a"), (101, " ".join("x" * 40 + str(k) for k in range(90)), "en", "a")]
    got = quality.quality_rules(spark.createDataFrame(ordinary + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.collect() if not r.kept} == {100, 101}


def test_null_language_and_null_source_are_different_groups(spark):
    """The same made-up text in two groups, of which only one finds it ordinary."""
    ordinary = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi") for b in range(30))
    odd = " ".join(f"$$${k}###|" for k in range(90))
    rows = [(i, f"{ordinary} {'more ' * (i % 7)}{i}", None, "en") for i in range(60)] + [(100, odd, None, "en")]
    rows += [(200, odd, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality.quality_rules(docs).where("doc_id >= 100").collect()
    assert len(got) == 2 and len({r.distance for r in got}) == 2


def test_clashing_columns_and_empty_tables(docs, no_docs):
    assert quality.quality_rules(docs).count() == docs.count()
    assert quality.quality_rules(docs).where("limits = 'x'").count() == docs.count()
    assert mixing.mix_sources(no_docs).count() == lines.drop_boilerplate(no_docs).count() == quality.quality_rules(no_docs).count() == 0
