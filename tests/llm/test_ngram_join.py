"""Similar documents against a comparison of all pairs, on rows made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import ngram_join
from lotlens.llm.overlap import links

SCHEMA = "doc_id long, text string, node string"


def _set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def _groups(sets, num, den):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and den * both >= num * (len(a) + len(sets[j]) - both):
                group = [group[i] if g == group[j] else g for g in group]
    return group


def _corpus(rng, bases=12, copies=12):
    """Near copies with few and many changed words, a passage that many texts share, and odd rows."""
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(30)]
    rows = []
    for _ in range(bases):
        base = [word() for _ in range(rng.choice([3, 8, 40, 150, 400]))] + passage * rng.choice([0, 1])
        for _ in range(rng.randrange(1, copies)):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(text) // 40)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rows += [None, "", " \n", "Two Words", "two  words", "two", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("n, num, pieces", [(4, 85, 2_000_000), (5, 80, 2_000_000), (5, 80, 3_000)])
def test_groups_match_all_pairs(spark, monkeypatch, n, num, pieces):
    monkeypatch.setattr(ngram_join, "BLOCK_ELEMENTS", pieces)
    texts = _corpus(random.Random(n * num + pieces))
    sets = [_set(t, n) for t in texts]
    group = _groups(sets, num, 100)
    least = {}
    for i, g in enumerate(group):
        least.setdefault(g, i)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(4).sortWithinPartitions("doc_id")
    docs = spark.createDataFrame(docs.collect(), SCHEMA)
    found = {r["doc_id"]: r for r in ngram_join.similar_groups(docs, n, num, 100).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), least[g]) for i, g in enumerate(group)}
    assert sorted(i for i, r in found.items() if r["kept"]) == sorted(least.values())
    assert len(set(group)) < len(group) - 10


def test_one_row_stays_with_all_columns_whatever_the_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "a"), (4, text + " more", "b"), (4, text, "c"), (None, None, "d"), (None, None, "e")]
    kept = ngram_join.keep_one(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted(r["node"] for r in kept.collect()) == ["b", "d", "e"]
    assert ngram_join.keep_one(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [5, 7, 12, 40, 90, 300, 1200] * 30:
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        # As many differences as a similarity of 80 % allows, dealt to either side.
        differ = next(d for d in range(size, -1, -1) if 100 * size >= 80 * (size + d))
        own = rng.integers(0, differ + 1)
        extra = rng.integers(0, 2**63, differ, dtype=np.uint64)
        a, b = (np.sort(np.concatenate([common, x])) for x in (extra[:own], extra[own:]))
        assert differ == 0 or np.intersect1d(ngram_join.signatures(a, 80, 100), ngram_join.signatures(b, 80, 100)).size


def test_the_filter_marks_what_different_documents_share(spark):
    shared = " ".join(f"s{i}" for i in range(300))
    texts = [f"{shared} a b c d", f"{shared} e f g h", "only here once and again", "only here once and again", None]
    common = ngram_join.common_elements(spark.createDataFrame([(t,) for t in texts], "text string"), 4)
    sets = [own for own, _ in ngram_join._sets(pa.array(texts), 4)]
    both = np.intersect1d(sets[0], sets[1])
    assert len(both) == 297 and ngram_join.marked(common, both).all()
    assert not ngram_join.marked(common, sets[2]).any()
    assert np.unpackbits(common).sum() == len(np.unique(both & np.uint64(ngram_join.COMMON_SLOTS - 1)))


def test_what_documents_share_is_counted_over_the_whole_table(spark):
    first = "concat_ws(' ', concat('a', id div 2), concat('b', id div 2), 'c', 'd')"
    docs = spark.range(40_000).selectExpr(f"concat({first}, ' e', id) AS text")
    common = ngram_join.common_elements(docs, 4)
    shared = pa.array([f"a{i} b{i} c d" for i in range(20_000)])
    # A text of four words is one run, hashed like any other.
    level = ngram_join.marked(common, np.concatenate([own for own, _ in ngram_join._sets(shared, 4)]))
    # Documents are told apart by 8 bits here, so one pair in 256 counts as one document.
    assert (level > 0).mean() > 0.99


def test_quoted_passages_bring_no_documents_together(spark):
    # Made-up documents of their own words between two of 40 passages.
    rng = random.Random(8)
    passages = [" ".join(f"p{k}w{i}" for i in range(12)) for k in range(40)]
    texts = [f" {' '.join(f'd{d}w{i}' for i in range(60))} ".join(rng.sample(passages, 2)) for d in range(300)]
    postings = ngram_join._postings(spark.createDataFrame([(t,) for t in texts], "text string"), 5, 80, 100)
    assert postings.count() <= 300 * 18  # Sets of 80 n-grams: a fifth of these, and one.
    assert ngram_join._ties(postings).count() == 0


def test_links_connect_what_all_pairs_connect():
    rng = random.Random(3)
    for _ in range(40):
        base = range(rng.choice([1, 4, 30, 100]))
        sets = [set(rng.sample(base, rng.randint(int(0.8 * len(base)), len(base)))) | {-rng.randrange(1, 9)} for _ in range(rng.randint(1, 40))]
        group = _groups(sets, 80, 100)
        joined = list(range(len(sets)))
        for i, j in links([np.array(sorted(x + 10 for x in s), np.uint64) for s in sets], 80, 100):
            joined = [joined[i] if g == joined[j] else g for g in joined]
        same = lambda g: {frozenset(i for i, x in enumerate(g) if x == y) for y in g}
        assert same(joined) == same(group)
