"""Ranked search against scores of all pairs, on made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from lotlens.llm import ball_tree, lexical_search
from lotlens.llm.ball_tree import BallTree, Rows

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def every_pair(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i is None, i))
        out |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("pass_terms", [10_000, 12])
def test_the_best_equal_those_of_all_pairs(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 200)
    rng = random.Random(13)
    words = [f"w{i}" for i in range(60)] + ["Él", "éL", "a_b", "X9", "日本"]
    text = lambda n: rng.choice(" \n-").join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(700)] + [(1000 + i, "w1 w2 w3 rare") for i in range(300)]
    docs += [(None, "rare w50"), (2000, None), (2001, ""), (2002, "--"), (5, docs[5][1]), (2003, "w7 " * 5000)]
    rng.shuffle(docs)
    items = [(i, text(12)) for i in range(10)] + [(10, "RARE rare w2"), (11, None), (12, "nowhere"), (13, "")]
    given = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    found = lexical_search.top_documents(given, asked, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_pair(docs, items, 20)))


def test_no_documents_and_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.top_documents(docs.limit(0), items).count() == 0
    assert lexical_search.top_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.top_documents(docs, items).collect()] == [(1, 1, 1)]


def test_the_tree_leaves_out_balls_and_misses_nothing(monkeypatch):
    rng = np.random.default_rng(4)
    groups = [rng.choice(400, 12, replace=False) for _ in range(60)]
    held = [np.sort(rng.choice(groups[i % 60], 9, replace=False)) for i in range(6000)]
    rows = Rows(np.arange(6000), np.full(6000, 9), np.concatenate(held), rng.integers(900_000, 10**6, 54_000))
    tree, scored = BallTree(rows, 400), []
    dot = Rows.dot
    monkeypatch.setattr(Rows, "dot", lambda self, weights, start=0, end=None: scored.append((end or 0) - start) or dot(self, weights, start, end))
    for group in groups[:10]:
        scored.clear()
        best: list = []
        tree.search(np.sort(group), np.full(12, 9000), best, 5)
        weights = np.zeros(400, np.int64)
        weights[group] = 9000
        every = sorted(zip(dot(rows, weights).tolist(), (-rows.ids).tolist()), reverse=True)
        assert sorted(best, reverse=True) == every[:5] and sum(scored) < 3000


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "PART", 7)
    assert lexical_search.term_counts("Aa bbbb-cccccccccccc d  e aa") == Counter({b"aa": 2, b"bbbb": 1, b"c" * 12: 1, b"d": 1, b"e": 1})
    assert ball_tree.LEAF > 1
