"""Text statistics against plain Python, and what is learned from them on documents kept aside."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lotlens.llm import quality_classifier, quality_rules
from lotlens.llm.rows import held_out, table
from lotlens.llm.statistics import COUNTS, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts with repeated lines and words, symbols, wide characters and nothing at all.
TEXTS = [None, "", " \n\t ", "one", "a b a b a b", "x\nx\n\nx y\n", "É%% é <b> 😀 ñ\n é é ", "same same same\r\nsame same same\r\n", "A1 #b2 $c3"]


def _plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_lines": len(lines), "n_distinct_words": len(set(words)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)}),
        "n_same_next": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab é\n\t%", k=rng.randrange(400))) for _ in range(200)] + ["ab " * 900_000]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    found = text_statistics(docs, id=F.col("doc_id")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert {k: r[k] for k in _plain("")} == _plain(texts[r["id"]]), texts[r["id"]]
    assert text_statistics(docs.limit(0), id=F.col("doc_id")).columns == ["id", *COUNTS]


def test_long_lines_with_swapped_letters_are_different(spark):
    # Each half repeats the other with the letters swapped, ten times over.
    line = "a"
    for _ in range(10):
        line += line.translate(str.maketrans("ab", "ba"))
    other = line.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(f"{line}\n{other}\n{line}\n" + "c" * 3_000_000 + "\n" + "c" * 3_000_001,)], "text string")
    found = text_statistics(docs).first()
    assert (found["n_dup_lines"], found["n_distinct_words"]) == (1, 4)


def test_rules_cover_bad_rows_and_read_well():
    rng = np.random.default_rng(2)
    x, y = rng.random(900), rng.random(900)
    rules = quality_rules.learn({"x": x, "y": y}, (x > 0.8) & (y <= 0.5) | (x < 0.1))
    bad = np.any([r.covers({"x": x, "y": y}) for r in rules], axis=0)
    assert (bad == ((x > 0.8) & (y <= 0.5) | (x < 0.1))).mean() > 0.98
    assert any("x >" in str(r) and "y <=" in str(r) for r in rules)
    assert quality_rules.learn({"x": x}, np.zeros(900, bool)) == []
    assert quality_rules.learn({"x": np.zeros(0)}, np.zeros(0, bool)) == []


def test_prior_and_scores_from_good_and_unlabelled_rows_only():
    rng = np.random.default_rng(4)
    is_good = rng.random(6000) < 0.7
    unlabelled = {"x": np.where(is_good, rng.normal(0, 1, 6000), rng.normal(5, 1, 6000))}
    model = quality_classifier.fit({"x": rng.normal(0, 1, 3000)}, unlabelled)
    assert abs(model.prior - 0.7) < 0.07
    assert ((model.score(unlabelled) > 0.5) == is_good).mean() > 0.97
    nothing = quality_classifier.fit({"x": np.zeros(0)}, {"x": np.zeros(0)})
    assert nothing.score({"x": np.array([1.0, 2.0])}).tolist() == [0.5, 0.5]


def test_scores_as_expression_equal_scores_in_numpy(spark):
    rng = np.random.default_rng(5)
    model = quality_classifier.fit({"x": rng.random(300), "y": rng.random(300)}, {"x": rng.random(300) * 2, "y": rng.random(300)})
    values = {"x": rng.random(50) * 3, "y": rng.random(50)}
    rows = spark.createDataFrame(list(zip(values["x"].tolist(), values["y"].tolist())), "x double, y double")
    assert np.allclose([r[0] for r in rows.select(model.column()).collect()], model.score(values))


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    aside = docs.where(held_out(F.col("doc_id"))).join(labels, "doc_id")
    model = quality_classifier.learn_quality(docs, labels)
    scored = quality_classifier.score_documents(aside, model, quality=F.col("quality"))
    kept = {r["quality"]: r["kept"] for r in scored.groupBy("quality").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.05
    rules = quality_rules.learn_rules(docs, labels)
    judged = quality_rules.apply_rules(aside, rules, quality=F.col("quality"))
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.isnull("rejected_by").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.05


def test_no_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    scored = quality_classifier.score_documents(docs, model, doc_id=F.col("doc_id")).collect()
    assert len(scored) == len(TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in scored)
    assert quality_rules.learn_rules(docs, labels) == []
