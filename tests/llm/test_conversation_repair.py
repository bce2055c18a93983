"""Conversation repair against a search through all edits, on turns made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from lotlens.llm import conversation_repair
from lotlens.llm.edit_grammar import repair_grammar, transfer_matrices

SCHEMA = "conv_id long, turn long, role string, text string, place string"
WHITE = " \t\n\x0b\x0c\r"


def faults(rows: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in rows:
        last = text.rstrip(WHITE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "none" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """All edits of each turn, with up to two insertions in each gap."""
    added = [(5 * n, "I" * n, [f"{r}:" for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    options = [added]
    for (role, text), fault in zip(rows, faults(rows)):
        own = [(2, "D", [])]
        if fault in ("none", "truncated"):
            extra = 5 * (fault == "truncated")
            own += [(extra, "K", [f"{role}:{text}"])] + [(1 + extra, "R", [f"{r}:{text}"]) for r in ("user", "assistant")]
        options += [own, added]
    best = None
    for chosen in itertools.product(*options):
        lines = [line for _, _, part in chosen for line in part]
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            whole = sum(c for c, _, _ in chosen), "".join(a for _, a, _ in chosen), lines
            best = min(best or whole, whole)
    return best


def illegal(rows: list[tuple[str, str]]) -> int:
    return sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", 2)
    rng = random.Random(5)
    texts = ["One.", "Two!", "cut", " \t", "", "Über?\n", "a.b", "One."]
    held = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for i in range(70)}
    rows = [(i, 2 * t, *turn, "extra") for i, turns in held.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    summary, repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    digests = {r[0]: r[1] for r in conversation_repair.digests(repaired).collect()}
    found = {r["conv_id"]: r for r in summary.collect()}
    assert found.keys() == held.keys()
    for i, turns in held.items():
        r, kinds = found[i], faults(turns)
        cost, audit, lines = cheapest(turns)
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r["illegal"] == illegal(turns) and r["gaps"] == len(turns) - 1
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, None, None, None, "x"), (None, 3, "user", "Hi.", "x"), (None, 3, "user", "Hi.", "x"), (1, 0, "user", "Same.", "x"), (1, 9, "assistant", "Ok.", "x")]
    summary, repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: tuple(r)[1:] for r in summary.collect()}
    assert found == {None: (0, 1, 1, 0, 2, 6, "DDD"), 1: (8, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(r) for r in repaired.orderBy("place").select("role", "text").collect()] == [("user", "Same."), ("assistant", "Ok.")]
    for part in conversation_repair.repair(spark.createDataFrame([], SCHEMA)):
        assert part.count() == 0


def test_a_long_conversation_is_the_product_of_its_stretches(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(1, t, rng.choice(["user", "assistant"]), f"Turn {t}" + rng.choice([".", ".", ""]), "x") for t in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    long = conversation_repair.repair(turns)[0].first()
    monkeypatch.setattr(conversation_repair, "STRETCH", 64)
    assert conversation_repair.repair(turns)[0].first() == long
    assert len(long["audit"].replace("I", "")) == 3000


def test_the_grammar_spells_out_its_sequences():
    rng = random.Random(8)
    sequences = [tuple(rng.choices(range(4), k=rng.randrange(1, 40))) for _ in range(60)] + [(1,) * 33]
    rules, left = repair_grammar(sequences, 4)
    spelled = lambda s: [s] if s < 4 else [x for part in rules[s - 4] for x in spelled(part)]
    assert [tuple(x for s in symbols for x in spelled(s)) for symbols in left] == sequences
    pairs = [p for symbols in left for p in zip(symbols[::2], symbols[1::2])]
    assert len(rules) > 10 and len(pairs) < 200
    assert transfer_matrices(["", "F", "F"]).keys() == {"F"}


@pytest.mark.parametrize("letters, cost, edits", [("EI", 0, "KK"), ("IE", 4, "DD"), ("IEI", 2, "DKK"), ("HL", 4, "DD")])
def test_known_edits(letters, cost, edits):
    assert transfer_matrices([letters])[letters][0 if edits == "DD" else 3] == (cost, edits)
