"""Licence notices against a plain search through all words, on made-up texts."""

import random

from pyspark.sql import functions as F

from lotlens.llm.license_scan import DETAILS, NAMES, confidence, find_notices, labels, words_of

PIECES = [
    "GNU General Public License", "gnu general", "public license, version 3", "Apache", "License", "CC BY-NC 4.0", "cc", "by", "BY CC", "the MIT License.", "MIT-license",
    "Version 2.0", "É MITé License", "Redistribution and use in source and binary forms, with no changes at all but one, are permitted",
    "Redistribution and use in source and binary forms, with or without modification, are permitted", "\n", "\x00", "free of charge", "obtaining a copy of this software",
    "Permission is hereby granted, free of charge, to all persons obtaining a copy of this software", "ＭＩＴ license",
]


def plain(text: str, templates) -> list[tuple[int, int, int]]:
    words, found = words_of(text), []
    for number, template in enumerate(templates):
        wording, phrases = template.parts()
        for at in range(len(words)):
            if all(words[at + off : at + off + len(p)] == p for off, p in phrases):
                found.append((number, at, sum(a == b for a, b in zip(wording, words[at:]))))
    return sorted(found)


def test_notices_equal_a_plain_search(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(400)] + [None, "", " ", "x" * 100_000, "gnu general public license " * 2000]
    templates = [*NAMES, *DETAILS]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    found = find_notices(docs, templates, doc_id=F.col("doc_id"))
    rows = found.select("*", labels(F.col("notices"), templates).alias("labels"), confidence(F.col("notices")).alias("score")).collect()
    assert len(rows) == len(texts) and {n["template"] for r in rows for n in r["notices"]} >= {0, 1, 2, 3, 10, 16}
    for r in rows:
        expected = plain(texts[r["doc_id"]] or "", templates)
        assert [tuple(n) for n in r["notices"]] == expected, texts[r["doc_id"]]
        assert r["n_words"] == len(words_of(texts[r["doc_id"]] or ""))
        assert r["labels"] == ",".join(sorted({templates[n].label for n, _, _ in expected}))
        assert (r["score"] == 0) == (not expected) and 0 <= r["score"] <= 1
    assert find_notices(docs.limit(0), templates).count() == 0
