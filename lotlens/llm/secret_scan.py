"""Find credentials in texts, and tell live-looking ones from examples by who has them.

Patterns give the certain findings. Beside them, every long mixed string is a candidate.
Placeholders and sample keys from manuals are copied into many repositories of many owners;
a real credential stays with one owner, however often that owner repeats it. So candidates are
counted over the whole corpus by distinct owner and repository, by their hash, and those of few
owners are reported as ``live``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.functions.plan import write_stage
from lotlens.llm.rows import numbered

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # A run of 32 or more; shorter runs never count, so they need not be matched.
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "live")
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
PIECE = re.compile("[A-Za-z0-9]{20,}")
#: Every finding contains a match of this, and few texts do; Arrow checks it much faster than Python.
POSSIBLE = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]|[A-Za-z0-9+/_=-]{20}"""
SPANS = "array<struct<start: long, rank: int, end: long>>"
CANDIDATES = "array<struct<start: long, end: long, hash: binary>>"


def key_like(run: str) -> bool:
    """Whether a run's characters are mixed as in generated keys, and not as in words joined by signs, or numbers."""
    if len(set(run)) < 8 or not re.search("[A-Za-z]", run):
        return False
    lower, upper = len(re.findall("[a-z]", run)), len(re.findall("[A-Z]", run))
    digits = len(re.findall("[0-9]+", run))
    if not digits:
        # Words have few capitals, random letters as many as small ones.
        return min(lower, upper) * 5 >= len(run)
    # Words of one case with a number or two are joined by signs; keys of one case are in one piece.
    return digits >= 3 or (lower > 0 and upper > 0) or any(re.search("[0-9]", x) and re.search("[A-Za-z]", x) for x in PIECE.findall(run))


def find(text: str) -> tuple[list[dict], list[dict]]:
    """Spans of the patterns, and candidates with their hashes; positions count characters."""
    spans, values = [], {}
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                spans.append({"start": m.start(), "rank": rank, "end": m.end()})
                values[m.span(group)] = m[group]
    for m in MIXED.finditer(text):
        if key_like(m[0]):
            values[m.span()] = m[0]
    return spans, [{"start": a, "end": b, "hash": hashlib.sha256(v.encode()).digest()} for (a, b), v in sorted(values.items())]


def scan(
    docs: DataFrame, text: str, repository: Column, owner: Column, *, max_owners: int = 3, max_repositories: int = 10, **kept: Column
) -> DataFrame:
    """Per row: the columns ``kept`` and ``spans``, ordered, each with start, rank, end, owners and repositories.

    ``rank`` is the place of the span's kind in ``KINDS``; ``end`` is exclusive. Pattern spans
    are always there. A candidate of one owner adds a ``live`` span, with the numbers, and so does one of
    at most ``max_owners`` owners with ``max_repositories`` repositories each on average. A null text has no spans, a null owner or
    repository is one like any other, repeated rows have the same spans and count once.
    """
    rows = numbered(docs, **kept, _repository=repository, _owner=owner, _text=F.col(text))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            possible = pc.match_substring_regex(batch["_text"], POSSIBLE).to_pylist()
            pairs = [find(body.as_py()) if maybe else ([], []) for body, maybe in zip(batch["_text"], possible)]
            columns = [pa.array([p[i] for p in pairs], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, names)

    long = pa.int64()
    kinds = (
        pa.list_(pa.struct([("start", long), ("rank", pa.int32()), ("end", long)])),
        pa.list_(pa.struct([("start", long), ("end", long), ("hash", pa.binary())])),
    )
    names = [*rows.columns[:-1], "spans", "candidates"]
    schema = rows.drop("_text").schema
    for name, kind in (("spans", SPANS), ("candidates", CANDIDATES)):
        schema = schema.add(name, T.DataType.fromDDL(kind))
    scanned, _ = write_stage(rows.mapInArrow(found, schema), "secret-candidates")

    each = scanned.select("_row", "_repository", "_owner", F.inline("candidates"))
    spread = (
        each.select("hash", "_owner", "_repository").distinct()
        .groupBy("hash", "_owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .where((F.col("owners") == 1) | (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories * F.col("owners")))
    )
    span = lambda rank: F.struct("start", rank.cast("int").alias("rank"), "end", "owners", "repositories")
    live = each.join(spread, "hash").groupBy("_row").agg(F.collect_list(span(F.lit(len(PATTERNS)))).alias("live"))
    none = F.lit(None).cast("long")
    certain = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), none.alias("owners"), none.alias("repositories")))
    every = F.array_sort(F.concat(certain, F.coalesce("live", F.array().cast(
        "array<struct<start: long, rank: int, end: long, owners: long, repositories: long>>"))))
    return scanned.join(live, "_row", "left").select(*kept, every.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
