"""Allow or block URLs by rules kept as a sorted array of 64-bit digests.

A rule is a host and the start of a path. It is looked up, not matched: a URL is covered by
the rules for its host and the domains above it, with the starts of its path that have the
length of some rule's path. All these keys of a batch are hashed and found in the digest
array by one binary search; the rule's full text, stored beside it, then rules out that two
texts merely share a digest. Executors map the file into memory, so its workers share one copy.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERDICTS = ALLOW, BLOCK, LISTED = "allow", "block", "listed"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case, and its path. Both are empty for null and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def write_rules(folder: str, rules: Iterable[tuple[str, str, str]], blocked_hosts: Iterable[str] = ()) -> str:
    """Write the index of (verdict, host, path) rules and of blocked hosts to a new file in ``folder``.

    Of repeated rules the first counts, and a rule counts before a blocked host of the same text.

    The file holds the number of rules, their digests in order, where each text ends, the
    verdicts and the texts.
    """
    known: dict[str, str] = {}
    for verdict, host, path in [*rules, *((LISTED, host, "") for host in blocked_hosts)]:
        known.setdefault(host + path, verdict)
    order = sorted((xxhash.xxh64_intdigest(key), key) for key in known)
    texts = [key.encode() for _, key in order]
    target = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.bin")
    with open(target, "wb") as out:
        out.write(np.uint64(len(order)).tobytes())
        out.write(np.array([digest for digest, _ in order], np.uint64).tobytes())
        out.write(np.cumsum([len(t) for t in texts], dtype=np.uint64).tobytes())
        out.write(bytes(VERDICTS.index(known[key]) for _, key in order))
        out.write(b"".join(texts))
    return target


class Rules:
    """The index in a file, mapped into memory."""

    def __init__(self, path: str):
        held = np.memmap(path, np.uint8, "r")
        n = int(held[:8].view(np.uint64)[0])
        self.digests, self.ends = held[8 : 8 + 8 * n].view(np.uint64), held[8 + 8 * n : 8 + 16 * n].view(np.uint64)
        self.verdicts, self.texts = held[8 + 16 * n : 8 + 17 * n], held[8 + 17 * n :]

    def find(self, keys: list[str]) -> np.ndarray:
        """The place of each key's rule, or -1."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        for i, key in enumerate(keys):
            while at[i] < len(self.digests) and self.digests[at[i]] == wanted[i] and self.text(at[i]) != key:
                at[i] += 1
        hit = at < len(self.digests)
        hit[hit] = self.digests[at[hit]] == wanted[hit]
        return np.where(hit, at, -1)

    def verdict(self, i: int) -> str:
        return VERDICTS[self.verdicts[i]]

    def text(self, i: int) -> str:
        start = int(self.ends[i - 1]) if i else 0
        return bytes(self.texts[start : int(self.ends[i])]).decode()


def covering(host: str, path: str, lengths: Iterable[int]) -> list[str]:
    """Keys of all rules that would cover a URL, the longest first."""
    labels = host.split(".") if host else []
    keys = {".".join(labels[i:]) + path[:n] for i in range(len(labels)) for n in lengths if n <= len(path)}
    return sorted(keys, key=lambda k: (-len(k), k))


def judge(
    spark: SparkSession, pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url",
    blocked_hosts: Iterable[str] = (), **kept: Column
) -> DataFrame:
    """The columns ``kept``, host, path, rule and verdict of each row.

    The longest rule that covers the URL decides. Without one, ``rule`` is null, and the URL is blocked
    if its host is one of ``blocked_hosts`` or below one, else allowed. Rules that end in the middle of a path's part cover what starts like that. A null
    URL, or one without ``://``, has no host and no rule. Repeated rows are judged alike.
    """
    rules = list(rules)
    lengths = sorted({0, *(len(path) for _, _, path in rules)})
    file = write_rules(tempfile.mkdtemp(prefix="url-rules-"), rules, blocked_hosts)
    spark.sparkContext.addFile(file)
    name = os.path.basename(file)
    host, path = host_and_path(F.col(url))
    rows = pages.select(*(c.alias(k) for k, c in kept.items()), host.alias("host"), path.alias("path"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Rules(SparkFiles.get(name))
        for batch in batches:
            keys = [covering(h, p, lengths) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            found = iter(index.find([k for each in keys for k in each]).tolist())
            hits = [[i for i in [next(found) for _ in each] if i >= 0] for each in keys]
            first = [next((i for i in each if index.verdict(i) != LISTED), None) for each in hits]
            columns = [
                pa.array([None if i is None else index.text(i) for i in first], pa.string()),
                pa.array([(BLOCK if each else ALLOW) if i is None else index.verdict(i) for i, each in zip(first, hits)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, [*batch.schema.names, "rule", "verdict"])

    return rows.mapInArrow(judged, T.StructType([*rows.schema.fields]).add("rule", "string").add("verdict", "string"))
