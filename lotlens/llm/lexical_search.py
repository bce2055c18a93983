"""The documents that match each query best, by term weights, over all documents.

A document is a sparse vector of term frequencies damped by its length, a query one of term
weights, and their inner product is the score, in integers. Tasks build ball trees over
blocks of their documents and search them for all queries, each with what the task has found so far, and
pass on a query's best documents only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.plan import cut_lineage
from lotlens.llm.ball_tree import BallTree, Rows

#: Different terms of the queries that one pass over the documents looks for; more queries take more passes.
PASS_TERMS = 10_000
#: Documents in a tree.
BLOCK_ROWS = 10_000
#: Bytes of a text that are cut into terms at once.
PART = 1_000_000
#: A-Z in lower case; other ASCII characters than letters and digits end a term.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = 2**63 - 1


def term_counts(text: str | None) -> Counter:
    """How often each term, in UTF-8, stands in a text."""
    data = (text or "").encode().translate(TERM_BYTES)
    if len(data) <= PART:
        return Counter(data.split())
    found, at = Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PART)
        end = len(data) if end < 0 else end
        found.update(data[at:end].split())
        at = end
    return found


def _passes(queries: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, Counter]]]:
    """The queries in lists with at most ``PASS_TERMS`` different terms, or one query."""
    held, terms = [], set()
    for row in queries.select(item_id, text).distinct().toLocalIterator():
        found = term_counts(row[1])
        if held and len(terms | found.keys()) > PASS_TERMS:
            yield held
            held, terms = [], set()
        held.append((row[0], found))
        terms |= found.keys()
    if held:
        yield held


def _vectors(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: id, number of terms, and which of the vocabulary's terms it has how often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for body in batch[1]:
                found = term_counts(body.as_py())
                shared = sorted((vocabulary[t], n) for t, n in found.items() if t in vocabulary)
                sizes.append(sum(found.values()))
                terms.append([t for t, _ in shared])
                times.append([n for _, n in shared])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(terms, ints), pa.array(times, ints)], ["doc_id", "size", "terms", "times"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(counted, "doc_id long, size long, terms array<int>, times array<int>")


def _search(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int, width: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each query."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[] for _ in queries]

        def take(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks]).astype(np.int64)
            sizes = np.concatenate([c.value_lengths().to_numpy() for c in rows["terms"].chunks])
            # Integer division rounds down, as all these numbers are positive.
            damping = 75 + 25 * rows["size"].to_numpy() * n_docs // n_terms
            times = flat("times")
            values = 10**9 * times // (1000 * times + 12 * np.repeat(damping, sizes))
            tree = BallTree(Rows(rows["doc_id"].fill_null(NO_ID).to_numpy(), sizes, flat("terms"), values), width)
            for heap, (terms, weights) in zip(found, queries):
                tree.search(terms, weights, heap, k)

        held, n = [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                held.append(batch.slice(at, BLOCK_ROWS))
                n += len(held[-1])
                if n >= BLOCK_ROWS:
                    take(held)
                    held, n = [], 0
        if n:
            take(held)
        rows = [(q, -i, score) for q, heap in enumerate(found) for score, i in heap]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(best, "query int, doc_id long, score long")


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of each query's ``k`` best documents with a score above 0.

    Equal scores go by document id, null ids last. Ids are integers. Null texts have no terms. A repeated
    document is ranked as often as it is there, a repeated query once. Without documents or queries the result is empty.
    """
    out = []
    for items in _passes(queries, item_id, item_text):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(found for _, found in items))))}
        vectors = cut_lineage(_vectors(docs, doc_id, text, vocabulary), "term-vectors")
        total = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not total[0]:
            continue
        held_by = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = lambda t: floor(1000 * log((2 * total[0] + 2) / (2 * held_by.get(t, 0) + 1)))
        searched = []
        for _, found in items:
            terms = sorted(vocabulary[t] for t in found)
            times = {vocabulary[t]: n for t, n in found.items()}
            searched.append((np.array(terms, np.int64), np.array([weight(t) * times[t] for t in terms], np.int64)))
        best = _search(vectors, searched, *total, len(vocabulary), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ids = F.lit([i for i, _ in items]) if all(i is not None for i, _ in items) else F.array(*(F.lit(i).cast("long") for i, _ in items))
        out.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            F.get(ids, "query").cast("long").alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, out) if out else nothing
