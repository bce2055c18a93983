"""Groups of documents whose sets of word n-grams are similar, found exactly.

Similar sets share most of their elements. So if all sets are put in one order and each gives its
first few elements, one more than it may lack of a similar set, two similar sets have one of these in common: it is a
signature they share. Documents that share a signature, directly or through others, form a block.
Within a block the sets are compared by T-occurrence search. No similar pair is missed, rare and
common n-grams alike. The order starts with the n-grams that fewest documents share, counted over all of
them, so text that many documents quote seldom brings these together.

What is shuffled is 4 bytes for each n-gram to count them, then a signature for about every fifth, then the sets of
documents in blocks. Documents with equal sets are one from the start. A task passes on one document per
signature and batch, so a signature that a third of the table shares is a few rows, and large
blocks are compared piece by piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.graph import components
from lotlens.functions.plan import write_stage
from lotlens.llm.overlap import links
from lotlens.llm.rows import SMALL, free_shuffles, held, numbered, without
from lotlens.llm.spans import chunks, mixed

#: N-grams that a task compares at once; larger blocks are split.
BLOCK_ELEMENTS = 2_000_000
#: Signatures that a task holds before it passes them on.
BATCH = 2_000_000
#: Slots of the filter that leaves out documents in no block.
SLOTS = 2**24
#: Slots of the table of common n-grams, two bits each.
COMMON_SLOTS = 2**27
#: Ranges of slots, each counted by itself.
RANGES = 2**12
#: Different documents that an n-gram of level 1, 2 and 3 is in, at least.
LEVELS = (2, 8, 64)


def _sets(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, int]]:
    """The sorted set of n-gram hashes of each text, and a hash of the set: 0 for the empty one."""
    for _, texts in chunks(column, lower=True):
        value, _, at = texts.runs(n)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            own = np.sort(value[a:b])
            if b - a > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            yield own, int((mixed(own + np.uint64(1)).sum(dtype=np.uint64) | np.uint64(1)).astype(np.int64)) if b > a else 0


def marked(common: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The level of each element's slot in ``common``: 0 where no two documents share the element."""
    slot = own & np.uint64(COMMON_SLOTS - 1)
    return (common[slot >> np.uint64(2)] >> (slot & np.uint64(3)).astype(np.uint8) * np.uint8(2)) & np.uint8(3)


def signatures(own: np.ndarray, num: int, den: int, common: np.ndarray | None = None) -> np.ndarray:
    """The first elements of a set, by level in ``common`` and then by hash: one more than a similar set may lack."""
    if common is not None:
        own = own[np.argsort(marked(common, own), kind="stable")]
    return own[: len(own) + -num * len(own) // den + 1] if len(own) else own


def _mapped(rows: DataFrame, schema: str, of: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in of(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found[k]) for k in names], names)

    return rows.mapInArrow(run, schema)


def common_elements(texts: DataFrame, n: int) -> np.ndarray:
    """The level of each slot, by the number of different documents that share an n-gram, counted over all texts.

    A slot has the level of its most common n-gram, so the table has the same size for any texts. Each n-gram is shuffled
    as 4 bytes: what its range doesn't say of its slot, 9 more bits of its hash, and 8 bits that tell documents apart.
    Levels only say which n-grams to look at first, so those that look alike cost no link.
    """
    width = COMMON_SLOTS // RANGES

    def ranges(held: dict[int, np.ndarray]) -> dict:
        value = np.empty(sum(map(len, held.values())), np.uint64)
        at = 0
        for node, own in held.items():
            slot, more = own & np.uint64(COMMON_SLOTS - 1), own // np.uint64(COMMON_SLOTS) & np.uint64(511)
            value[at : at + len(own)] = slot << np.uint64(17) | more << np.uint64(8) | np.uint64(node >> 8 & 255)
            at += len(own)
        value.sort()
        value = value[np.append(True, value[1:] != value[:-1])]
        first = np.searchsorted(value, np.arange(RANGES + 1, dtype=np.uint64) * np.uint64(width << 17))
        used = np.flatnonzero(np.diff(first))
        bounds = (np.append(first[used], len(value)) * 4).astype(np.int32)
        data = (value % np.uint64(width << 17)).astype(np.uint32)
        elements = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return {"number": used.astype(np.int32), "elements": elements}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, total = {}, 0
        for batch in batches:
            for own, node in _sets(batch["text"], n):
                if node and node not in held:
                    held[node] = own
                    total += len(own)
                    if total > BATCH:
                        yield ranges(held)
                        held, total = {}, 0
        if held:
            yield ranges(held)

    def levels(rows: pa.Table) -> pa.Table:
        value = np.unique(np.frombuffer(b"".join(rows["elements"].to_pylist()), np.uint32))
        element, documents = np.unique(value >> np.uint32(8), return_counts=True)
        level = np.zeros(width, np.uint8)
        np.maximum.at(level, element >> np.uint32(9), np.searchsorted(LEVELS, documents, "right").astype(np.uint8))
        packed = (level.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
        return pa.table({"number": rows["number"][:1], "levels": pa.array([packed.tobytes()], pa.binary())}).slice(0, int(level.any()))

    found = np.zeros(COMMON_SLOTS // 4, np.uint8)
    counted = _mapped(texts, "number int, elements binary", of).groupBy("number").applyInArrow(levels, "number int, levels binary")
    for number, packed in counted.collect():
        found[number * width // 4 : (number + 1) * width // 4] = np.frombuffer(packed, np.uint8)
    return found


def _postings(texts: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """(signature, node): documents by signature, a document being the hash of its set."""
    shared = texts.sparkSession.sparkContext.broadcast(common_elements(texts, n))

    def passed_on(held: list[np.ndarray], nodes: list[int]) -> dict:
        name = np.concatenate(held).astype(np.int64)
        node = np.repeat(np.array(nodes, np.int64), [len(x) for x in held])
        order = np.argsort(name, kind="stable")
        first = np.concatenate([[True], name[order][1:] != name[order][:-1]])
        leader = node[order[first]][np.cumsum(first) - 1]
        # Later holders of a signature are tied to its first one here, by a name made from that one.
        tied = np.unique(np.stack([leader, node[order]], 1)[~first], axis=0)
        tied = tied[tied[:, 0] != tied[:, 1]]
        tie = mixed(tied.astype(np.uint64) + np.uint64(7)).astype(np.int64)[:, 0]
        # A document's signatures stay together, so its repeated hash takes little room in a compressed shuffle.
        passed = np.sort(order[first])
        return {"signature": np.concatenate([name[passed], tie, tie]), "node": np.concatenate([node[passed], tied[:, 0], tied[:, 1]])}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, nodes, total, seen = [], [], 0, set()
        for batch in batches:
            for own, node in _sets(batch["text"], n):
                if node and node not in seen:
                    seen.add(node)
                    # A copy, so that the rest of the set isn't held with them.
                    held.append(signatures(own, num, den, shared.value).copy())
                    nodes.append(node)
                    total += len(held[-1])
                    if total > BATCH:
                        yield passed_on(held, nodes)
                        held, nodes, total, seen = [], [], 0, set()
        if total:
            yield passed_on(held, nodes)

    return _mapped(texts, "signature long, node long", of)


def _ties(postings: DataFrame) -> DataFrame:
    """(a, b): each document with the one before it under the same signature."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        last = np.zeros((2, 1), np.int64)
        for batch in batches:
            name, node = (np.concatenate([x, batch[k].to_numpy()]) for x, k in zip(last, ("signature", "node")))
            same = np.flatnonzero((name[1:] == name[:-1]) & (node[1:] != node[:-1]))
            pairs = np.unique(np.sort(np.stack([node[same], node[same + 1]], 1), 1), axis=0)
            last = np.stack([name[-1:], node[-1:]])
            yield {"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()}

    return _mapped(postings.repartition("signature").sortWithinPartitions("signature"), "a long, b long", of)


def _members(texts: DataFrame, n: int, blocks: DataFrame) -> DataFrame:
    """(node, elements): the sets of documents in blocks, and of a few others."""
    slot = F.pmod(F.shiftright("node", 1), F.lit(SLOTS)) + 1  # Spark's bitmaps count from 1.
    maps = blocks.groupBy(F.bitmap_bucket_number(slot).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(SLOTS // 8, np.uint8)
    for number, bits in maps.collect():
        found[(number - 1) * len(bits) : number * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        def wanted(slot: int) -> bool:
            return bool(shared.value[slot >> 3] >> (slot & 7) & 1)

        for batch in batches:
            found = {node: own.tobytes() for own, node in _sets(batch["text"], n) if node and wanted((node >> 1) % SLOTS)}
            yield {"node": np.array(list(found), np.int64), "elements": pa.array(list(found.values()), pa.binary())}

    return _mapped(texts, "node long, elements binary", of)


def _links(members: DataFrame, blocks: DataFrame, sizes: DataFrame, num: int, den: int) -> DataFrame:
    """(a, b): links that connect each group of similar sets."""
    # Blocks are split by what is known of their sizes, so the sets themselves only move to their tasks.
    sized = blocks.join(sizes.select("node", "n_shingles").distinct(), "node")
    pieces = sized.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).alias("pieces"))
    own = F.pmod(F.xxhash64("node"), F.col("pieces"))
    places = blocks.join(pieces, "root").select("node", "root", "pieces", own.alias("own"))
    places, _ = write_stage(places, "ngram-places")
    if places.count() <= SMALL:
        places = F.broadcast(places)
    # Every two pieces of a block meet in one task.
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    dealt = members.join(places, "node").withColumn("other", other).select(
        "node", "elements", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task")
    )

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task, held = None, {}
        for batch in batches:
            for name, node, elements in zip(*(batch[k] for k in ("task", "node", "elements"))):
                if name.as_py() != task:
                    yield compared(held)
                    task, held = name.as_py(), {}
                held[node.as_py()] = np.frombuffer(elements.as_py(), np.uint64)
        yield compared(held)

    def compared(held: dict[int, np.ndarray]) -> dict:
        nodes = np.array(list(held), np.int64)
        pairs = np.array(links(list(held.values()), num, den), np.int64).reshape(-1, 2)
        return {"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]}

    return _mapped(dealt.repartition("task").sortWithinPartitions("task"), "a long, b long", of)


def similar_groups(
    docs: DataFrame, n: int = 5, num: int = 80, den: int = 100, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: _row, doc_id, n_shingles, component_id and kept.

    A document's set holds the runs of ``n`` words of its text, in lower case for A to Z; a shorter
    text is one run. Documents are linked when ``den`` times the intersection is at least ``num`` times
    the union, and ``component_id`` is the smallest id that links lead to. ``kept`` marks one row of each
    group, the one with that id; of repeated ids the first row. Null and empty texts have
    an empty set and are linked with nothing, null ids come last. An empty table gives an empty one.
    N-grams are compared by 64-bit hashes. ``_row`` is the row's number as ``numbered`` gives it.
    """
    return _groups(numbered(docs, doc_id=F.col(doc_id), text=F.col(text)), n, num, den)


def _groups(rows: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """``similar_groups`` of rows with the columns _row, doc_id and text."""
    texts = rows.select("text")

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sizes, nodes = zip(*((len(own), node) for own, node in _sets(batch["text"], n))) if batch.num_rows else ((), ())
            yield {"_row": batch["_row"], "doc_id": batch["doc_id"], "n_shingles": np.array(sizes, np.int64), "node": np.array(nodes, np.int64)}

    id_type = rows.schema["doc_id"].dataType.simpleString()
    sizes, _ = write_stage(_mapped(rows, f"_row long, doc_id {id_type}, n_shingles long, node long", sized), "ngram-sizes")
    blocks, _ = write_stage(components(_ties(_postings(texts, n, num, den)), "a", "b"), "ngram-blocks")
    # The signatures take about as much disk as the sets that are shuffled next.
    free_shuffles(rows.sparkSession)
    found = components(_links(_members(texts, n, blocks), blocks, sizes, num, den), "a", "b")

    group = F.when(F.col("n_shingles") == 0, F.xxhash64("_row")).otherwise(F.coalesce("root", "node"))
    grouped = sizes.join(found, "node", "left").withColumn("group", group)
    first = grouped.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    return grouped.join(first, "group").select(
        "_row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("_row") == F.col("first._row")).alias("kept")
    )


def keep_one(docs: DataFrame, n: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """One row of each group of similar documents, with all its columns."""
    rows = held(docs)
    texts = rows.select("_row", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    return without(rows, _groups(texts, n, num, den).where(~F.col("kept")))
