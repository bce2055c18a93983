"""Repair the structure of conversations: blank, repeated and cut-off turns, and roles out of order.

Rows are sorted by conversation and turn over all partitions and numbered as they are
written, so a conversation of any length is cut into stretches of bounded size that stay in order.
Each stretch becomes a matrix of cheapest edits (``edit_grammar``), and a conversation is the product
of its stretches. Only one letter per turn takes part in this; texts are joined at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.plan import cut_lineage
from lotlens.llm.edit_grammar import INSERT_COST, transfer_matrices

#: Most turns in a stretch; a power of 2, so that stretches don't cross partitions.
STRETCH = 1024
#: Turns whose stretches share a grammar.
GRAMMAR_TURNS = 200_000
WHITE = " \t\n\x0b\x0c\r"
LETTERS = "ABCDEFGHIJKLMNOP"
STEP = "struct<cost: long, edits: string>"


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with their place in ``_row``: by conversation, turn, role and text. A null role or text is one space."""
    one_space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", one_space("role"), one_space("text")).withColumn("_text_key", F.sha2("text", 256))
    # The last key parts equal rows, which may be many.
    order = ["conv_id", "turn", "role", "_text_key", "_copy"]
    rows = rows.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(ending == "", 1).when(~ending.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return cut_lineage(
        rows.select(F.monotonically_increasing_id().alias("_row"), "conv_id", "turn", "role", "text", "_text_key",
                    role.alias("_role"), fault.alias("_fault")),
        "turns",
    )


def _with_letters(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``_row`` and the letter of each turn's role and first fault."""
    first = (
        rows.where("_fault != 1").groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_name"), F.col("_text_key").alias("_key"))
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_times")).where("_times > 1").drop("_times")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_name")) & (F.col("_text_key") == F.col("_key"))
    fault = F.when((F.col("_fault") != 1) & (F.col("_row") > F.col("_first")), 2).otherwise(F.col("_fault"))
    letter = F.substring(F.lit(LETTERS), F.col("_role") * 4 + fault + 1, F.lit(1))
    return rows.join(first, same, "left").select("conv_id", "_row", letter.alias("letter"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    step = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        at = 0
        letters = batch["letters"].to_pylist()
        while at < len(letters):
            end, size = at, 0
            while end < len(letters) and size < GRAMMAR_TURNS:
                size += len(letters[end])
                end += 1
            found = transfer_matrices(letters[at:end])
            steps = [[e and {"cost": e[0], "edits": e[1]} for e in found[s]] for s in letters[at:end]]
            part = batch.slice(at, end - at)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(steps, step)], [*part.schema.names, "matrix"])
            at = end


def _cheapest(matrices: Column) -> Column:
    """Cost and edits of a whole conversation from the matrices of its stretches in order."""
    states, none = F.array(*map(F.lit, range(4))), F.lit(None).cast(STEP)
    step = lambda cost, edits: F.struct(cost.cast("long").alias("cost"), edits.alias("edits"))
    joined = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), step(a["cost"] + b["cost"], F.concat(a["edits"], b["edits"])))
    onward = lambda so_far, matrix: F.transform(
        states, lambda q: F.array_min(F.transform(states, lambda p: joined(F.get(so_far, p), F.get(matrix, 4 * p + q)))))
    start = F.array(step(F.lit(0), F.lit("")), none, none, none)
    # A conversation ends with an assistant's turn, or has none at all.
    ends = ((0, ""), (2 * INSERT_COST, "IJ"), (INSERT_COST, "J"), (0, ""))
    return F.aggregate(matrices, start, onward, lambda last: F.array_min(F.array(
        *(joined(F.get(last, F.lit(s)), step(F.lit(cost), F.lit(edits))) for s, (cost, edits) in enumerate(ends)))))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A turn is blank
    without a character other than white space, a duplicate if role and text came earlier in the
    conversation, and truncated if its text doesn't end with a full stop, exclamation or question
    mark; the first of these counts. Blank turns and duplicates are deleted. The other edits are the cheapest
    that make roles alternate: new role 1, deletion 2, an empty turn put in 5, a truncated
    turn left in 5. Rows of the same turn go by role and text, null turns come first, null conversation ids
    are one conversation.

    The first table has one row per ``conv_id``: ``gaps`` in the numbering, counts of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours by role, ``cost`` and ``audit``, the edits' initials
    (D, I, K, R). The second has ``conv_id``, ``place`` to sort by, ``role`` and ``text``. No rows give two empty tables.
    """
    rows = _ordered(turns)
    stretches = _with_letters(rows).groupBy("conv_id", F.expr(f"_row div {STRETCH}").alias("_stretch")).agg(
        F.array_sort(F.collect_list(F.struct("_row", "letter"))).alias("held")
    ).select("conv_id", F.col("held")[0]["_row"].alias("first_row"), F.array_join("held.letter", "").alias("letters"))
    plans = stretches.mapInArrow(_matrices, f"conv_id {stretches.schema['conv_id'].dataType.simpleString()}, first_row long, letters string, matrix array<{STEP}>")
    plans = plans.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first_row", "letters", "matrix"))).alias("held"))
    plans = cut_lineage(
        plans.withColumn("best", _cheapest(F.col("held.matrix"))).select(
            "conv_id", F.array_join("held.letters", "").alias("letters"), "best.cost", "best.edits",
            F.transform("held", lambda s: F.struct(s["first_row"].alias("first"), F.length(s["letters"]).alias("turns"))).alias("stretches")),
        "edits",
    )

    count = lambda fault: (F.length("letters") - F.length(F.translate("letters", LETTERS[fault::4], ""))).cast("long")
    roles = F.translate("letters", LETTERS, "ssssuuuuaaaaxxxx")
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    gaps = rows.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    summary = plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", count(1).alias("blank"), count(2).alias("duplicate"), count(3).alias("truncated"),
        (F.length("letters") - 1 - legal).cast("long").alias("illegal"), "cost", F.translate("edits", "JS", "IR").alias("audit"))

    # Each turn's edit with the insertions before it; the last turn has those after it too.
    own = F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS](?:[IJ]*$)?"), F.lit(0))
    places = F.flatten(F.transform("stretches", lambda s: F.sequence(s["first"], s["first"] + s["turns"] - 1)))
    edits = plans.select(F.inline(F.arrays_zip(places.alias("_row"), own.alias("edit")))).where("edit != 'D'")
    each = rows.select("_row", "conv_id", "role", "text").join(edits, "_row").select(
        "*", F.posexplode(F.split("edit", "")).alias("_step", "_edit")).where("_edit not in ('', 'D')")
    role = F.when(F.col("_edit").isin("I", "R"), "user").when(F.col("_edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("_edit").isin("I", "J"), "").otherwise(F.col("text"))
    return summary, each.select("conv_id", F.struct("_row", "_step").alias("place"), role.alias("role"), text.alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of the conversation's lines ``role:text``.

    A digest needs its lines one after the other, so each conversation passes through one
    task, which holds a single batch at a time.
    """
    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    kind = lines.schema["conv_id"].dataType

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, done = None, None, []
        names, id_type = ["conv_id", "repaired_sha256"], None

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], id_type), pa.array([d[1] for d in done], pa.string())], names)

        for batch in batches:
            id_type = batch["conv_id"].type
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if state is None or conv != at:
                    if state is not None:
                        done.append((at, state.hexdigest()))
                    at, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_py().encode())
            yield out()
            done.clear()
        if state is not None:
            done.append((at, state.hexdigest()))
            yield out()

    return lines.mapInArrow(digested, f"conv_id {kind.simpleString()}, repaired_sha256 string")
