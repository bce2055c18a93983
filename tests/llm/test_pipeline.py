"""The pipeline's stages one after the other, on a small table and on odd rows."""

import os

import corpus_pipeline
from lotlens.functions.plan import cut_lineage
from lotlens.llm.rows import table


def test_each_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        assert docs.columns == columns or len(counts) == 6
    start, good, different, apart, mixed, encoded = counts
    assert start > good > different > apart and apart <= mixed == encoded
    assert docs.where("not restored").count() == 0


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, row int, pass int"
    rows = [(None, None, None, None, None, "x", 1, 2), (1, "", "en", None, 0, None, None, None), (1, "", "en", None, 0, None, None, None)]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for held in (rows, []):
        docs = spark.createDataFrame(held, schema)
        for _, stage in corpus_pipeline.STAGES[1:]:
            docs = cut_lineage(stage(spark, docs, folder), "test")
        assert docs.count() <= 3 and (docs.count() > 0) == bool(held)
        assert corpus_pipeline.keep_good(spark, spark.createDataFrame(held, schema), folder).columns == [x.split()[0] for x in schema.split(", ")]
