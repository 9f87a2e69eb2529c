"""The corpus pipeline, stage by stage, on small tables with added copies and with no rows at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.session import materialize
from quarry.sources.tables import load_table


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_drop_copies(spark, small_dir, empty):
    docs = load_table(spark, small_dir, "documents")
    copies = docs.withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.concat(F.lit(" \n"), "text")})
    docs = docs.limit(0) if empty else docs.unionByName(copies)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, small_dir))
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        assert empty or 0 < kept.count() <= docs.count(), name
        docs = kept
    texts = docs.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", "").alias("text"))
    assert texts.distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert (packed.count() == 0) == empty
