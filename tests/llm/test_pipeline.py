"""The stages one after the other, on the smallest tables."""

import os

import corpus_pipeline
from shelfwise.llm.common import table


def test_each_stage_takes_what_the_one_before_left(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        # A mix may take a few documents twice.
        assert 0 < docs.count() <= before * (1.1 if name == "domain mix" else 1)
        before = docs.count()
    encoded = corpus_pipeline.encode_texts(spark, docs, folder)
    assert encoded.count() == before
    assert encoded.where("n_tokens * 4 != length(ids)").isEmpty()
