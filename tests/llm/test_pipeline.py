"""The corpus pipeline from raw documents to token ids."""

import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_the_last_encodes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    encoded = corpus_pipeline.run(spark, folder)
    assert 0 < encoded.count() < docs.count() and encoded.where("size(ids) > 0").count() > 0
