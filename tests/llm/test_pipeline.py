"""The corpus pipeline on a small table: every stage's decisions hold in the result."""

import corpus_pipeline


def test_stages_in_turn(spark, sf_small):
    before = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs = before
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), "test-stage")
        assert docs.columns == before.columns
    mix = corpus_pipeline.run(spark, sf_small)
    assert mix.columns == [*before.columns, "copies"]
    assert 0 < mix.count() <= docs.count() <= before.count()
    assert {r.copies for r in mix.select("copies").distinct().collect()} <= {1, 2}


def test_an_existing_copies_column_is_replaced(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("*", "'old' as Copies")
    mix = corpus_pipeline.mix_to_weights(spark, docs, sf_small)
    assert mix.columns == [*docs.columns[:-1], "copies"] and {r.copies for r in mix.select("copies").distinct().collect()} <= {1, 2}
