import corpus_pipeline
from tessera import session


def test_stages_chain_and_each_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = session.materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        left, before = docs.count(), left
        assert 0 < left <= before
    mixed = corpus_pipeline.run(spark, folder)
    assert set(columns) <= set(mixed.columns)
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= kept


def test_near_copies_from_80_percent_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    other = words[:94] + [f"x{i}" for i in range(10)]  # 90 of 110 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, "something else")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}
