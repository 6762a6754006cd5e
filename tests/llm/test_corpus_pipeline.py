import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_lose_only_what_they_should(spark):
    folder = data_dir("sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns, name
    result = corpus_pipeline.run(spark, folder)
    rows = result.select("doc_id", "n_tokens").collect()
    known = {r.doc_id for r in first.select("doc_id").collect()}
    assert len({r.doc_id for r in rows}) > 0.6 * len(known) and {r.doc_id for r in rows} <= known
