"""The five-stage corpus pipeline over whole tables."""

import corpus_pipeline


def test_stages_pass_on_documents_and_end_in_token_ids(spark, data_dir):
    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*columns, "token_ids", "n_tokens"]
    assert result.where("n_tokens * 4 != length(token_ids)").count() == 0
    assert result.groupBy("text").agg({"doc_id": "count"}).where("`count(doc_id)` > 2").count() == 0
