"""The stages that prepare documents, run together on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_only_remove_documents_and_encode_the_rest(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    found = corpus_pipeline.run(spark, small)
    assert found.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    rows = found.collect()
    assert len({r.doc_id for r in rows}) == len(rows) < documents.count()
    assert all(r.n_tokens == len(r.token_ids.split()) for r in rows)
    leaked = documents.join(spark.read.parquet(f"{small}/benchmark.parquet").select(F.col("text").alias("item")),
                            F.col("text").contains(F.col("item")), "left_semi")
    toxic = spark.read.parquet(f"{small}/labels.parquet").where("toxic = 1")
    kept = found.select("doc_id")
    assert kept.join(leaked, "doc_id", "left_semi").count() == 0
    assert kept.join(toxic, "doc_id", "left_semi").count() <= 0.2 * toxic.count()
