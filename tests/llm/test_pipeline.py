"""The whole pipeline on a small folder: stages chain and their decisions hold."""

from __future__ import annotations

import corpus_pipeline
from shoplens.llm import queries
from shoplens.llm.common import staged


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= left, name
        left = docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == left


def test_queries_return_a_row_for_every_document_or_page(spark, odd):
    docs, pages = (spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("documents", "pages"))
    for query in (queries.document_shards, queries.quality_verdicts, queries.token_file_digests, queries.near_duplicates, queries.personal_data_spans):
        assert query(spark, odd).count() == docs
    assert queries.page_texts(spark, odd).count() == pages
    assert queries.packed_sequences(spark, odd).filter("piece = 0").count() == docs
    assert queries.section_tokens(spark, odd).filter("section = 0").count() == docs
    queries.leaked_benchmark_items(spark, odd).collect()
