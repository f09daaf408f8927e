"""Tests of the predefined queries on the sample corpus, against references and held-out labels."""

from zlib import crc32

import duckdb
import pytest

from daybook.llm import queries
from daybook.llm.corpus import Corpus
from tests.llm import plain
from tests.support import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def docs(spark, small_sample):
    return collect_sorted(Corpus(spark, small_sample).texts)


def test_exact_duplicates_match_reference_sql(spark, small_sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_sample}/documents.parquet").create_view("documents")
    expected = sort_rows(conn.sql(queries.EXACT_COPIES_SQL).fetchall())
    assert collect_sorted(queries.exact_copies(spark, small_sample)) == expected


def test_shards_record_size_and_checksum_of_every_document(spark, small_sample, docs):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    shards_df = queries.document_shards(spark, small_sample).where(
        "grown_shard IN (shard, 16)"
    )
    assert collect_sorted(shards_df.select("doc_id", "size", "text_crc32")) == [
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded
    ]


def test_near_duplicates_match_all_pairs_reference(spark, small_sample, docs):
    result_df = queries.near_duplicate_groups(spark, small_sample)
    assert collect_sorted(result_df) == plain.near_duplicates(docs)


def test_quality_scores_agree_with_held_out_labels(spark, medium_sample):
    labels_df = spark.read.parquet(f"{medium_sample}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, medium_sample)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.85
