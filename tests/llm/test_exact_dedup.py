"""Tests that exact deduplication is correct regardless of Bloom filter size."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from daybook.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_duplicate_candidates,
    mark_exact_duplicates,
)
from tests.llm.samples import prose, texts
from tests.support import create_df, sort_rows, collect_sorted


@pytest.mark.parametrize("filter_words", [1, 2**21])
def test_duplicate_groups_match_reference(spark, filter_words):
    long_text = prose(0, 50_000)
    edge_cases = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n b",
        "a\tb",
        " a b",
        "A b",
        "a\xa0b",
    ]
    docs = list(
        enumerate(
            [
                *edge_cases,
                long_text,
                long_text,
                long_text + "!",
                *["hot"] * 40,
                *map(prose, range(60)),
            ]
        )
    )
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in docs]
    expected = [
        (
            doc_id,
            first_id,
            normalized.count(text),
            first_id == doc_id,
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, first_id) in enumerate(
            zip(normalized, map(normalized.index, normalized))
        )
    ]
    assert (
        collect_sorted(
            mark_exact_duplicates(texts(spark, docs), filter_words=filter_words)
        )
        == expected
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(10_100).select((F.col("id") % 10_000).alias("value"))
    flagged = collect_sorted(
        flag_duplicate_candidates(df, F.col("value"), 10_100, 2**21)
    )
    assert all(is_candidate for value, is_candidate in flagged if value < 100)
    assert sum(is_candidate for value, is_candidate in flagged if value >= 100) < 300


def test_keeps_one_row_per_group_and_preserves_its_columns(spark):
    rows = [
        (None, "a", "x", 1),
        (2, "a", "y", 2),
        (2, "a", "y", 2),
        (None, "b", None, None),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, kept string, row int", rows)
    assert collect_sorted(drop_exact_duplicates(docs_df)) == sort_rows(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(mark_exact_duplicates(texts(spark, []))) == []
