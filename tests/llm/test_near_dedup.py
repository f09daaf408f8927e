"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from daybook.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm import plain
from tests.llm.samples import BLANK_TEXTS, replace_words, prose, texts
from tests.support import create_df, sort_rows, collect_sorted


def test_groups_match_all_pairs_reference_with_small_blocks(spark):
    base, long_text = prose(1, 200), prose(2, 20_000)
    chain = [
        replace_words(base, *range(10, 10 + 12 * n_edits, 12)) for n_edits in range(12)
    ]
    cluster = [
        replace_words(prose(3, 110), *range(i, 110, 55 + i)) for i in range(5, 45)
    ]
    # Pairs with 20 vs. 17 and 20 vs. 16 shingles: exactly at the threshold, and just below it.
    boundary_cases = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("a", 24), ("a", 21), ("b", 24), ("b", 20))
    ]
    short_texts = ["One two", "one\n TWO", "two one", "É", "é"]
    edge_cases = [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        *short_texts,
        *boundary_cases,
        long_text,
        replace_words(long_text, 19_000),
    ]
    docs = list(
        enumerate([*edge_cases, *reversed(chain), *cluster, *map(prose, range(10, 30))])
    )
    result_df = mark_near_duplicates(texts(spark, docs), block_members=4)
    assert collect_sorted(result_df) == plain.near_duplicates(docs)


def test_keeps_one_row_per_group_with_null_ids_duplicates_and_column_name_collisions(
    spark,
):
    first, second = prose(1, 200), prose(2, 200)
    expected = [
        (4, first, "a"),
        (4, second, None),
        (None, prose(3), "b"),
        (6, None, "c"),
    ]
    duplicates = [expected[0], (None, first, "d"), (5, replace_words(second, 9), "e")]
    docs_df = create_df(
        spark, "doc_id bigint, text string, document string", expected + duplicates
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(mark_near_duplicates(texts(spark, []))) == []
