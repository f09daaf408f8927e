"""Tests that line deduplication keeps the same lines as a brute-force all-pairs comparison."""

import random
import re
from string import ascii_letters
from unittest import mock

import pytest

from daybook.llm.line_dedup import dedup_lines
from daybook.llm.line_shingles import LineSimilarity
from daybook.storage.scratch import Workspace
from tests.llm import plain
from tests.llm.samples import BLANK_TEXTS, replace_words, prose, texts
from tests.support import create_df, sort_rows, physical_plan, collect_sorted


@pytest.mark.parametrize("size", [5, 10])
def test_matches_all_pairs_reference(spark, size):
    base, long_text = prose(1, 60), prose(2, 8_000)
    chain = [replace_words(base, *range(3, 3 + 6 * n_edits, 6)) for n_edits in range(9)]
    footers = [
        f"{prose(n, 20)}\n\nMenu\n{replace_words(prose(3, 50), n)}"
        for n in range(10, 40)
    ]
    edge_cases = [
        *BLANK_TEXTS,
        "x\nx\n\n\nx\ny",
        "ab " * 900,
        "ab " * 901,
        long_text,
        replace_words(long_text, 7_000),
    ]
    docs = list(enumerate([*edge_cases, *chain[::2], "\n".join(chain[1::2]), *footers]))
    deduped_df = dedup_lines(texts(spark, docs), LineSimilarity(shingle_chars=size))
    assert collect_sorted(deduped_df) == plain.dedup_lines(docs, size)


def test_detects_short_lines_at_similarity_threshold(spark):
    size = LineSimilarity().shingle_chars
    rng = random.Random(0)
    n_pairs = 3_000
    lines = []
    # Synthetic lines of up to 40 characters. The first of a pair has 80% of the second's shingles.
    for prefix_len in rng.choices(range(1, (41 - size) // 5 + 1), k=n_pairs):
        line = "".join(rng.choices(ascii_letters, k=5 * prefix_len + size - 1))
        lines += [line[prefix_len:], line]
    docs = list(enumerate(lines))
    expected = plain.dedup_lines(docs)
    assert sum(n_removed for *_, n_removed in expected) == n_pairs
    mismatches = set(collect_sorted(dedup_lines(texts(spark, docs)))) - set(expected)
    assert not any(n_removed for *_, n_removed in mismatches)
    # A recall of 0.999 misses 3 pairs on average, and more than 8 for one seed in 260.
    assert len(mismatches) <= 8


def test_detects_short_lines_differing_by_one_word(spark):
    docs, expected, rng = [], [], random.Random(0)
    # Synthetic line pairs that differ by the longest word that still leaves them 80% similar.
    for length in range(60, 101):
        word_len = (length - 40) // 9
        prefix, suffix = (
            "".join(rng.sample(ascii_letters, n)) for n in (40, length - word_len - 42)
        )
        line, variant = (f"{prefix} {letter * word_len} {suffix}" for letter in "xy")
        docs += [(length, line), (100 + length, variant)]
        expected += [(length, line, 0), (100 + length, "", 1)]
    assert collect_sorted(dedup_lines(texts(spark, docs))) == sort_rows(expected)


def test_chance_bucket_collisions_do_not_fetch_lines(spark):
    rng = random.Random(0)
    # Synthetic lines that share a quarter of their shingles, plus one near duplicate.
    prefix, *suffixes = (
        "".join(rng.choices(ascii_letters, k=n)) for n in [29] + [75] * 1_000
    )
    docs = list(enumerate(prefix + suffix for suffix in [*suffixes, suffixes[0] + "!"]))
    original_bitmaps = LineSimilarity.bitmaps
    fetched_counts = []

    def spy_bitmaps(similarity, lines, key):
        fetched_counts.append(lines.count())
        return original_bitmaps(similarity, lines, key)

    with mock.patch.object(LineSimilarity, "bitmaps", spy_bitmaps):
        deduped = collect_sorted(dedup_lines(texts(spark, docs)))
    assert [doc_id for doc_id, _, n_removed in deduped if n_removed] == [1_000]
    assert fetched_counts[0] <= 40


def test_large_cluster_dissimilar_to_pivot_avoids_all_pairs_verification(spark):
    base, cluster_size = prose(1, 60), 400
    dissimilar_pivot = replace_words(base, *range(3, 53, 5))
    docs = list(
        enumerate([dissimilar_pivot] * 4 + [f"{base} {n}" for n in range(cluster_size)])
    )
    original_keep_alike = LineSimilarity.keep_alike
    pair_counts = []

    def spy_keep_alike(similarity, pairs, *columns):
        pair_counts.append(pairs.count())
        return original_keep_alike(similarity, pairs, *columns)

    with mock.patch.object(LineSimilarity, "keep_alike", spy_keep_alike):
        deduped = collect_sorted(dedup_lines(texts(spark, docs)))
    assert [doc_id for doc_id, _, n_removed in deduped if not n_removed] == [0, 4]
    assert sum(pair_counts) < cluster_size * cluster_size // 8


def test_large_cluster_prunes_near_miss_pairs_but_finds_rare_matches(
    spark, monkeypatch
):
    monkeypatch.setattr("daybook.llm.line_dedup._TILE_LINES", 128)
    monkeypatch.setattr("daybook.llm.line_dedup._HAND_GROWTH", 8, raising=False)
    rng = random.Random(0)
    cluster_size = 600
    n_near_misses = 60
    # Synthetic near misses, 79% similar to the cluster. Only the first joins it, via a bridge line.
    base, *suffixes = (
        "".join(rng.choices(ascii_letters, k=n)) for n in [84] + [21] * n_near_misses
    )
    cluster = [f"{base}{n:03}" for n in range(cluster_size)]
    lines = [
        *[base] * 4,
        *cluster,
        base + suffixes[0][:10],
        *(base + suffix for suffix in suffixes),
    ]
    original_keep_alike = LineSimilarity.keep_alike
    pair_counts = []

    def spy_keep_alike(similarity, pairs, *columns):
        pair_counts.append(pairs.count())
        return original_keep_alike(similarity, pairs, *columns)

    with mock.patch.object(LineSimilarity, "keep_alike", spy_keep_alike):
        deduped = collect_sorted(dedup_lines(texts(spark, list(enumerate(lines)))))
    assert [text for _, text, _ in deduped if text] == [
        base,
        *(base + suffix for suffix in suffixes[1:]),
    ]
    assert sum(pair_counts) < cluster_size * n_near_misses // 4


def test_minhash_shuffles_lines_once(spark):
    lines_df = create_df(
        spark, "digest bigint, line string", [(1, "one"), (1, "one"), (2, "two")]
    )
    signatures_df = LineSimilarity().sign(lines_df, ["digest"])
    assert physical_plan(signatures_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted(signatures_df.select("digest", "copies")) == [(1, 2), (2, 1)]


def test_minhash_avoids_conditional_aggregation_per_bin(spark):
    rows = [(1, "ab " * 3), (2, "ab " * 900), (3, "cd " * 3)]
    signatures_df = LineSimilarity().sign(
        create_df(spark, "digest bigint, line string", rows), ["digest"]
    )
    assert "min(CASE" not in physical_plan(signatures_df)
    short_sig, long_sig, other_sig = (
        row[2:] for row in signatures_df.orderBy("digest").collect()
    )
    assert short_sig == long_sig
    assert len({*short_sig[0], *other_sig[0]}) == 2 * LineSimilarity().bands


def test_minhash_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("daybook.operators.sizing.FILE_BYTES_PER_TASK", 8)
    original_store = Workspace.store
    signature_plans = []

    def spy_store(workspace, df):
        if "buckets" in df.columns:
            signature_plans.append(physical_plan(df))
        return original_store(workspace, df)

    line = prose(1, 60)
    path = str(tmp_path / "documents")
    texts(spark, [(0, line), (1, line + "!")]).write.parquet(path)
    with mock.patch.object(Workspace, "store", spy_store):
        deduped = collect_sorted(dedup_lines(spark.read.parquet(path)))
    assert deduped == [(0, line, 0), (1, "", 1)]
    assert re.search(
        r"hashpartitioning\(digest#\w+, check#\w+, \d{3,}\)", *signature_plans
    )


def test_both_sides_of_bucket_search_reuse_one_exchange(spark):
    original_store, search_plans = Workspace.store, []

    def spy_store(workspace, df):
        if df.columns == ["bucket", "node"]:
            df.collect()
            search_plans.append(physical_plan(df).partition("== Initial Plan ==")[0])
        return original_store(workspace, df)

    line = prose(1, 60)
    with mock.patch.object(Workspace, "store", spy_store):
        deduped = collect_sorted(
            dedup_lines(texts(spark, [(0, line), (1, line + "!")]))
        )
    assert deduped == [(0, line, 0), (1, "", 1)]
    assert [plan.count("ReusedExchange") for plan in search_plans] == [1] * 4


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    schema = "doc_id bigint, text string, removed string, n_removed_lines int"
    rows = [
        (None, "one\nnew", "a", 9),
        (1, "one\ntwo", None, 9),
        (1, "one\ntwo", None, 9),
    ]
    expected = [
        (None, "new", "a", 1),
        (1, "one\ntwo", None, 0),
        (1, "one\ntwo", None, 0),
    ]
    docs_df = create_df(spark, schema, [*rows, (2, "two", "b", 9)])
    assert collect_sorted(dedup_lines(docs_df)) == sort_rows(
        [*expected, (2, "", "b", 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(dedup_lines(texts(spark, []))) == []


@pytest.mark.parametrize(
    "options", [{"percent": 0}, {"shingle_chars": 0}, {"bands": 40}]
)
def test_rejects_invalid_similarity_options(options):
    with pytest.raises(ValueError):
        LineSimilarity(**options)
