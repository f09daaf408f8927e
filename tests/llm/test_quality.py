"""Tests for the quality classifier and the line-labelling rules."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm.line_crf import LineCrf
from daybook.llm.quality_model import fit_quality_model, score_quality
from daybook.llm.quality_rules import apply_quality_rules, fit_line_crf
from daybook.llm.random_indexing import embed_documents
from tests.llm import plain
from tests.llm.samples import BLANK_TEXTS, junk, prose, texts
from tests.support import create_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = texts(spark, [(n, (junk, prose)[n % 2](n, 30 + n)) for n in range(160)])
    invalid_labels = [(None, 1), (3, None), (5, 0), (999, 1)]
    return docs_df, create_df(
        spark, LABEL_SCHEMA, [(n, n % 2) for n in range(160)] + invalid_labels
    )


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark, labelled):
    model = fit_quality_model(*labelled)
    high_quality = [*(prose(n, 100) for n in range(500, 520)), prose(500, 100)]
    low_quality = [*(junk(n, 100) for n in range(500, 520)), *BLANK_TEXTS]
    long_text = prose(7, 60_000)
    docs_df = texts(
        spark, [(None, text) for text in [*high_quality, *low_quality, long_text]]
    )
    rows = score_quality(docs_df.withColumn("score", F.lit("mine")), model).collect()
    assert len(rows) == len(high_quality) + len(low_quality) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert {row.text for row in rows if row.predicted} - {long_text} == set(
        high_quality
    )
    assert {row.score for row in rows if row.text in BLANK_TEXTS} == {0}
    assert len({row.score for row in rows if row.text == high_quality[0]}) == 1


def test_more_word_slots_reduce_hash_collisions(spark):
    words = [f"w{n:03}" for n in range(300)]
    docs_df = texts(
        spark,
        [(n, f"{word} {n}-{k}") for n, word in enumerate(words) for k in range(5)],
    )

    def count_distinct_embeddings(slots: int) -> int:
        model = fit_quality_model(
            docs_df.coalesce(1), create_df(spark, LABEL_SCHEMA, []), word_slots=slots
        )
        return len(np.unique(embed_documents(pa.array(words), model.meanings), axis=0))

    assert (count_distinct_embeddings(7), count_distinct_embeddings(2**20)) == (
        7,
        len(words),
    )
    with pytest.raises(ValueError):
        count_distinct_embeddings(0)


def test_empty_input_returns_neutral_models_and_no_rows(spark):
    docs_df = texts(spark, [])
    labels_df = create_df(spark, LABEL_SCHEMA, [])
    model = fit_quality_model(docs_df, labels_df)
    assert score_quality(texts(spark, [(1, "word")]), model).first().score == 0.5
    assert fit_line_crf(docs_df, labels_df) == LineCrf()
    assert (
        collect_sorted(score_quality(docs_df, model))
        == collect_sorted(apply_quality_rules(docs_df))
        == []
    )


def test_text_metrics_match_reference(spark):
    edge_cases = [
        "a b c a b c d",
        "x\n\nx\n x\nx\r\n \n \nx",
        "é😀 #*$ a\xa0b",
        "go " * 60,
        "a b",
        "c a b",
    ]
    length_cases = [prose(1, 49), prose(1, 50), prose(1, 50), prose(2, 60_000), junk(3)]
    docs_df = texts(
        spark, [(None, text) for text in [*BLANK_TEXTS, *edge_cases, *length_cases]]
    )
    name_collision_df = docs_df.withColumns(
        {"measures": F.lit("mine"), "kept": F.lit("mine")}
    )
    rows = apply_quality_rules(name_collision_df.coalesce(1)).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == plain.base_text_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert (row.kept, row.measures) == (row.text in length_cases[1:4], "mine")


def test_content_ratio_determines_whether_document_is_kept(spark, labelled):
    article = "\n".join([junk(1, 10), prose(1), "", prose(2), junk(2, 10)])
    advert = "\n".join([junk(3), prose(3, 40), junk(4)])
    result_df = apply_quality_rules(
        texts(spark, [(1, article), (2, advert)]), fit_line_crf(*labelled)
    )
    actual_df = result_df.select(
        "doc_id", "content_words", "base_failed", "kept", "boilerplate_lines"
    )
    assert collect_sorted(actual_df) == [
        (1, 160, False, True, [0, 4]),
        (2, 40, False, False, [0, 2]),
    ]


def test_viterbi_matches_brute_force_decoding():
    crf = LineCrf(weights=(1.0,), transitions=((0.7, -0.2), (-0.9, 0.4)))

    def decode_brute_force(emissions):
        def score(path):
            return emissions @ path + sum(
                crf.transitions[a][b] for a, b in pairwise(path)
            )

        return max(product((0, 1), repeat=len(emissions)), key=score)

    sequences = np.random.default_rng(0).normal(size=(30, 7))
    decoded = crf.decode(sequences.reshape(-1, 1), np.arange(0, sequences.size + 1, 7))
    assert decoded.reshape(sequences.shape).tolist() == [
        list(decode_brute_force(seq)) for seq in sequences
    ]
