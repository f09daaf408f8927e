"""Tests that each corpus pipeline stage is applied and handles edge cases and extra columns."""

import pytest

import corpus_pipeline
from tests.llm.samples import BLANK_TEXTS, junk, prose
from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, score string, row string"
)
FOOTER = prose(999, 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled = [
        f"{prose(n, 150)}\n{FOOTER}" if n % 2 else junk(n, 150) for n in range(120)
    ]
    # Changing the whitespace makes a document-level near duplicate with no line-level matches.
    double_spaced = prose(3, 150).replace(" ", "  ")
    docs = [
        *enumerate([*labelled, double_spaced, labelled[5], *BLANK_TEXTS]),
        (7, labelled[7]),
    ]
    rows = [
        (*doc, "en", None, "mine", None) for doc in [*docs, (None, prose(500, 160))]
    ]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = create_df(
        spark, "doc_id bigint, quality int", [(n, n % 2) for n in range(120)]
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_outputs_each_clean_document_once_as_token_ids(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, *range(1, 120, 2)]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert {(row.score, row.row) for row in rows} == {("mine", None)}
    char_counts = {row.doc_id: row.n_chars for row in rows}
    assert (char_counts[1], char_counts[3]) == (
        len(f"{prose(1, 150)}\n{FOOTER}"),
        len(prose(3, 150)),
    )


def test_drops_near_duplicates_at_or_above_80_percent_similarity(spark, folder):
    rows = []
    for percent in (79, 80, 82, 85):
        # 104 words yield 100 shingles, so each dropped word lowers similarity by one point.
        words = prose(percent, 104).split(" ")
        rows += [
            (percent, " ".join(words)),
            (100 + percent, " ".join(words[: percent + 4])),
        ]
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    deduped = corpus_pipeline.keep_one_near_duplicate(spark, docs_df, folder).collect()
    assert sorted(row.doc_id for row in deduped) == [79, 80, 82, 85, 179]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    result_df = stage(spark, empty_df, folder)
    assert result_df.collect() == []
    assert name == "sentencepiece" or result_df.dtypes == empty_df.dtypes
