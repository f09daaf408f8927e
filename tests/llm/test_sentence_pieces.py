"""Token IDs match the SentencePiece library's output and decode back to the original text."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from daybook.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    encode_and_verify,
    load_vocabulary,
)
from tests.llm.samples import BLANK_TEXTS, junk, prose, texts
from tests.support import create_df, collect_sorted


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_token_ids_match_sentencepiece_and_round_trip(spark, vocabulary):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aaeeinnst  .-=\n\té漢😀\x00", k=60)) for _ in range(300)
    ]
    tie_break_texts = ["a" * 41, " " * 37 + "x", "=" * 3000, "ab" * 2000]
    edge_cases = [
        *BLANK_TEXTS,
        "<s> </s> <unk> <0x41>",
        "a▁b",
        "twice",
        "twice",
        prose(0, 40_000),
    ]
    docs_df = texts(
        spark,
        [
            (None, text)
            for text in [*edge_cases, *tie_break_texts, junk(0), *random_texts]
        ],
    )
    encoded_df = encode_pieces(
        docs_df.withColumn("token_ids", F.lit("mine")), vocabulary
    )
    rows = decode_pieces(encoded_df, vocabulary, output="decoded").collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row.decoded == row.text
        if row.text is None:
            assert row.token_ids is None
        elif "▁" not in row.text:
            assert row.token_ids == reference_tokenizer.encode(row.text)
    verified = {
        row.text: row[2:] for row in encode_and_verify(docs_df, vocabulary).collect()
    }
    assert verified == {row.text: (row.token_ids, True) for row in rows}


def test_decode_skips_null_control_and_out_of_range_ids(spark, vocabulary):
    df = create_df(spark, "token_ids array<int>", [([None, -1, 1, 2, 10**6],)])
    assert decode_pieces(df, vocabulary).first().text == ""


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert (
        collect_sorted(
            decode_pieces(encode_pieces(texts(spark, []), vocabulary), vocabulary)
        )
        == []
    )
