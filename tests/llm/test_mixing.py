"""Tests that the fitted sampling rates give each domain its target expected token count."""

import pytest
from pyspark.sql import functions as F

from daybook.llm.mixing import fit_domain_model, mix_domains, explode_copies
from tests.llm.samples import BLANK_TEXTS, prose, texts
from tests.support import create_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, label string"
ALPHABETS = {"north": "abcdefghij", "south": "klmnopqrst"}
TARGETS = {"north": 1, "south": 3}


@pytest.fixture(scope="module")
def model(spark):
    labels = list(enumerate([*ALPHABETS] * 20))
    docs_df = texts(
        spark, [(n, prose(n, 100, ALPHABETS[domain])) for n, domain in labels]
    )
    return fit_domain_model(
        docs_df,
        create_df(spark, LABEL_SCHEMA, [*labels, (None, None)]),
        [*ALPHABETS, "west"],
    )


def test_expected_tokens_match_targets_with_edge_case_rows(spark, model):
    two_domain_text = f"{prose(1, 50)} {prose(1, 50, ALPHABETS['south'])}"
    north = [*map(prose, range(200)), prose(0, 10_000)]
    south = [prose(n, 80, ALPHABETS["south"]) for n in range(100)]
    rows = [
        *enumerate([two_domain_text, *BLANK_TEXTS, *north, *south]),
        (None, south[0]),
        (None, south[0]),
    ]
    docs_df = texts(spark, rows).withColumns(
        {"mix": F.lit("mine"), "rate": F.lit("mine")}
    )
    mixed_df = mix_domains(docs_df, model, TARGETS, size=2)
    results = mixed_df.collect()

    assert [row.mix for row in results] == ["mine"] * len(rows)
    total_tokens = sum(len((text or "").split()) for _, text in rows)
    for domain, weight in TARGETS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in results
        )
        assert expected_tokens == pytest.approx(2 * total_tokens * weight / 4, rel=1e-3)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in results)
    assert {row.copies for row in results if row.text in BLANK_TEXTS} == {0}
    assert len({row.copies for row in results if row.doc_id is None}) == 1
    assert (
        0.1
        < next(row for row in results if row.text == two_domain_text).posteriors[
            "north"
        ]
        < 0.9
    )
    assert explode_copies(mixed_df).count() == sum(row.copies for row in results)


def test_rates_are_uniform_without_labels(spark):
    untrained_model = fit_domain_model(
        texts(spark, []), create_df(spark, LABEL_SCHEMA, []), list(TARGETS)
    )
    mixed_df = mix_domains(
        texts(spark, [(1, "a b"), (2, None)]), untrained_model, TARGETS
    )
    assert collect_sorted(mixed_df.select("doc_id", "rate", "copies")) == [
        (1, 1.0, 1),
        (2, 0.0, 0),
    ]


def test_handles_empty_input_and_rejects_negative_targets(spark, model):
    assert collect_sorted(mix_domains(texts(spark, []), model, TARGETS)) == []
    with pytest.raises(ValueError, match="negative"):
        mix_domains(texts(spark, []), model, {"north": -1})
