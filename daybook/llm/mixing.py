"""Resample a corpus to match a target token share for each domain.

A classifier trained on a labelled table assigns each document a probability for every domain.
Projected gradient descent then fits one sampling rate per document, minimising the squared error
between each domain's expected and target token counts.
"""

import logging
import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import (
    DOCUMENT_KEY_COLUMN,
    WHITESPACE_CHARS,
    attach,
    document_key,
    text_or_empty,
    total,
    deterministic_uniform,
)
from daybook.llm.labelled import sample_labelled_documents
from daybook.storage.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# Words are hashed into this many buckets, which bounds the size of the broadcast model.
_NUM_HASH_BUCKETS = 2**16
_SMOOTHING = 1000.0
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model with a log-likelihood ``weight_<i>`` per domain for each hash bucket (``slot``)."""

    domains: tuple[str, ...]
    weights: DataFrame


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_documents: int = 10_000,
) -> DomainModel:
    """Train a classifier for the ``domains`` present in the ``doc_id, label`` rows of ``labels``.

    At most ``max_documents`` labelled documents are used.
    """
    sample_df = sample_labelled_documents(
        docs, labels.where(F.col("label").isin(*domains)), max_documents
    )
    count_cols = {domain: f"count_{index}" for index, domain in enumerate(domains)}
    counts_df = materialize(
        _explode_words(sample_df.select("label", "text"))
        .where(F.isnotnull("slot"))
        .groupBy("slot")
        .agg(
            *(
                F.count_if(F.col("label") == domain).alias(name)
                for domain, name in count_cols.items()
            )
        )
    )
    domain_totals = counts_df.agg(
        *(F.sum(name).alias(name) for name in count_cols.values())
    ).first()
    observed_cols = {
        domain: name for domain, name in count_cols.items() if domain_totals[name]
    }
    total_words = sum(domain_totals[name] for name in observed_cols.values())

    def log_likelihood(name: str) -> Column:
        background_prob = total(map(F.col, observed_cols.values())) / total_words
        return F.log(
            (F.col(name) + _SMOOTHING * background_prob)
            / (domain_totals[name] + _SMOOTHING)
        )

    weights = (
        log_likelihood(name).alias(f"weight_{index}")
        for index, name in enumerate(observed_cols.values())
    )
    return DomainModel(tuple(observed_cols), counts_df.select("slot", *weights))


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    size: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add ``n_tokens`` (word count), per-domain ``posteriors``, ``rate`` and sampled ``copies``.

    The mix has ``size`` times as many tokens as ``docs``, split among the model's domains in
    proportion to ``targets``. ``copies`` is ``rate`` with stochastic rounding. The fit converges
    once a step changes less than a ``tolerance`` fraction of the tokens, and warns if that does not
    happen within ``max_steps``.

    Null and empty texts have no tokens and a rate of 0; long texts are not truncated. If none of
    the model's domains has a target, all other rates equal ``size``. Rows with the same id and text
    are all counted and get the same result. Empty input yields empty output. Other columns pass
    through, but existing columns with the four added names are overwritten.
    """
    if size <= 0 or any(weight < 0 for weight in targets.values()):
        raise ValueError("size must be above 0, and no target may be negative")
    target_weights = [targets.get(domain, 0.0) for domain in model.domains]
    posterior_cols = [F.col(f"share_{index}") for index in range(len(target_weights))]
    with Workspace(docs.sparkSession) as workspace:
        initial_rate = F.when(F.col("mass") > 0, float(size)).otherwise(0.0)
        rates_df = workspace.store(
            _compute_domain_posteriors(docs, model).withColumn("rate", initial_rate)
        )
        if any(target_weights):
            target_fractions = [
                size * weight / sum(target_weights) for weight in target_weights
            ]
            rates_df = _optimise_sampling_rates(
                rates_df,
                posterior_cols,
                target_fractions,
                tolerance,
                max_steps,
                workspace,
            )
        posteriors = F.map_from_arrays(
            F.array(*map(F.lit, model.domains)), F.array(*posterior_cols)
        )
        mix_struct = F.struct(
            "n_tokens",
            posteriors.cast("map<string, double>").alias("posteriors"),
            "rate",
            F.floor(
                F.col("rate")
                + deterministic_uniform(F.lit(seed), F.col(DOCUMENT_KEY_COLUMN))
            ).alias("copies"),
        )
        sampling_plan_df = materialize(
            rates_df.select(DOCUMENT_KEY_COLUMN, mix_struct.alias("mix"))
        )
    joined_df, mix_col = attach(docs, sampling_plan_df, "mix")
    field_names = sampling_plan_df.schema["mix"].dataType.names
    return joined_df.withColumns(
        {name: F.col(mix_col)[name] for name in field_names}
    ).drop(mix_col)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_df = mixed_df.where(F.col("copies") > 0)
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode ``text`` into each word's position (``place``) and hash bucket (``slot``).

    Every text produces a row at position 0.
    """
    words = F.posexplode(F.split(text_or_empty(), f"[{WHITESPACE_CHARS}]")).alias(
        "place", "word"
    )
    hash_bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(_NUM_HASH_BUCKETS))
    )
    return df.select("*", words).withColumn("slot", hash_bucket).drop("text", "word")


def _compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Compute each document's ``n_tokens``, ``mass`` and ``share_<i>`` posteriors.

    ``mass`` is the token count over all of the document's rows. Log-likelihoods are scaled to grow
    with the square root of the length, so posteriors of mixed-domain documents do not saturate.
    """
    keyed_df = docs.select(document_key(), "text").select(
        f"{DOCUMENT_KEY_COLUMN}.*", "text"
    )
    key_cols = keyed_df.columns[:-1]
    row_count = F.count_if(F.col("place") == 0)
    token_count = F.count("slot")
    temperature = F.sqrt(F.greatest(token_count, F.lit(1)) * row_count)
    weight_cols = [f"weight_{index}" for index in range(len(model.domains))]
    scores_df = (
        _explode_words(keyed_df)
        .join(F.broadcast(model.weights), "slot", "left")
        .groupBy(*key_cols)
        .agg(
            (token_count / row_count).cast("bigint").alias("n_tokens"),
            token_count.alias("mass"),
            *(
                (F.coalesce(F.sum(name), F.lit(0.0)) / temperature).alias(name)
                for name in weight_cols
            ),
        )
    )
    exp_scores = [
        F.exp(F.col(name) - F.array_max(F.array(*weight_cols))) for name in weight_cols
    ]
    posteriors = (
        (exp_score / total(exp_scores)).alias(f"share_{index}")
        for index, exp_score in enumerate(exp_scores)
    )
    return scores_df.select(
        F.struct(*key_cols).alias(DOCUMENT_KEY_COLUMN), "n_tokens", "mass", *posteriors
    )


def _optimise_sampling_rates(
    rates_df: DataFrame,
    posterior_cols: Sequence[Column],
    target_fractions: Sequence[float],
    tolerance: float,
    max_steps: int,
    workspace: Workspace,
) -> DataFrame:
    """Minimise the squared error of the per-domain token totals, subject to non-negative rates.

    Errors are normalised by their domain's token count and steps by their document's. This bounds
    the curvature by 1, so a unit step always descends. Only the totals are collected to the driver.
    """
    token_count, rate = F.col("mass"), F.col("rate")
    available_tokens = rates_df.agg(
        *(F.sum(token_count * posterior) for posterior in posterior_cols)
    ).first()
    total_tokens = math.fsum(filter(None, available_tokens))
    if not total_tokens:
        return rates_df
    expected_tokens = [
        sum(target_fractions) * available for available in available_tokens
    ]
    for step in range(1, max_steps + 1):
        gradient = total(
            posterior * ((expected - target * total_tokens) / max(available, 1.0))
            for posterior, expected, target, available in zip(
                posterior_cols,
                expected_tokens,
                target_fractions,
                available_tokens,
                strict=True,
            )
        )
        projected_rate = F.greatest(
            F.when(token_count > 0, rate - gradient), F.lit(0.0)
        )
        rates_df = rates_df.withColumns({"before": rate, "rate": projected_rate})
        if step % _CHECKPOINT_INTERVAL == 0:
            rates_df = workspace.store(rates_df)
        token_delta, *expected_tokens = rates_df.agg(
            F.sum(token_count * F.abs(rate - F.col("before"))),
            *(F.sum(token_count * rate * posterior) for posterior in posterior_cols),
        ).first()
        if token_delta <= tolerance * sum(target_fractions) * total_tokens:
            log.info("mixing: expected tokens %s after %d steps", expected_tokens, step)
            return rates_df
    warnings.warn(
        f"the mixing rates were still moving after {max_steps} steps", stacklevel=3
    )
    return rates_df
