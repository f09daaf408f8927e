"""Build word embeddings by random indexing (Kanerva et al., 2000) and mean-pool them per document.

Each word and feature value has a fixed, sparse *index vector* with a few random entries of 1 and
-1. A word's embedding has two parts. The context ("meaning") vector sums the index vectors of
adjacent words across the corpus. The form vector sums the index vectors of surface features, such
as length and last character, so it is informative even for a word that occurs only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.word_arrays import GOLDEN_RATIO_64, Words, mix, iter_text_slices

NUM_HASH_BUCKETS = 2**14
_MEANING_SIZE, _MEANING_ENTRIES = 32, 2
_FORM_SIZE, _FORM_ENTRIES = 96, 8
VECTOR_SIZE = _MEANING_SIZE + _FORM_SIZE

_TRAITS, _TRAIT_VALUES, _LONG_WORD = 5, 256, 20
_WORD_BATCH_SIZE = 2**14

# Lowercase, uppercase, digit and non-ASCII bytes form one class each; other bytes map to themselves.
_BYTE_CLASS = np.arange(256)
_BYTE_CLASS[ord("a") : ord("z") + 1] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[0x80:] = 0x80


def fit_word_embeddings(
    docs: DataFrame, num_buckets: int = NUM_HASH_BUCKETS
) -> np.ndarray:
    """Return an L2-normalised context vector per hash bucket, summed over all words in ``text``.

    Words are hashed into ``num_buckets`` buckets, and colliding words share a vector. Each bucket
    uses 256 bytes per aggregating task and 128 bytes in the collected and broadcast table.
    """
    if num_buckets < 1:
        raise ValueError("words need at least one slot")
    sum_cols = [f"sum_{dim}" for dim in range(_MEANING_SIZE)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_buckets, _MEANING_SIZE), np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                _accumulate_context_vectors(sums, Words(texts))
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["slot", *sum_cols]
        )

    schema = ", ".join(f"{name} bigint" for name in ["slot", *sum_cols])
    partials = docs.select("text").mapInArrow(aggregate_partition, schema)
    totals = (
        partials.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    embeddings = np.zeros((num_buckets, _MEANING_SIZE))
    embeddings[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name] for name in sum_cols]
    )
    norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
    return (embeddings / np.maximum(norms, 1)).astype(np.float32)


def embed_documents(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return the mean word embedding of each text, or a zero vector for a text with no words."""
    feature_ids = np.arange(_TRAITS * _TRAIT_VALUES)
    form_vectors = np.zeros((len(feature_ids), _FORM_SIZE))
    for dim, sign in _iter_index_entries(
        feature_ids.astype(np.uint64), _FORM_SIZE, _FORM_ENTRIES
    ):
        form_vectors[feature_ids, dim] += sign
    return np.vstack(
        [
            _mean_pool(Words(chunk), embeddings, form_vectors)
            for chunk in iter_text_slices(texts)
        ]
    )


def _iter_index_entries(
    keys: np.ndarray, num_dims: int, num_entries: int
) -> Iterator[tuple]:
    """Yield the dimensions and signs of the keys' index vector entries, one hash byte per entry."""
    hashes = mix(keys + GOLDEN_RATIO_64).view(np.int64)
    for entry in range(num_entries):
        byte = (hashes >> 8 * entry) & 0xFF
        yield (byte >> 1) % num_dims, 1 - 2 * (byte & 1)


def _hash_buckets(words: Words, num_buckets: int) -> np.ndarray:
    return (words.hashes % num_buckets).astype(np.int64)


def _accumulate_context_vectors(sums: np.ndarray, words: Words) -> None:
    row_offsets = _hash_buckets(words, len(sums)) * _MEANING_SIZE
    flat_sums = sums.reshape(-1)
    same_text = np.diff(words.text_of) == 0
    for dim, sign in _iter_index_entries(words.hashes, _MEANING_SIZE, _MEANING_ENTRIES):
        np.add.at(flat_sums, row_offsets[:-1] + dim[1:], sign[1:] * same_text)
        np.add.at(flat_sums, row_offsets[1:] + dim[:-1], sign[:-1] * same_text)


def _mean_pool(
    words: Words, embeddings: np.ndarray, form_vectors: np.ndarray
) -> np.ndarray:
    num_texts = len(words.counts)
    buckets = _hash_buckets(words, len(embeddings))
    context_sums = np.zeros((num_texts, _MEANING_SIZE))
    for text_idx, (start, end) in enumerate(
        zip(words.bounds.tolist(), words.bounds[1:].tolist())
    ):
        for batch_start in range(start, end, _WORD_BATCH_SIZE):
            batch = buckets[batch_start : min(batch_start + _WORD_BATCH_SIZE, end)]
            context_sums[text_idx] += embeddings.take(batch, axis=0).sum(axis=0)
    features = (
        _BYTE_CLASS[words.data[words.starts]],
        _BYTE_CLASS[words.data[(words.starts + words.ends) // 2]],
        _BYTE_CLASS[words.data[words.ends - 1]],
        np.minimum(words.ends - words.starts, _LONG_WORD),
        2 * words.equals_previous() + words.in_repeated_window(3),
    )
    counts = [
        np.bincount(
            words.text_of * _TRAIT_VALUES + feature, minlength=num_texts * _TRAIT_VALUES
        )
        for feature in features
    ]
    form_sums = (
        np.hstack([count.reshape(num_texts, _TRAIT_VALUES) for count in counts])
        @ form_vectors
    )
    return np.hstack([context_sums, form_sums]) / np.maximum(words.counts, 1)[:, None]
