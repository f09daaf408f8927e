"""Flag documents by length, repetition and boilerplate content for quality filtering.

Count-based rules check length and repetition. A conditional random field (CRF) labels each line
as content or boilerplate, and a threshold is applied to the fraction of words in content lines.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import unique_column_name
from daybook.llm.labelled import sample_labelled_documents
from daybook.llm.line_crf import RULE_WEIGHTS, LineCrf
from daybook.llm.word_arrays import Words, segment_sums, iter_text_slices

_COUNTED_SYMBOLS = b"#*$%&|<>"
_ALL_SYMBOLS = _COUNTED_SYMBOLS + b"!=^~{}[]\\"
_SENTENCE_END_CHARS = b".?\"')"
_REPEAT_NGRAM_SIZE = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "content_words",
)
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _COUNT_COLUMNS), "boilerplate_lines array<int>"]
)


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    lines_per_document: int = 32,
) -> LineCrf:
    """Train the CRF on lines from high-quality (``label`` 1) and low-quality (0) documents.

    Samples at most ``max_documents`` labelled documents and up to ``lines_per_document`` evenly
    spaced lines from each. Falls back to the default weights if either class has no lines.
    """

    @F.arrow_udf("array<double>")
    def sample_line_features(texts: pa.Array) -> pa.Array:
        doc_features = (
            features
            for lines in map(_Lines, iter_text_slices(texts))
            for features in np.split(lines.features(), lines.bounds[1:-1])
        )
        sampled = [
            rows[:: len(rows) // lines_per_document + 1].ravel()
            for rows in doc_features
        ]
        return pa.array(sampled, pa.list_(pa.float64()))

    sample = sample_labelled_documents(
        docs, labels.where(F.col("label").isin(0, 1)), max_documents
    )
    table = sample.select(
        "doc_id", "label", sample_line_features("text").alias("lines")
    ).toArrow()
    table = table.sort_by("doc_id")
    lines = table["lines"].combine_chunks()
    num_features = len(RULE_WEIGHTS)
    line_labels = np.repeat(
        table["label"].to_numpy(), lines.value_lengths().to_numpy() // num_features
    )
    return LineCrf().trained(
        lines.flatten().to_numpy().reshape(-1, num_features), line_labels
    )


def apply_quality_rules(
    docs: DataFrame,
    crf: LineCrf = LineCrf(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each text. Does not shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``boilerplate_lines`` (0-based line numbers), ``content_words`` and ``content_share``.
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null and empty texts have zero counts and fail; long texts are not truncated. Labelling ties
    resolve to content, and duplicate rows get the same result. Empty input produces empty output.
    Existing output columns are overwritten; all other columns pass through, including nulls.
    """

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_Lines(chunk).measures(crf) for chunk in iter_text_slices(texts)]
        )

    metrics_col = unique_column_name(docs, "measures")
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice per text.
    with_metrics = docs.withColumn(
        metrics_col, compute_metrics.asNondeterministic()("text")
    )
    fields = with_metrics.schema[metrics_col].dataType.names
    return (
        with_metrics.withColumns({name: F.col(metrics_col)[name] for name in fields})
        .drop(metrics_col)
        .withColumn(
            "content_share", F.col("content_words") / F.greatest(n_words, F.lit(1))
        )
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
    )


class _Lines:
    """The non-blank lines in a batch of texts. The lines of text ``t`` start at ``bounds[t]``."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        self.repeated = words.in_repeated_window(_REPEAT_NGRAM_SIZE)
        line_offsets = np.concatenate(
            [[0], np.flatnonzero(words.data == ord("\n")) + 1]
        )
        non_blank = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_offsets)))
        self.starts = line_offsets[non_blank]
        self.ends = line_offsets[non_blank + 1]
        self.word_bounds = np.append(
            np.searchsorted(words.starts, self.starts), len(words.starts)
        )
        self.bounds = np.searchsorted(self.starts, words.byte_bounds)
        self.text_of = words.text_of[self.word_bounds[:-1]]
        self.numbers = (
            non_blank - np.searchsorted(line_offsets, words.byte_bounds)[self.text_of]
        )
        self.seen_before = self._seen_before()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``RULE_WEIGHTS`` order."""
        words, data = self.words, self.words.data
        word_counts = np.diff(self.word_bounds)
        word_lengths = words.ends - words.starts
        byte_counts = segment_sums(word_lengths, self.word_bounds)
        is_symbol = _byte_isin(data, _ALL_SYMBOLS)

        def byte_fraction(mask: np.ndarray) -> np.ndarray:
            return (
                _count_per_segment(mask, np.append(self.starts, len(data)))
                / byte_counts
            )

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return segment_sums(mask, self.word_bounds) / word_counts

        last_bytes = data[words.ends[self.word_bounds[1:] - 1] - 1]
        features_by_name = {
            "bias": np.ones(len(word_counts)),
            "log_words": np.log(word_counts),
            "ends_sentence": _byte_isin(last_bytes, _SENTENCE_END_CHARS),
            "seen_before": self.seen_before,
            "capitals": byte_fraction((data >= ord("A")) & (data <= ord("Z"))),
            "symbols": byte_fraction(is_symbol),
            "digits": byte_fraction((data >= ord("0")) & (data <= ord("9"))),
            "separator_words": word_fraction(
                is_symbol[words.starts] & (word_lengths <= 2)
            ),
            "echoed_words": word_fraction(words.equals_previous()),
            "repeated_words": word_fraction(self.repeated),
        }
        return np.column_stack([features_by_name[name] for name in RULE_WEIGHTS])

    def measures(self, crf: LineCrf) -> pa.StructArray:
        """Return the count metrics and boilerplate line numbers of each text."""
        words = self.words
        is_content = crf.decode(self.features(), self.bounds)
        continuation_bytes = _count_per_segment(
            (words.data & 0xC0) == 0x80, words.byte_bounds
        )
        counts = (
            words.counts,
            segment_sums(words.ends - words.starts, words.bounds) - continuation_bytes,
            _count_per_segment(
                _byte_isin(words.data, _COUNTED_SYMBOLS), words.byte_bounds
            ),
            segment_sums(self.seen_before, self.bounds),
            segment_sums(self.repeated, words.bounds),
            segment_sums(np.diff(self.word_bounds) * is_content, self.bounds),
        )
        boilerplate = np.flatnonzero(~is_content)
        line_numbers = pa.ListArray.from_arrays(
            np.searchsorted(boilerplate, self.bounds),
            self.numbers[boilerplate].astype(np.int32),
        )
        return pa.StructArray.from_arrays(
            [*counts, line_numbers], [*_COUNT_COLUMNS, "boilerplate_lines"]
        )

    def _seen_before(self) -> np.ndarray:
        data, first_seen = self.words.data.tobytes(), {}
        spans = zip(self.text_of.tolist(), self.starts.tolist(), self.ends.tolist())
        first_starts = [
            first_seen.setdefault((doc, data[start:end]), start)
            for doc, start, end in spans
        ]
        return np.array(first_starts, np.int64) != self.starts


def _byte_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
