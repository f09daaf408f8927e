"""Encode and decode text with a SentencePiece BPE model.

Pieces never cross word boundaries, so each task tokenises the distinct words of a batch once and
assembles each text's token ids from the per-word results.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import unique_column_name
from daybook.llm.piece_lattice import Segmenter
from daybook.llm.piece_vocabulary import Vocabulary
from daybook.llm.word_arrays import flatten_to_bytes, iter_text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES, _INDEX_BYTES = 2**22, 2**18
_DECODE_BATCH_SIZE = 256

# Detects unsupported models: any normalisation or non-BPE model changes this text's token ids.
_PROBE_TEXT = "  Unnormalised ﬁligree,\tcafé ① 12345 internationalisation.\n"


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the calling process needs access to the model file.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = Vocabulary(model)
    if _encode(pa.array([_PROBE_TEXT]), Segmenter(vocabulary)).to_pylist() != [
        model.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            "only BPE models that add a leading space and do not normalise are read"
        )
    return vocabulary


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of ``text`` as ``output``, without BOS or EOS tokens. Does not shuffle.

    The ids match the SentencePiece library, except that a literal U+2581 uses byte fallback
    instead of being treated as a space, which keeps decoding lossless. Control token strings are
    encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD.

    Null text produces null and empty text an empty array; long texts are not truncated. Merge rank
    ties resolve to the leftmost pair. Duplicate rows get the same ids, and empty input produces
    empty output. An existing ``output`` column is overwritten; all other columns pass through,
    including nulls.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        for batch in batches:
            for texts in iter_text_slices(batch, _BATCH_BYTES):
                yield _encode(texts, segmenter)

    # Mark the UDF nondeterministic so that downstream uses of the ids do not re-encode the text.
    return docs.withColumn(
        output, encode.asNondeterministic()(F.make_valid_utf8("text"))
    )


def decode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode the token id array in ``ids_col`` and add the text as ``output``. Does not shuffle.

    A null array produces null. Null, control and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. An existing ``output`` column is overwritten; all others pass through.
    """
    piece_bytes = vocabulary.spellings

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield _decode(batch[start : start + _DECODE_BATCH_SIZE], piece_bytes)

    return df.withColumn(output, decode(ids_col))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like ``encode_pieces`` and add ``round_trip``: whether the ids decode to the text.

    ``round_trip`` is true for null text. A single Python worker encodes and decodes each slice,
    whereas chaining the two steps would need two workers.
    """

    @F.arrow_udf("token_ids array<int>, exact boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        piece_bytes = vocabulary.spellings
        for batch in batches:
            for texts in iter_text_slices(batch, _BATCH_BYTES):
                ids = _encode(texts, segmenter)
                is_exact = pc.equal(_decode(ids, piece_bytes), texts).fill_null(
                    texts.is_null()
                )
                yield pa.StructArray.from_arrays(
                    [ids, is_exact], ["token_ids", "exact"]
                )

    result_col = unique_column_name(docs, "encoded")
    encoded = docs.withColumn(
        result_col, encode.asNondeterministic()(F.make_valid_utf8("text"))
    )
    round_trip = F.col(result_col)["exact"] & (
        F.isnull("text") | F.is_valid_utf8("text")
    )
    output_cols = {
        "token_ids": F.col(result_col)["token_ids"],
        "round_trip": round_trip,
    }
    return encoded.withColumns(output_cols).drop(result_col)


def _encode(texts: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    is_empty = pc.equal(texts.fill_null(""), "")
    data, text_offsets = flatten_to_bytes(texts.filter(pc.invert(is_empty)), before=" ")
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    buffers = (pa.py_buffer(word_offsets), pa.py_buffer(data))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ).dictionary_encode()

    distinct_word_ids = map(
        segmenter.segment, iter_text_slices(words.dictionary, _INDEX_BYTES)
    )
    ids_per_word = pa.concat_arrays(list(distinct_word_ids)).take(words.indices)
    id_offsets = ids_per_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets)
    ]
    non_empty_before = np.cumsum(np.append(0, ~is_empty.to_numpy(zero_copy_only=False)))
    return pa.ListArray.from_arrays(
        id_offsets[non_empty_before], ids_per_word.values, mask=texts.is_null()
    )


def _decode(id_lists: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(piece_bytes)))
    pieces = piece_bytes.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
    offsets = id_lists.offsets.to_numpy()
    grouped = pa.ListArray.from_arrays(
        offsets - offsets[0], pieces, mask=id_lists.is_null()
    )
    joined = pc.binary_join(grouped, pa.scalar(b"", piece_bytes.type)).to_pylist()
    texts = [
        text and text.removeprefix(b" ").decode(errors="replace") for text in joined
    ]
    return pa.array(texts, pa.string())
