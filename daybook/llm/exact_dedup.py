"""Find exact duplicates with a two-pass Bloom filter, to avoid shuffling unique rows.

The first pass adds every text's hash to a blocked counting Bloom filter and keeps the counters
that reached two. The second pass probes those counters. A row that misses is guaranteed to be
unique and skips the shuffle; only the remaining candidates are grouped, by their full SHA-256.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import WHITESPACE_CHARS, text_or_empty, total
from daybook.operators.skew import salted_left_join
from daybook.storage.scratch import materialize, materialize_with_metric

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = (
    rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"
)

# Each block of the counting filter is one long holding three groups of five four-bit counters. A
# hash increments one counter in each group.
_GROUPS, _GROUP_SIZE, _COUNTER_BITS = 3, 5, 4
_COUNTER_LIMIT = 2**_COUNTER_BITS - 1
_COUNTER_LOW_BITS_MASK = sum(
    1 << _COUNTER_BITS * counter for counter in range(_GROUPS * _GROUP_SIZE)
)
_BLOCKS_PER_ROW = 2

_OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mark_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), filter_words: int = 2**21
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` and ``carry`` for every row.

    Texts are duplicates if they match after collapsing each run of whitespace to one space. Null
    text is treated as empty, and texts are hashed in full regardless of length. Exactly one row is
    kept per duplicate group, even among identical rows: the one with the smallest id, nulls last.
    Empty input produces empty output. Other columns are ignored, and an output column overrides a
    ``carry`` column of the same name.

    The broadcast filter is capped at ``filter_words`` longs. If there are too many duplicates for
    that size, more false positives go through the exact comparison; the result is the same.
    """
    passthrough_columns = [name for name in carry if name not in _OUTPUT_COLUMNS]
    hashed, row_count = materialize_with_metric(
        docs.select(
            "doc_id",
            F.sha2(
                F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "),
                256,
            ).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
            *(
                [F.struct(*passthrough_columns).alias("carried")]
                if passthrough_columns
                else []
            ),
        ),
        F.count("*"),
    )
    flagged = flag_duplicate_candidates(
        hashed, F.col("text_sha256"), row_count, filter_words
    )
    unique_docs = flagged.where(~F.col("suspect")).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("bigint"),
            "kept": F.lit(True),
        }
    )
    columns = [*_OUTPUT_COLUMNS, *(["carried.*"] if passthrough_columns else [])]
    return unique_docs.select(*columns).union(
        _resolve_duplicate_groups(flagged.where("suspect")).select(*columns)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``mark_exact_duplicates``, preserving all input columns."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduplicated = mark_exact_duplicates(packed, carry=["text", "rest"]).where("kept")
    return deduplicated.select("text", "rest.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def flag_duplicate_candidates(
    df: DataFrame, key: Column, row_count: int, filter_words: int
) -> DataFrame:
    """Set ``suspect`` on every row with a duplicate ``key``, with about 1% false positives."""
    block = F.pmod(F.xxhash64(key), F.lit(_BLOCKS_PER_ROW * max(row_count, 1))).alias(
        "block"
    )
    increments = total(
        _shift_left(F.lit(1).cast("bigint"), _counter_index(key, group) * _COUNTER_BITS)
        for group in range(_GROUPS)
    )
    block_counters = df.groupBy(block).agg(
        F.try_sum(increments).alias("counters"), F.count("*").alias("added")
    )
    duplicate_masks = block_counters.select(
        "block", _duplicate_counter_mask().alias("bits")
    )
    word, bits = _pack_filter_block(F.col("block"), F.col("bits"), filter_words)
    bloom_filter = materialize(
        duplicate_masks.where(F.bit_count("bits") >= _GROUPS)
        .groupBy(word)
        .agg(F.bit_or(bits).alias("filter_bits"))
    )
    word, probe_mask = _pack_filter_block(block, increments, filter_words)
    is_candidate = F.col("filter_bits").bitwiseAND(probe_mask).eqNullSafe(probe_mask)
    probed = df.select("*", word).join(F.broadcast(bloom_filter), "word", "left")
    return probed.select(*df.columns, is_candidate.alias("suspect"))


def _counter_index(key: Column, group: int) -> Column:
    return group * _GROUP_SIZE + F.pmod(F.hash(F.lit(group), key), F.lit(_GROUP_SIZE))


def _duplicate_counter_mask() -> Column:
    """Set the low bit of each counter above 1, or of all counters if one may have overflowed."""
    counters = F.col("counters")
    above_one = F.lit(0)
    for bit in range(1, _COUNTER_BITS):
        above_one = above_one.bitwiseOR(F.shiftright(counters, bit))
    no_overflow = F.col("added") <= _COUNTER_LIMIT
    return F.when(no_overflow, above_one.bitwiseAND(_COUNTER_LOW_BITS_MASK)).otherwise(
        _COUNTER_LOW_BITS_MASK
    )


def _pack_filter_block(
    block: Column, bits: Column, filter_words: int
) -> tuple[Column, Column]:
    """Return a block's word index in the broadcast filter and its bit mask within that word.

    At this stage a block needs only one bit per counter, so four blocks are interleaved per word.
    """
    word = F.pmod(F.floor(block / _COUNTER_BITS), F.lit(filter_words)).alias("word")
    return word, _shift_left(bits, block % _COUNTER_BITS)


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits.cast("int"))


def _resolve_duplicate_groups(candidates: DataFrame) -> DataFrame:
    groups = candidates.groupBy("text_sha256").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias(
            "first"
        ),
        F.count("*").alias("group_size"),
    )
    return salted_left_join(
        candidates, materialize(groups), ["text_sha256"], "row"
    ).withColumns(
        {"keep_id": F.col("first.doc_id"), "kept": F.col("row") == F.col("first.row")}
    )
