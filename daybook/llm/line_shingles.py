"""MinHash bands, bitmap filters and exact Jaccard similarity over character shingles of lines.

Lines are encoded as UTF-16 so that any position can be accessed in constant time. A character
outside the Basic Multilingual Plane counts as two, and a line shorter than the shingle length
forms a single shingle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null, integer_divide
from daybook.llm.columns import total

_CODE_UNIT_BYTES = 2

# Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017): each sweep uses a new hash to
# assign every shingle a bin and an arrival time, and each bin keeps its minimum time. Lines with
# fewer shingles get more sweeps, so no bin is filled by copying another. Later arrivals could only
# affect the 2% of bins that are still empty, which lowers two lines' agreement by less than 0.01.
_ARRIVALS_PER_BIN, _MOST_BINS = 4, 128

# An arrival time is a packed integer: the sweep number, with the offset within the sweep in the
# low bits. The bits above it are free for a tag holding the bin's row index within its band.
_SWEEP_BITS, _TIME_BITS = 46, 56
_TIME_SENTINEL = 1 << _TIME_BITS

# A sketch has one bit per bin. The sketch filter allows for empty bins, and the miss rate is its
# false negative rate, under a binomial distribution, for pairs exactly at the threshold.
SKETCH_COLUMNS = ("sketch_0", "sketch_1")
_EMPTY_BINS, _SKETCH_MISS_RATE = 0.02, 1e-6

_BITMAP_WORDS = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, over 99.9% of pairs at 80% similarity share a bucket, regardless of
    length. Changing one character replaces up to ``shingle_chars`` shingles, so by default a line
    needs at least 49 characters to match a copy with one changed character, and at least 85 to
    match a copy with one five-letter word replaced.
    """

    percent: int = 80
    shingle_chars: int = 5
    bands: int = 20
    rows_per_band: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_chars < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a character"
            )
        if not 0 < self.bands * self.rows_per_band <= _MOST_BINS:
            raise ValueError(f"the bands must have from 1 to {_MOST_BINS} rows in all")

    def sign(self, lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``copies``, ``buckets`` and ``SKETCH_COLUMNS`` per key, using all shingles of ``line``."""
        group_cols = [*keys, "copies"]
        # Group by key alone first, so the far more numerous band rows need no shuffle.
        distinct_df = lines_df.groupBy(*keys).agg(
            F.count("*").alias("copies"), F.first("line").alias("line")
        )
        band = F.col("band")
        row_tag = F.shiftleft(integer_divide(F.col("bin"), self.bands), _TIME_BITS)
        arrivals_df = self._arrivals(distinct_df, group_cols).withColumns(
            {
                "band": F.col("bin") % self.bands,
                "tagged": row_tag.bitwiseOR(F.col("time")),
            }
        )
        # XOR clears the tag of a row's own arrivals, making them the smallest in the band. This
        # avoids a row check on every arrival.
        minima = {
            row * self.bands: F.min(F.col("tagged").bitwiseXOR(row << _TIME_BITS))
            for row in range(self.rows_per_band)
        }
        min_times = {
            first_bin: F.least(minimum, F.lit(_TIME_SENTINEL))
            for first_bin, minimum in minima.items()
        }

        def pack_sketch_word(word_index: int) -> Column:
            return total(
                F.when(
                    F.shiftright(band + first_bin, 6) == word_index,
                    F.call_function(
                        "shiftleft", min_time.bitwiseAND(1), band + first_bin
                    ),
                ).otherwise(0)
                for first_bin, min_time in min_times.items()
            )

        sketch_words = (
            pack_sketch_word(word_index).alias(name)
            for word_index, name in enumerate(SKETCH_COLUMNS)
        )
        buckets = (
            F.max(F.when(band == band_index, F.col("bucket")))
            for band_index in range(self.bands)
        )
        return (
            arrivals_df.groupBy(*group_cols, band)
            .agg(F.xxhash64(*min_times.values()).alias("bucket"), *sketch_words)
            .groupBy(*group_cols)
            .agg(
                F.array(*buckets).alias("buckets"),
                *(F.bit_or(name).alias(name) for name in SKETCH_COLUMNS),
            )
        )

    def sketches_agree(self, left_alias: str, right_alias: str) -> Column:
        """Check that two aliases' ``SKETCH_COLUMNS`` are within the Hamming distance of similar lines."""
        num_bins = self.bands * self.rows_per_band
        mismatch_prob = (1 - self.percent / 100 + _EMPTY_BINS) / 2
        pmf = (
            math.comb(num_bins, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (num_bins - n)
            for n in range(num_bins)
        )
        max_distance = sum(cdf < 1 - _SKETCH_MISS_RATE for cdf in accumulate(pmf))
        xor_words = (
            F.col(f"{left_alias}.{name}").bitwiseXOR(F.col(f"{right_alias}.{name}"))
            for name in SKETCH_COLUMNS
        )
        return total(map(F.bit_count, xor_words)) <= max_distance

    def bitmaps(self, lines_df: DataFrame, key: str) -> DataFrame:
        """Build a ``bitmap`` per key, setting one bit for each shingle of ``line``."""
        shingle_hash = F.col("hash")
        bit_mask = _bit_mask(shingle_hash)
        word_index = F.shiftrightunsigned(shingle_hash, 6) % _BITMAP_WORDS
        bits_df = self._hashed(_encode_utf16(lines_df, [key])).select(
            key, word_index.alias("at"), bit_mask.alias("bit")
        )
        bitmap_words = (
            F.bit_or(F.when(F.col("at") == i, F.col("bit")).otherwise(0)).alias(
                f"word_{i}"
            )
            for i in range(_BITMAP_WORDS)
        )
        return bits_df.groupBy(key).agg(
            F.struct(F.count("*").alias("size"), *bitmap_words).alias("bitmap")
        )

    def may_be_alike(self, left_bitmap: Column, right_bitmap: Column) -> Column:
        """Prefilter by bitmap with no false negatives: each differing bit implies a differing shingle."""
        word_fields = [f"word_{i}" for i in range(_BITMAP_WORDS)]
        hamming_distance = total(
            F.bit_count(left_bitmap[name].bitwiseXOR(right_bitmap[name]))
            for name in word_fields
        )
        total_size = left_bitmap["size"] + right_bitmap["size"]
        return (100 + self.percent) * hamming_distance <= (
            100 - self.percent
        ) * total_size

    def keep_alike(
        self, pairs_df: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Filter pairs by exact Jaccard similarity and drop the two line columns."""
        passthrough_cols = [
            name for name in pairs_df.columns if name not in (left_col, right_col)
        ]
        encoded_df = pairs_df.withColumns(
            {name: F.encode(name, "UTF-16BE") for name in (left_col, right_col)}
        )
        # Emit the shingle arrays from a generator so the filter does not compute them twice.
        shingle_arrays = F.struct(
            *(self._shingles(F.col(name)).alias(name) for name in (left_col, right_col))
        )
        intersection_size = F.size(F.array_intersect(left_col, right_col)).cast(
            "bigint"
        )
        compared_df = encoded_df.select(
            *passthrough_cols, F.inline(F.array(shingle_arrays))
        ).withColumn("common", F.explode(F.array(intersection_size)))

        def meets_threshold(union_size: Column) -> Column:
            return 100 * F.col("common") >= self.percent * union_size.cast("bigint")

        # Counting repeated shingles overestimates the union size, but accepts most similar pairs
        # without computing the union.
        passes_fast_check = meets_threshold(
            F.size(left_col) + F.size(right_col) - F.col("common")
        )
        is_similar = passes_fast_check | meets_threshold(
            F.size(F.array_union(left_col, right_col))
        )
        return compared_df.where(is_similar).select(*passthrough_cols)

    def shingle_set(self, line_col: str) -> Column:
        """Return a line's distinct shingles, for reuse across many comparisons."""
        return F.array_distinct(self._shingles(F.encode(line_col, "UTF-16BE")))

    def sets_alike(self, left_shingles: Column, right_shingles: Column) -> Column:
        """Check whether two ``shingle_set`` results meet the similarity threshold."""
        intersection_size = F.size(
            F.array_intersect(left_shingles, right_shingles)
        ).cast("bigint")
        total_size = F.size(left_shingles).cast("bigint") + F.size(right_shingles)
        return (100 + self.percent) * intersection_size >= self.percent * total_size

    def _arrivals(self, lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the ``bin`` and ``time`` of each distinct shingle of ``line`` in each sweep."""
        num_bins = self.bands * self.rows_per_band
        sweep = F.col("sweep")
        end_time = (
            (_ARRIVALS_PER_BIN * num_bins << _SWEEP_BITS) / F.size("shingles")
        ).cast("bigint")
        sweep_offset = F.shiftrightunsigned(
            F.xxhash64("shingle", sweep), 64 - _SWEEP_BITS
        )
        return (
            lines_df.select(*keys, self.shingle_set("line").alias("shingles"))
            # A nullable end would add a null check before the shuffle, computing shingles just for it.
            .withColumn("end", zero_if_null(end_time))
            .withColumn("last", F.shiftright("end", _SWEEP_BITS).cast("int"))
            .withColumn("sweep", F.explode(F.sequence(F.lit(0), "last")))
            # An inner explode would add a filter that computes the shingles a second time.
            .withColumn("shingle", F.explode_outer("shingles"))
            .withColumn(
                "time",
                F.shiftleft(sweep.cast("bigint"), _SWEEP_BITS).bitwiseOR(sweep_offset),
            )
            .where(F.col("time") < F.col("end"))
            .withColumn("bin", F.pmod(F.hash("shingle", sweep), F.lit(num_bins)))
        )

    def _positions(self) -> Column:
        return F.greatest(
            F.length("units") / _CODE_UNIT_BYTES - self.shingle_chars + 1, F.lit(1)
        )

    def _offsets(self, code_units: Column) -> Column:
        last_offset = F.length(code_units) - self.shingle_chars * _CODE_UNIT_BYTES + 1
        return F.sequence(
            F.lit(1), F.greatest(last_offset, F.lit(1)), F.lit(_CODE_UNIT_BYTES)
        )

    def _shingle(self, code_units: Column, offset: Column) -> Column:
        return F.substring(
            code_units, offset, F.lit(self.shingle_chars * _CODE_UNIT_BYTES)
        )

    def _shingles(self, code_units: Column) -> Column:
        def hash_shingles(encoded_line: Column) -> Column:
            return F.transform(
                self._offsets(encoded_line),
                lambda offset: F.xxhash64(self._shingle(encoded_line, offset)),
            )

        # Each reference to a binary column copies it out of the row, whereas a lambda variable is shared.
        return F.transform(F.array(code_units), hash_shingles)[0]

    def _hashed(self, encoded_df: DataFrame) -> DataFrame:
        """Explode to one hashed shingle per row. Unlike higher-order functions, this supports codegen."""
        code_units = F.col("units")
        offsets_df = encoded_df.withColumn(
            "offset", F.explode(self._offsets(code_units))
        )
        return offsets_df.withColumn(
            "hash", F.hash(self._shingle(code_units, F.col("offset")))
        )


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63)
    )


def _encode_utf16(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines_df.select(*keys, F.encode("line", "UTF-16BE").alias("units"))
