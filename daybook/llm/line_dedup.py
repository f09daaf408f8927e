"""Remove exact and near-duplicate lines across a corpus.

Distinct lines are bucketed with MinHash LSH. Compact sketches filter out chance bucket collisions
before any text is shuffled. The remaining lines in a bucket are verified against a single pivot,
and similar lines are merged with union-find. Only lines still outside their pivot's component are
compared with the rest of their bucket, so a large group of near-duplicates costs one comparison
per line and bucket sizes need no cap. Candidate pairs are materialized only for small buckets;
large buckets are verified within a tiled join. The first line of each component is kept.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.llm.columns import DOCUMENT_KEY_COLUMN, attach, document_key
from daybook.llm.line_shingles import SKETCH_COLUMNS, LineSimilarity
from daybook.llm.union_find import DisjointSets
from daybook.operators.frames import union_by_name
from daybook.operators.sizing import estimate_partition_count
from daybook.operators.skew import flag_candidates
from daybook.session import preferring
from daybook.storage.scratch import Workspace, materialize, coalesce_for_write

# The two halves of a line's 128-bit hash.
_DIGEST_COLUMNS = ["digest", "check"]
_BLANK_CHARS = " \t\v\f\r"
_TILE_KEY_COLUMNS = ["bucket", "rows", "columns"]
_TILE_LINES, _TILE_CHARS = 512, 2**18
_BANDS_PER_PASS = 5
_CROWD_LINES = 64
_HAND_LINES = 8
_HAND_GROWTH = 64

# Spark would size tasks by the input text, but a line's bands need far more memory than its text.
_PARTITION_COUNT_CONF_KEYS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

# Each shingle looks up a band of its line, which is fastest when a task's bands fit in this map.
_FAST_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record the count in ``n_removed_lines``.

    Lines are split on line feeds and compared in full, regardless of length. Within each group of
    transitively similar lines, the first is kept, ordered by ``doc_id`` (nulls last) and then by
    position in the text. Blank lines are always kept. A text with all its lines removed becomes
    empty, and a null text stays null. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by their hash. Empty
    input yields empty output. Other columns pass through, but an existing ``n_removed_lines``
    column is overwritten.
    """
    joined_df, removed_col = attach(
        docs, find_duplicate_lines(docs, similarity), "removed"
    )
    lines = F.split("text", "\n")
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_col)
    # Bind the array of lines to a lambda variable so the text is not split again for each line.
    deduped_text = F.aggregate(
        F.array(lines),
        F.lit(""),
        lambda _, line_array: F.array_join(
            F.transform(kept_indices, lambda i: line_array[i]), "\n"
        ),
    )
    is_unchanged = F.isnull(removed_col)
    return joined_df.withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(deduped_text),
            "n_removed_lines": F.when(is_unchanged, 0)
            .otherwise(F.size(removed_col))
            .cast("bigint"),
        }
    ).drop(removed_col)


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each affected document's key and its zero-based duplicate line numbers as ``removed``."""
    lines_df = _explode_lines(docs)
    with Workspace(docs.sparkSession) as workspace:
        signatures_df = _compute_line_signatures(lines_df, similarity, workspace)
        buckets_df = _find_candidate_buckets(signatures_df, similarity, workspace)
        members_df, member_count = workspace.store_measuring(buckets_df, F.count("*"))
        nodes_df = signatures_df.select("node", *_DIGEST_COLUMNS).join(
            members_df, "node", "left_semi"
        )
        candidates_df = workspace.store(coalesce_for_write(nodes_df, member_count))
        occurrences_df = workspace.store(
            _find_occurrences(
                lines_df, signatures_df.where("copies > 1"), candidates_df
            )
        )
        candidate_lines_df = (
            occurrences_df.where(F.isnotnull("line"))
            .select(*_DIGEST_COLUMNS, "line")
            .distinct()
        )
        texts_df = workspace.store(
            candidate_lines_df.join(candidates_df, _DIGEST_COLUMNS).select(
                "node", "line"
            )
        )
        bitmaps_df = workspace.store(similarity.bitmaps(texts_df, "node"))

        disjoint_sets = DisjointSets(workspace)
        pivot_pairs_df = workspace.store(
            _build_pivot_pairs(members_df, bitmaps_df, similarity)
        )
        disjoint_sets.union(
            _verify_pairs(pivot_pairs_df, texts_df, similarity, workspace)
        )
        small_buckets_df = union_by_name(
            [
                members_df.where(F.col("size") <= _CROWD_LINES),
                _split_large_buckets(members_df),
            ]
        )
        remaining_pairs_df = _build_remaining_pairs(
            _find_unresolved_buckets(small_buckets_df, disjoint_sets, workspace),
            bitmaps_df,
            similarity,
            workspace,
        )
        disjoint_sets.union(
            _verify_pairs(remaining_pairs_df, texts_df, similarity, workspace)
        )
        for split_df in _iter_large_bucket_splits(members_df, workspace):
            unresolved_df = (
                _find_unresolved_buckets(split_df, disjoint_sets, workspace)
                .join(bitmaps_df, "node")
                .join(texts_df, "node")
            )
            disjoint_sets.union(
                _find_edges_in_tiles(
                    workspace.store(unresolved_df), similarity, workspace
                )
            )

        roots_df = disjoint_sets.find(candidates_df, "node", "root").select(
            *_DIGEST_COLUMNS, "root"
        )
        return materialize(
            _collect_lines_to_remove(occurrences_df, roots_df, workspace)
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(document_key(), "text")
    lines_df = keyed_df.select(
        DOCUMENT_KEY_COLUMN, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines_df.where(F.ltrim("line", F.lit(_BLANK_CHARS)) != "").withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in _DIGEST_COLUMNS}
    )


def _compute_line_signatures(
    lines_df: DataFrame, similarity: LineSimilarity, workspace: Workspace
) -> DataFrame:
    """Return the digest, ``copies``, ``buckets``, sketch and ``node`` id of each distinct line.

    Frequent lines get the smallest ids and therefore become the pivots, because edited copies are
    more similar to their original than to each other.
    """
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.ceil(F.log2("copies")), 56
    )
    spark = lines_df.sparkSession
    num_partitions = max(
        estimate_partition_count(lines_df),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with preferring(
        spark,
        _FAST_HASH_MAP_CONF
        | dict.fromkeys(_PARTITION_COUNT_CONF_KEYS, str(num_partitions)),
    ):
        return workspace.store(
            similarity.sign(lines_df, _DIGEST_COLUMNS).withColumn("node", node_id)
        )


def _find_candidate_buckets(
    signatures_df: DataFrame, similarity: LineSimilarity, workspace: Workspace
) -> DataFrame:
    """Return the lines with a sketch match in their ``bucket``, with its ``size`` and ``pivot``.

    The semi join stops at each line's first match. Bands are processed in batches to limit disk
    usage.
    """

    def match_band_batch(first_band: int) -> DataFrame:
        buckets = F.slice("buckets", first_band + 1, _BANDS_PER_PASS)
        bucketed_df = signatures_df.select(
            "node", *SKETCH_COLUMNS, F.explode(buckets).alias("bucket")
        )
        # A non-nullable join key needs no null filter, so both sides share one plan and shuffle.
        bucketed_df = bucketed_df.withColumn("bucket", zero_if_null("bucket"))
        shares_bucket = F.expr("one.bucket = other.bucket AND one.node != other.node")
        is_match = shares_bucket & similarity.sketches_agree("one", "other")
        batch_matches_df = bucketed_df.alias("one").join(
            bucketed_df.alias("other").hint("merge"), is_match, "left_semi"
        )
        return workspace.store(batch_matches_df.select("bucket", "node"))

    matches_df = union_by_name(
        map(match_band_batch, range(0, similarity.bands, _BANDS_PER_PASS))
    )
    bucket_stats_df = matches_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    return matches_df.join(workspace.store(bucket_stats_df), "bucket")


def _find_occurrences(
    lines_df: DataFrame, exact_duplicates_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the positions of all possible duplicates. Only candidates retain their ``line``."""
    flagged_df = flag_candidates(lines_df, exact_duplicates_df, "digest", "copied")
    flagged_df = flag_candidates(flagged_df, candidates_df, "digest", "candidate")
    candidate_line = F.when(F.col("candidate"), F.col("line")).alias("line")
    return flagged_df.where("copied OR candidate").select(
        DOCUMENT_KEY_COLUMN, "number", *_DIGEST_COLUMNS, candidate_line
    )


def _build_pivot_pairs(
    members_df: DataFrame, bitmaps_df: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Pair each line with the pivots of its buckets, keeping pairs that pass the bitmap filter."""
    pairs_df = members_df.where("node != pivot").select("node", "pivot").distinct()
    return (
        pairs_df.join(bitmaps_df.toDF("pivot", "other"), "pivot")
        .join(bitmaps_df, "node")
        .where(similarity.may_be_alike(F.col("bitmap"), F.col("other")))
        .select("node", "pivot")
    )


def _verify_pairs(
    pairs_df: DataFrame,
    texts_df: DataFrame,
    similarity: LineSimilarity,
    workspace: Workspace,
) -> DataFrame:
    text_pairs_df = (
        pairs_df.toDF("node", "neighbour")
        .join(texts_df.toDF("neighbour", "other"), "neighbour")
        .join(texts_df, "node")
    )
    return workspace.store(similarity.keep_alike(text_pairs_df, "line", "other"))


def _split_large_buckets(members_df: DataFrame, scale: int = 1) -> DataFrame:
    """Hash-split large buckets into sub-buckets. ``scale`` multiplies the threshold and target size.

    A line with many near-duplicates is likely to share a sub-bucket with some of them. It then
    joins their component before the whole bucket is compared, so its pairs with the rest are never
    materialized.
    """
    sub_bucket = F.pmod(
        F.xxhash64("bucket", "node"), F.ceil(F.col("size") / (_HAND_LINES * scale))
    )
    large_buckets_df = members_df.where(F.col("size") > _CROWD_LINES * scale)
    return large_buckets_df.withColumn("bucket", F.xxhash64("bucket", sub_bucket))


def _iter_large_bucket_splits(
    members_df: DataFrame, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the large buckets split into progressively larger sub-buckets, and finally unsplit.

    Buckets with the same pivot are merged to avoid comparing near-duplicates again in every band.
    """
    large_buckets_df = members_df.where(F.col("size") > _CROWD_LINES)
    if large_buckets_df.isEmpty():
        return
    pivot_members_df = workspace.store(
        large_buckets_df.select("pivot", "node").distinct()
    )
    sizes_df, max_size = workspace.store_measuring(
        pivot_members_df.groupBy("pivot").agg(F.count("*").alias("size")), F.max("size")
    )
    merged_buckets_df = (
        pivot_members_df.join(sizes_df, "pivot")
        .withColumn("bucket", F.col("pivot"))
        .transform(workspace.store)
    )
    scale = _HAND_GROWTH
    while max_size > _CROWD_LINES * scale:
        yield _split_large_buckets(merged_buckets_df, scale)
        scale *= _HAND_GROWTH
    yield merged_buckets_df


def _find_unresolved_buckets(
    members_df: DataFrame, disjoint_sets: DisjointSets, workspace: Workspace
) -> DataFrame:
    """Return the lines of multi-component buckets. ``stray`` flags those outside the pivot's component."""
    non_pivots_df = members_df.where("size > 2 AND node != pivot").select(
        "bucket", "node", "pivot"
    )
    with_roots_df = disjoint_sets.find(
        disjoint_sets.find(non_pivots_df, "pivot", "pivot"), "node", "root"
    )
    lines_df = workspace.store(
        with_roots_df.withColumn("stray", F.col("root") != F.col("pivot")).drop("pivot")
    )
    buckets_df = lines_df.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("open")
    )
    return lines_df.join(
        workspace.store(buckets_df.where("open")), "bucket", "left_semi"
    )


def _is_merge_candidate(similarity: LineSimilarity) -> Column:
    """Check that ``one`` and ``other`` are in different components and pass the bitmap filter.

    ``one`` must be a row flagged as ``stray``.
    """
    in_different_components = F.expr("NOT other.stray OR one.root < other.root")
    return in_different_components & similarity.may_be_alike(
        F.col("one.bitmap"), F.col("other.bitmap")
    )


def _build_remaining_pairs(
    unresolved_df: DataFrame,
    bitmaps_df: DataFrame,
    similarity: LineSimilarity,
    workspace: Workspace,
) -> DataFrame:
    """Return the pairs within small buckets that could still merge two components."""
    with_bitmaps_df = workspace.store(unresolved_df.join(bitmaps_df, "node"))
    unmatched_df = with_bitmaps_df.where("stray").alias("one")
    others_df = with_bitmaps_df.alias("other")
    return (
        unmatched_df.join(others_df, "bucket")
        .where(_is_merge_candidate(similarity))
        .select(F.greatest("one.node", "other.node"), F.least("one.node", "other.node"))
        .distinct()
    )


def _find_edges_in_tiles(
    unresolved_df: DataFrame, similarity: LineSimilarity, workspace: Workspace
) -> DataFrame:
    """Find edges between components in buckets of any size, using each ``line`` and ``bitmap``.

    Rows flagged as ``stray`` are joined to the other lines in tiles of bounded size. Each line is
    shingled once per tile, after the shuffle, so a pair just below the threshold causes no extra
    text shuffling or shingling.
    """

    def count_tiles(condition: Column) -> Column:
        total_chars = F.sum(F.when(condition, F.length("line")))
        return F.ceil(
            F.greatest(F.count_if(condition) / _TILE_LINES, total_chars / _TILE_CHARS)
        )

    tile_counts_df = unresolved_df.groupBy("bucket").agg(
        count_tiles(F.col("stray")).alias("rows"),
        count_tiles(F.lit(True)).alias("columns"),
    )
    lines_df = workspace.store(
        unresolved_df.join(workspace.store(tile_counts_df), "bucket")
    )
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str, alias: str
    ) -> DataFrame:
        return (
            df.withColumn(hashed_axis, F.pmod(F.xxhash64("node"), F.col(hashed_axis)))
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)),
            )
            .repartition(num_partitions, *_TILE_KEY_COLUMNS)
            .sortWithinPartitions(*_TILE_KEY_COLUMNS)
            .withColumn("shingles", similarity.shingle_set("line"))
            .alias(alias)
        )

    unmatched_df = assign_tiles(lines_df.where("stray"), "rows", "columns", "one")
    others_df = assign_tiles(lines_df, "columns", "rows", "other")
    is_similar = similarity.sets_alike(F.col("one.shingles"), F.col("other.shingles"))
    edges_df = unmatched_df.join(others_df.hint("merge"), _TILE_KEY_COLUMNS).where(
        _is_merge_candidate(similarity) & is_similar
    )
    return workspace.store(
        edges_df.select("one.root", "other.root").toDF("node", "neighbour")
    )


def _collect_lines_to_remove(
    occurrences_df: DataFrame, roots_df: DataFrame, workspace: Workspace
) -> DataFrame:
    def null_if_has_root(name: str) -> Column:
        return F.when(F.isnull("root"), F.col(name)).alias(name)

    positions_df = workspace.store(
        occurrences_df.join(roots_df, _DIGEST_COLUMNS, "left").select(
            F.struct("root", *map(null_if_has_root, _DIGEST_COLUMNS)).alias(
                "component"
            ),
            F.struct(DOCUMENT_KEY_COLUMN, "number").alias("place"),
        )
    )
    first_positions_df = workspace.store(
        positions_df.groupBy("component").agg(F.min("place").alias("first"))
    )
    duplicates_df = (
        positions_df.join(first_positions_df, "component")
        .where("place != first")
        .select("place.*")
    )
    return duplicates_df.groupBy(DOCUMENT_KEY_COLUMN).agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )
