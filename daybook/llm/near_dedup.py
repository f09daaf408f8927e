"""Cluster near-duplicate documents with MinHash LSH.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share an LSH bucket are compared by signature. The connected components of these
   candidate edges form small neighbourhoods, each containing all true edges of its nodes.
3. Texts are shuffled once, by neighbourhood, and verified by exact Jaccard similarity.
4. The connected components of the verified edges are the final clusters.

Connected components are computed with alternating large-star and small-star passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daybook.llm.columns import DOCUMENT_KEY_COLUMN, document_key, unique_column_name
from daybook.llm.group_links import MAX_BLOCK_MEMBERS, find_spanning_edges
from daybook.llm.minhash import SKETCH_TYPE, TextSimilarity
from daybook.operators.graphs import connected_components
from daybook.operators.skew import flag_candidates
from daybook.storage.scratch import Workspace, materialize


def mark_near_duplicates(
    docs: DataFrame,
    similarity: TextSimilarity = TextSimilarity(),
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id among transitively similar texts, and ``kept`` is true when
    it equals the row's own id. Texts are compared in full, regardless of length. Null, empty and
    blank texts have no shingles and never match. Null ids sort last. Duplicate rows get the same
    result, and different texts with the same id are treated as different documents. Empty input
    yields empty output. Other columns are ignored. Each task compares about twice
    ``block_members`` texts at a time.
    """
    return _find_components(docs, similarity, block_members).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "n_shingles",
        F.col("component.doc_id").alias("component_id"),
        F.col(DOCUMENT_KEY_COLUMN)["doc_id"]
        .eqNullSafe(F.col("component.doc_id"))
        .alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: TextSimilarity = TextSimilarity()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``mark_near_duplicates`` component."""
    key_col = unique_column_name(docs, DOCUMENT_KEY_COLUMN)
    components_df = _find_components(docs, similarity, MAX_BLOCK_MEMBERS)
    representatives_df = components_df.select(
        F.col("component").alias(key_col)
    ).distinct()
    unique_docs_df = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return unique_docs_df.join(representatives_df, key_col, "left_semi").drop(key_col)


def _find_components(
    docs: DataFrame, similarity: TextSimilarity, block_members: int
) -> DataFrame:
    """Return each row's document key, ``n_shingles`` and the smallest key in its ``component``."""
    sketch_udf = F.arrow_udf(
        lambda texts: similarity.sketch(texts), from_arrow_type(SKETCH_TYPE)
    )
    with_sketch_df = docs.select(
        document_key(),
        F.octet_length("text").alias("bytes"),
        sketch_udf("text").alias("sketch"),
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches_df = workspace.store(
            with_sketch_df.select(DOCUMENT_KEY_COLUMN, "bytes", "sketch.*")
        )
        representative = F.min(
            F.struct(
                F.col(DOCUMENT_KEY_COLUMN).alias("node"),
                "bytes",
                "signature",
                "buckets",
            )
        )
        digest_groups = sketches_df.where("n_shingles > 0").groupBy("digest")
        aggregated_df = digest_groups.agg(
            F.count("*").alias("copies"), representative.alias("first")
        )
        nodes_df = workspace.store(aggregated_df.select("digest", "copies", "first.*"))

        bucket_members_df = nodes_df.select(
            F.explode("buckets").alias("group"),
            "node",
            F.lit(similarity.hashes).alias("bytes"),
        )
        signatures_df = nodes_df.select("node", F.col("signature").alias("payload"))
        candidate_edges_df = find_spanning_edges(
            bucket_members_df,
            signatures_df,
            similarity.compare_signatures,
            workspace,
            block_members,
        )

        neighbourhoods_df = workspace.store(
            _build_neighbourhoods(candidate_edges_df).join(
                nodes_df.select("node", "bytes"), "node"
            )
        )
        verified_edges_df = find_spanning_edges(
            neighbourhoods_df,
            _fetch_texts(docs, neighbourhoods_df),
            similarity.compare_texts,
            workspace,
            block_members,
        )

        duplicate_components_df = (
            nodes_df.join(connected_components(verified_edges_df), "node", "left")
            .where("copies > 1 OR component IS NOT NULL")
            .select("digest", F.coalesce("component", "node").alias("component"))
        )
        # With both join sides materialized, AQE can split partitions skewed by a large duplicate group.
        return materialize(
            sketches_df.join(
                workspace.store(duplicate_components_df), "digest", "left"
            ).select(
                DOCUMENT_KEY_COLUMN,
                "n_shingles",
                F.coalesce("component", DOCUMENT_KEY_COLUMN).alias("component"),
            )
        )


def _build_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    members_df = connected_components(edges_df).select(
        "node", F.col("component").alias("group")
    )
    return members_df.union(
        members_df.select(F.col("group").alias("node"), "group").distinct()
    )


def _fetch_texts(docs: DataFrame, nodes_df: DataFrame) -> DataFrame:
    texts_df = docs.select(document_key().alias("node"), F.col("text").alias("payload"))
    candidate_texts_df = flag_candidates(texts_df, nodes_df, "node", "wanted").where(
        "wanted"
    )
    return candidate_texts_df.drop("wanted").distinct()
