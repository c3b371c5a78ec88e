"""Near-duplicate detection using MinHash LSH, b-bit estimates and exact Jaccard verification.

Documents that share a band key form a *bucket*. A bucket may hold a third of the corpus, so its
pairs are never enumerated. Only the connected components are needed, which takes three steps:

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Choose each bucket's most central member as its *pivot*, and assign each document to its most
   frequent pivot (the ``home`` column). Compare documents with their assigned pivot and, within
   *blocks* of bounded size, with each other. Connected documents form a *cluster*, which needs no
   further internal comparisons.
3. In buckets with multiple clusters, compare members outside the pivot's cluster with all other
   members: each *probes*, once, every block that the signatures cannot rule out.

Bucket sizes are not capped, and every edge is verified against the full shingle sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from paytally.llm.corpus import deduplicate_by_id, select_texts
from paytally.llm.groups import get_rows_with_duplicate_keys, aggregate_duplicate_groups
from paytally.llm.minhash import MinHash
from paytally.llm.set_blocks import BLOCK_KEYS, link_blocks
from paytally.operators.frames import union_by_name
from paytally.operators.graph import connected_components
from paytally.operators.joins import attach, split_by_key_filter
from paytally.session import materialize_as_table

# Target shingles per block, and the document limit used to size blocks and bucket splits.
BLOCK_SHINGLES = 200_000
PART_ROWS = 1000
# Skip pairs whose estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def find_near_copies(
    docs: DataFrame, percent: int = 80, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicate documents into connected components by shingle set similarity.

    Texts with no words, including nulls, never match. Rows with a null id are dropped, and the rest
    are deduplicated by id.

    Args:
        percent: Minimum Jaccard similarity, as a percentage, for two documents to be linked.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.
    """
    corpus = select_texts(deduplicate_by_id(docs))
    signatures = materialize_as_table(minhash.sign(corpus))
    representatives = materialize_as_table(
        signatures.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *[first(name).alias(name) for name in ("n_shingles", "signature", "bands")],
        )
    )

    members = _get_bucket_members(representatives)
    candidates, _ = split_by_key_filter(corpus, members.select("doc_id"))
    shingle_sets = materialize_as_table(minhash.sets(candidates))
    assignments = _with_clusters(
        _assign_blocks(members, minhash, percent), shingle_sets, percent
    )
    probes = _plan_block_probes(members, assignments, minhash, percent)
    roots = connected_components(
        _find_cross_cluster_edges(probes, assignments, shingle_sets, percent)
    )

    duplicate_sets = materialize_as_table(
        representatives.join(
            _assign_component_roots(assignments, roots), "doc_id", "left"
        )
        .where("copies > 1 OR root IS NOT NULL")
        .selectExpr("set_digest", "copies", "coalesce(root, doc_id) AS root")
    )
    doc_digests = signatures.select("doc_id", "n_shingles", "set_digest")
    return attach(doc_digests, duplicate_sets, "set_digest", "copies").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(root, doc_id) = doc_id AS kept",
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per document and bucket, excluding single-document buckets.

    ``reach`` measures centrality as the total size of a document's buckets. Among near-duplicates,
    it is highest for the text from which the others were derived.
    """
    doc_buckets = representatives.selectExpr(
        "doc_id", "n_shingles", "signature", "explode(bands) AS bucket"
    )
    centrality = F.sum("group_size").over(Window.partitionBy("doc_id")).alias("reach")
    return materialize_as_table(
        get_rows_with_duplicate_keys(doc_buckets, "bucket").select(
            *doc_buckets.columns, centrality
        )
    )


def _assign_blocks(members: DataFrame, minhash: MinHash, percent: int) -> DataFrame:
    """Assign each document to a block, using its pivot's signature as the block's ``centre``."""
    self_pivot = struct("reach", "doc_id", "signature")
    pivots = aggregate_duplicate_groups(members, "bucket", pivot=F.max(self_pivot))
    is_near_pivot = _may_meet_threshold(
        minhash.distance("signature", "pivot.signature"), minhash, percent
    )
    doc_columns = ["doc_id", "n_shingles", "signature"]
    doc_pivots = materialize_as_table(
        attach(members, pivots, "bucket", "group_size")
        .select(
            *doc_columns,
            when(is_near_pivot, col("pivot")).otherwise(self_pivot).alias("pivot"),
        )
        .repartition("doc_id")
        .groupBy(*doc_columns, "pivot")
        .count()
        .groupBy(*doc_columns)
        .agg(F.max(struct("count", "pivot"))["pivot"].alias("pivot"))
        .selectExpr(*doc_columns, "pivot.doc_id AS home", "pivot.signature AS centre")
    )
    splits_expr = (
        f"sum(greatest(n_shingles, {BLOCK_SHINGLES // PART_ROWS})) div {BLOCK_SHINGLES}"
    )
    pivot_stats = doc_pivots.groupBy("home").agg(
        expr(f"{splits_expr} AS splits"), count("*").alias("crowd")
    )
    return attach(
        doc_pivots, pivot_stats.where("splits > 0"), "home", "crowd"
    ).selectExpr(
        "doc_id",
        "signature",
        "centre",
        "home",
        "coalesce(pmod(xxhash64(doc_id), splits + 1), 0) AS part",
    )


def _with_clusters(
    assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Add ``cluster``. A pivot probes all its blocks, so documents connected to it share a cluster."""
    block_rows = union_by_name(
        [
            assignments.selectExpr(*BLOCK_KEYS, "doc_id", "false AS guest"),
            assignments.selectExpr(
                *BLOCK_KEYS, "home AS doc_id", "true AS guest"
            ).distinct(),
        ]
    )
    labelled_sets = shingle_sets.join(block_rows, "doc_id").withColumnRenamed(
        "doc_id", "label"
    )
    clusters = link_blocks(labelled_sets, percent, among_hosts=True)
    return materialize_as_table(
        assignments.join(clusters.withColumnRenamed("label", "doc_id"), "doc_id")
    )


def _plan_block_probes(
    members: DataFrame, assignments: DataFrame, minhash: MinHash, percent: int
) -> DataFrame:
    """List the other blocks in a bucket to probe for each member outside the pivot's cluster.

    Every cross-cluster pair has at least one such member. Blocks are pruned by the triangle
    inequality: the distance to any block member is at least the distance to the block's centre
    minus its radius.
    """
    assigned_members = materialize_as_table(
        members.select("doc_id", "bucket", "reach").join(assignments, "doc_id")
    )
    bucket_stats = assigned_members.groupBy("bucket").agg(
        expr("max_by(cluster, (reach, doc_id)) AS leading"),
        expr(
            "min(cluster) < max(cluster) AND min((home, part)) < max((home, part)) AS mixed"
        ),
        count("*").alias("size"),
    )
    unresolved = attach(
        assigned_members,
        materialize_as_table(bucket_stats.where("mixed")),
        "bucket",
        "size",
    )
    unresolved = unresolved.where("mixed").withColumn(
        "splits", expr(f"size div {PART_ROWS}")
    )
    blocks = (
        unresolved.groupBy("bucket", "splits", *BLOCK_KEYS, "centre")
        .agg(F.max(minhash.distance("signature", "centre")).alias("radius"))
        .withColumn("split", pmod(xxhash64(*BLOCK_KEYS), col("splits") + 1))
    )
    probe_docs = unresolved.where("cluster != leading").selectExpr(
        "doc_id",
        "cluster",
        "signature",
        "(home, part) AS own",
        "bucket",
        "explode(sequence(0L, splits)) AS split",
    )
    distance_lower_bound = minhash.distance("signature", "centre") - col("radius")
    return materialize_as_table(
        probe_docs.join(blocks, ["bucket", "split"])
        .where(
            expr("own != (home, part)")
            & _may_meet_threshold(distance_lower_bound, minhash, percent)
        )
        .select(*BLOCK_KEYS, "doc_id", "cluster")
        .distinct()
    )


def _find_cross_cluster_edges(
    probes: DataFrame, assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Probe blocks for cross-cluster edges. Hot blocks are replicated and their probes salted."""
    block_key = xxhash64(*BLOCK_KEYS).alias("block")
    probe_counts = probes.groupBy(block_key).agg(count("*").alias("guests"))

    def salt_rows(df: DataFrame, is_probe: bool, salt_expr: str) -> DataFrame:
        return (
            attach(
                df.select(*probes.columns, block_key), probe_counts, "block", "guests"
            )
            .selectExpr("*", f"{salt_expr} AS copy")
            .selectExpr("home", "xxhash64(part, copy) AS part", "doc_id", "cluster")
            .withColumn("guest", lit(is_probe))
        )

    max_salt = f"guests div {PART_ROWS}"
    block_rows = salt_rows(
        assignments, False, f"explode(sequence(0L, {max_salt}))"
    ).union(salt_rows(probes, True, f"pmod(xxhash64(doc_id, block), {max_salt} + 1)"))
    labelled_sets = shingle_sets.join(block_rows, "doc_id").withColumnRenamed(
        "cluster", "label"
    )
    return (
        link_blocks(labelled_sets, percent, among_hosts=False)
        .selectExpr("greatest(label, cluster) AS high", "least(label, cluster) AS low")
        .distinct()
    )


def _assign_component_roots(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each document a ``root``: the minimum document id in its connected component."""
    clusters = (
        assignments.groupBy("cluster")
        .agg(F.min("doc_id").alias("least"), count("*").alias("size"))
        .join(roots.withColumnRenamed("high", "cluster"), "cluster", "left")
        .selectExpr("cluster", "least", "size", "coalesce(low, cluster) AS component")
    )
    component_roots = aggregate_duplicate_groups(
        clusters, "component", root=F.min("least")
    )
    cluster_roots = attach(
        clusters, component_roots, "component", "group_size"
    ).selectExpr("cluster", "size", "coalesce(root, least) AS root")
    return attach(
        assignments.select("doc_id", "cluster"),
        materialize_as_table(cluster_roots),
        "cluster",
        "size",
    )


def _may_meet_threshold(distance: Column, minhash: MinHash, percent: int) -> Column:
    margin = _STANDARD_ERRORS * minhash.standard_error(percent / 100)
    return minhash.similarity(distance) >= percent / 100 - margin
