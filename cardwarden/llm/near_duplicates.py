"""Cluster near-duplicate documents with b-bit MinHash LSH, verifying every link by exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no comparisons.
2. Nodes that share a band key are candidates. Each node's blocking key, ``home``, is the smallest id it shares a
   band with. Nodes with the same key are split into *blocks* of bounded size.
3. Each block is linked in one task. This connects nearly all of a group, however large, in linear work.
4. Some buckets still contain several groups. Their cross-group pairs are compared by signature in *tiles*
   (bounded units of work), and each node probes every block in which it has a likely match.

Step 4 covers every candidate pair that is not already connected, so bucket sizes are never capped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardwarden.llm.batches import map_text_chunks, sanitize_text
from cardwarden.llm.components import find_connected_components
from cardwarden.llm.frames import broadcast_if_small, anti_join
from cardwarden.llm.linking import (
    LINK_SCHEMA,
    PROBE_SCHEMA,
    confirm_links,
    propose_visits,
)
from cardwarden.llm.minhash import SKETCH_TYPE, MinHash
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize

BLOCK_ROWS = 512
# When sizing blocks, a long text counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 4096


def group_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document with that id.
    A text that is null or has no words forms its own component. Rows with a null id cannot be linked; they get a
    null component and are kept. Duplicate rows get identical results, and different texts with the same id are
    treated as versions of one document. ``block_rows`` only affects task size.
    """
    sketches = documents.select(
        col("doc_id").cast("bigint"),
        map_text_chunks(scheme.sketch, SKETCH_TYPE).alias("sketch"),
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"))
    linkable = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicates = materialize(_find_exact_duplicates(linkable))
    nodes = lookup_join(
        linkable,
        broadcast_if_small(duplicates.drop("low")),
        ["doc_id", "fingerprint"],
        "left_anti",
    )
    nodes = nodes.withColumnRenamed("doc_id", "node")

    members = materialize(_find_shared_buckets(nodes))
    node_blocks = materialize(_assign_blocks(members, nodes, block_rows))
    texts = documents.select(
        col("doc_id").cast("bigint").alias("node"), sanitize_text().alias("text")
    )
    texts = lookup_join(
        texts,
        broadcast_if_small(node_blocks.select("node", "block", "second_block")),
        "node",
    )
    texts = materialize(texts.where(col("text").rlike(r"[^\x20\x09-\x0D]")))

    groups = find_connected_components(_find_intra_block_links(texts, scheme))
    group_lookup = broadcast_if_small(groups)
    probes = materialize(
        _plan_block_probes(
            members, _add_group(node_blocks, group_lookup), scheme, block_rows
        )
    )
    cross_block_links = _find_cross_block_links(
        _add_group(texts, group_lookup), probes, scheme, block_rows
    )
    links = cross_block_links.union(groups).union(duplicates.select("doc_id", "low"))

    shingle_counts = sketches.select(col("doc_id").alias("node"), "n_shingles")
    return _add_group(shingle_counts, find_connected_components(links)).selectExpr(
        "node as doc_id",
        "n_shingles",
        "group as component_id",
        "node <=> group as kept",
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` flags as kept, with one row per non-null id."""
    doc_counts = (
        group_near_duplicates(documents, scheme, block_rows)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(
        doc_counts.where("doc_id is not null and (not kept or count > 1)")
    )
    unique_docs = anti_join(documents, col("doc_id"), duplicates.select("doc_id"))
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = lookup_join(
        documents, broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a document with a smaller id.

    Returns ``doc_id``, ``fingerprint`` and ``low``, the smallest id with that fingerprint.
    """
    fingerprints = sketches.select("doc_id", "fingerprint")
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    return lookup_join(
        fingerprints,
        id_ranges.where("low < high").drop("high"),
        "fingerprint",
        where=expr("low < doc_id"),
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``band`` and ``hub`` (the bucket's smallest node) for LSH buckets with two or more nodes."""
    node_bands = nodes.select("node", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return lookup_join(node_bands, buckets.where("hub < last").drop("last"), "band")


def _assign_blocks(members: DataFrame, nodes: DataFrame, block_rows: int) -> DataFrame:
    """Return each candidate node with its signature and two block assignments.

    Skewed blocking keys are salted with two different seeds, so the resulting blocks overlap and stay connected.
    """
    blocking_keys = members.groupBy("node").agg(F.min("hub").alias("home"))
    keyed = materialize(
        lookup_join(
            nodes.select("node", "n_shingles", "signature"), blocking_keys, "node"
        ).distinct()
    )
    size_in_blocks = F.sum(_SHINGLES_PER_ROW + col("n_shingles")) / (
        _SHINGLES_PER_ROW * block_rows
    )
    skewed_keys = (
        keyed.groupBy("home")
        .agg(ceil(size_in_blocks).alias("blocks"))
        .where("blocks > 1")
    )
    n_blocks = coalesce("blocks", lit(1))
    first, second = (
        xxhash64("home", when(n_blocks > 1, seed), _hash_bucket(n_blocks, seed))
        for seed in (0, 1)
    )
    node_blocks = lookup_join(keyed, skewed_keys, "home", "left").withColumns(
        {"block": first, "second_block": second}
    )
    return node_blocks.drop("home", "blocks")


def _find_intra_block_links(texts: DataFrame, scheme: MinHash) -> DataFrame:
    tile = explode(array_distinct(array("block", "second_block")))
    build_side = texts.select(
        tile.alias("tile"),
        lit(False).alias("visiting"),
        col("node").alias("group"),
        "text",
    )
    return _verify_candidate_links(build_side, scheme, among_residents=True)


def _plan_block_probes(
    members: DataFrame, node_blocks: DataFrame, scheme: MinHash, block_rows: int
) -> DataFrame:
    """Return the (``node``, ``block``) pairs to probe for likely links between groups that are not yet connected.

    A bucket's largest group never probes, so the cost is the remaining rows times the bucket size rather than the
    bucket size squared. The probe and build sides are both split into slices, and each pair of slices is a tile.
    """
    entries = lookup_join(
        members.drop("hub"), node_blocks.select("node", "group", "block"), "node"
    )
    block_range = F.min("block").alias("first"), F.max("block").alias("last")
    group_stats = entries.groupBy("band", "group").agg(
        count("*").alias("rows"), *block_range
    )
    tile_rows = 4 * block_rows
    buckets = group_stats.groupBy("band").agg(
        F.max(struct("rows", "group"))["group"].alias("leader"),
        ceil((F.sum("rows") - F.max("rows")) / tile_rows).alias("seeker_slices"),
        ceil(F.sum("rows") / tile_rows).alias("sought_slices"),
        (F.min("first") < F.max("last")).alias("spans_blocks"),
    )
    unresolved_buckets = buckets.where("seeker_slices > 0 and spans_blocks")
    candidates = lookup_join(
        lookup_join(members.drop("hub"), unresolved_buckets, "band"),
        node_blocks,
        "node",
    )

    n_cols = col("sought_slices")
    n_rows = col("seeker_slices")
    is_leader = col("group") == col("leader")
    grid_row = when(~is_leader, _hash_bucket(n_rows, 2))
    grid_col = _hash_bucket(n_cols, 3)
    build_cells = sequence(grid_col, n_rows * n_cols - 1, n_cols)
    probe_cells = when(
        ~is_leader, sequence(grid_row * n_cols, (grid_row + 1) * n_cols - 1)
    ).otherwise(build_cells)
    tiles = candidates.withColumn(
        "cell", explode(array_union(build_cells, probe_cells))
    ).select(
        xxhash64("band", "cell").alias("tile"),
        "node",
        "block",
        when(is_leader, -(2**63)).otherwise(col("group")).alias("rank"),
        "n_shingles",
        grid_row.eqNullSafe(floor(col("cell") / n_cols)).alias("seeks"),
        (grid_col == col("cell") % n_cols).alias("sought"),
        "signature",
    )
    propose_probes = partial(propose_visits, scheme=scheme)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        propose_probes, from_arrow_schema(PROBE_SCHEMA)
    ).distinct()


def _find_cross_block_links(
    texts: DataFrame, probes: DataFrame, scheme: MinHash, block_rows: int
) -> DataFrame:
    """Find links between probing nodes and their target blocks.

    A block with many probes is replicated across several tiles, and its probes are salted across them.
    """
    salt_counts = probes.groupBy("block").agg(
        ceil(count("*") / block_rows).alias("sittings")
    )
    n_salts = col("sittings")
    build_side = lookup_join(texts, salt_counts, "block").withColumn(
        "sitting", explode(sequence(n_salts * 0, n_salts - 1))
    )
    probe_side = lookup_join(
        texts.drop("block"), lookup_join(probes, salt_counts, "block"), "node"
    )
    build_side, probe_side = (
        df.select(
            xxhash64("block", "sitting").alias("tile"),
            lit(is_probe).alias("visiting"),
            "group",
            "text",
        )
        for df, is_probe in (
            (build_side, False),
            (probe_side.withColumn("sitting", _hash_bucket(n_salts, 4)), True),
        )
    )
    return _verify_candidate_links(
        build_side.union(probe_side), scheme, among_residents=False
    )


def _verify_candidate_links(
    tiles: DataFrame, scheme: MinHash, among_residents: bool
) -> DataFrame:
    verify_links = partial(
        confirm_links, scheme=scheme, among_residents=among_residents
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "visiting", "group"
    )
    return sorted_tiles.mapInArrow(verify_links, from_arrow_schema(LINK_SCHEMA))


def _add_group(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, "node", "left")
    return joined.withColumn("group", coalesce("component", "node")).drop("component")


def _hash_bucket(n_buckets: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node"), n_buckets)
