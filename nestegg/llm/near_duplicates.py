"""Find near-duplicate documents with bottom-k MinHash and verify matches on their full shingle sets.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. An inverted index maps each sketch value to a posting list of nodes. Similar sketches share most of their
   values, including one of their rarest, so each node is indexed only under its rarest values (prefix
   filtering). This keeps boilerplate out of the index.
3. The most representative node in a posting list is its *hub*. Lists with the same hub largely overlap and are
   merged into a *candidate group*. Any two similar nodes share at least one group.
4. Groups are compared in blocks of bounded size (see ``sketches``), which emit spanning edges, not all pairs.
5. In multi-block groups, nodes outside the largest connected component are then compared with all other nodes.

Runtime is therefore linear in the size of a near-duplicate cluster. Only large groups of texts that are close
but not connected need pairwise block comparisons, since any two of them might be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nestegg.llm.columns import ROW_KEY, row_key, text_bytes, unique_column_name
from nestegg.llm.sketches import BlockMember, SimilarityConfig, find_block_edges
from nestegg.llm.tasks import map_groups, with_row_results
from nestegg.operators.frames import alias_columns
from nestegg.operators.graphs import connected_components
from nestegg.operators.joins import lookup_join, filter_by_batch_keys
from nestegg.session import materialize, materialize_steps, configure_session

BLOCK_TEXTS = 256
BLOCK_BYTES = 2 * 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and ``kept`` is true
    when it equals the row's ``doc_id``. Texts that are null or have no words never match. Rows are linked by text
    only, so ids need not be unique; null ids sort last. Duplicate rows get identical results, text is never
    truncated, and other columns are ignored. ``block_texts`` bounds task memory without affecting the result.
    """
    job = partial(_label_rows, docs, similarity, block_texts)
    return materialize_steps(
        configure_session(docs.sparkSession), "near-duplicates", job
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's ``kept`` document, unchanged. Rows with the same id and text are deduplicated."""
    key = unique_column_name(docs, ROW_KEY)
    retained_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select(col(ROW_KEY).alias(key))
    )
    keyed = docs.withColumn(key, row_key())
    # dropDuplicates sorts all texts on both sides of the shuffle, so run it only if there are duplicate keys.
    if not retained_keys.groupBy(key).count().filter(col("count") > 1).isEmpty():
        keyed = keyed.dropDuplicates([key])
    return filter_by_batch_keys(keyed, retained_keys.hint("shuffle_hash"), [key]).drop(
        key
    )


def _label_rows(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    texts = docs.select(row_key().alias(ROW_KEY), "doc_id", text_bytes().alias("text"))
    schema = "n_shingles bigint, digest binary, sketch array<bigint>"
    sketched = with_row_results(texts, similarity.sketch, col("text"), schema)
    block_share = least(
        greatest(length("text") / BLOCK_BYTES, lit(1 / block_texts)), lit(0.5)
    )
    sketches = materialize(
        sketched.withColumn("block_share", block_share).drop("text"), "sketches"
    )

    nodes = _deduplicate_shingle_sets(sketches)
    components = _find_connected_components(
        _build_group_members(_find_candidate_groups(nodes, similarity), nodes, texts),
        similarity,
    )
    labelled = _with_component_labels(
        nodes.select("node", "digest", "first_id"), components
    )
    with_component_ids = _with_group_aggregates(
        labelled, "label", component_id=F.min("first_id")
    )
    components_by_digest = materialize(
        with_component_ids.select("digest", "component_id"), "components"
    )

    joined = lookup_join(
        sketches.select("doc_id", "n_shingles", "digest", ROW_KEY),
        components_by_digest,
        "digest",
    )
    component_id = coalesce("component_id", "doc_id")
    result_columns = alias_columns(
        component_id=component_id, kept=component_id.eqNullSafe(col("doc_id"))
    )
    return joined.select("doc_id", "n_shingles", *result_columns, ROW_KEY)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its smallest ``doc_id`` and a representative row.

    The result is materialized to keep the generated node ids stable.
    """
    representative = F.min(struct(ROW_KEY, "n_shingles", "block_share", "sketch"))
    shingle_sets = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(*alias_columns(first_id=F.min("doc_id"), row=representative))
    )
    nodes = shingle_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first_id", "row.*"
    )
    return materialize(nodes, "nodes")


def _find_candidate_groups(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate group memberships as distinct (``hub``, ``node``) pairs."""
    postings = nodes.select(
        "node", size("sketch").alias("retained"), explode("sketch").alias("value")
    )
    value_counts = materialize(
        postings.groupBy("value").count().filter(col("count") > 1), "counts"
    )
    shared_postings = lookup_join(postings, value_counts, "value").filter(
        col("count").isNotNull()
    )
    values_by_frequency = sort_array(collect_list(struct("count", "value")))["value"]
    by_node = shared_postings.groupBy("node", "retained").agg(
        *alias_columns(values=values_by_frequency, typicality=F.sum("count"))
    )

    # Similar sketches share at least min_overlap values, so the min_overlap - 1 most frequent can be skipped.
    min_overlap = ceil(
        col("retained") * similarity.least_matches / similarity.sketch_size
    )
    prefix = F.slice(
        "values", 1, greatest(size("values") - min_overlap + 1, lit(0)).cast("int")
    )
    prefix_postings = by_node.select(
        "node", "typicality", explode(prefix).alias("value")
    )
    with_hubs = _with_group_aggregates(
        prefix_postings,
        "value",
        hub=F.max(struct("typicality", "node"))["node"],
        size=count("*"),
    )
    return with_hubs.filter(col("size") > 1).select("hub", "node").distinct()


def _build_group_members(
    candidate_groups: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each group's nodes with their texts, sketches and the number of ``blocks`` the group needs."""
    with_block_shares = candidate_groups.join(
        nodes.select("node", "block_share"), "node"
    )
    with_block_counts = _with_group_aggregates(
        with_block_shares, "hub", blocks=ceil(F.sum("block_share"))
    )
    groups_by_node = with_block_counts.groupBy("node").agg(
        collect_list(struct("hub", "blocks")).alias("circles")
    )
    with_texts = (
        groups_by_node.join(nodes, "node")
        .join(texts.select(ROW_KEY, "text"), ROW_KEY)
        .dropDuplicates([ROW_KEY])
    )
    members = with_texts.select(
        inline("circles"), "node", "n_shingles", "block_share", "sketch", "text"
    )
    return materialize(members, "members")


def _find_connected_components(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to its smallest connected node as ``component``, omitting nodes that map to themselves."""
    components = connected_components(
        _find_similarity_edges(_build_overlapping_blocks(members), similarity)
    )
    multi_block_members = members.filter(col("blocks") > 1)
    if multi_block_members.isEmpty():
        return components
    extra_edges = materialize(
        _find_similarity_edges(
            _build_remaining_blocks(
                _with_component_labels(multi_block_members, components)
            ),
            similarity,
        ),
        "links",
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _build_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash each node into up to two of its group's blocks and replicate the hub to all, to connect large clusters."""
    n_blocks = col("blocks")
    hashed_blocks = array_distinct(
        array(_block_id(n_blocks, seed=0), _block_id(n_blocks, seed=1))
    )
    assigned_blocks = when(
        col("node") == col("hub"), sequence(lit(0), n_blocks - 1)
    ).otherwise(hashed_blocks)
    return members.withColumns({"side": lit(0), "label": col("node")}).withColumn(
        "block", explode(assigned_blocks)
    )


def _build_remaining_blocks(members: DataFrame) -> DataFrame:
    """Build two-sided blocks that pair each node outside its group's largest component with every other member."""
    component_sizes = members.groupBy("hub", "label").agg(
        F.sum("block_share").alias("share")
    )
    layouts = component_sizes.groupBy("hub").agg(
        F.max(struct("share", "label"))["label"].alias("main"),
        ceil(F.max("share")).alias("inner_sides"),
        ceil(F.sum("share") - F.max("share")).alias("outer_sides"),
    )
    n_inner = col("inner_sides")
    n_outer = col("outer_sides")
    side = col("side")
    in_main_component = col("label") == col("main")
    assigned = lookup_join(members, materialize(layouts, "layouts"), "hub").filter(
        n_outer > 0
    )
    assigned = assigned.withColumn(
        "side",
        when(in_main_component, n_outer + _block_id(n_inner)).otherwise(
            _block_id(n_outer)
        ),
    )
    paired_sides = sequence(
        lit(0), when(in_main_component, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return assigned.withColumn(
        "block",
        explode(transform(paired_sides, lambda other: sort_array(array(side, other)))),
    )


def _block_id(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), n_blocks)


def _find_similarity_edges(
    blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(_: tuple, rows: Iterator[tuple]) -> set[tuple[int, int]]:
        return find_block_edges([BlockMember(*row) for row in rows], similarity)

    members = blocks.select("hub", "block", *BlockMember._fields)
    # Process the hub first: it is likely to match many nodes, and each edge found saves later comparisons.
    hub_first = ["side", col("label") != col("hub")]
    return map_groups(
        members,
        ["hub", "block"],
        find_edges,
        "node bigint, component bigint",
        hub_first,
    )


def _with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Join group aggregates back to each row. Unlike a window, this avoids pulling a whole group into one task."""
    df = materialize(df, f"by-{key}")
    return lookup_join(df, df.groupBy(key).agg(*alias_columns(**aggregates)), key)


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
