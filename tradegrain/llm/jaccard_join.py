"""An exact Jaccard self-join over word shingles, using grouped prefix filtering.

When shingles are sorted in a global order, two similar sets must share a shingle within short prefixes. Sets with
the same size and prefix pass or fail that filter together, so it is applied to groups, and only candidate pairs of
groups are expanded and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

1. Sort shingles by exact document frequency, which keeps common passages out of prefixes. Most documents have so
   many unique shingles that they are pruned at this step.
2. Deduplicate identical sets, then group sets by size and prefix.
3. Partition groups into tiles of bounded size, mostly co-locating near-duplicates. A large cluster spans many tiles.
4. Generate candidate tile pairs from the tiles' prefixes. Each pair is one unit of work, which returns an edge
   count and a component root per set instead of the matching pairs of sets.

Counting a cluster's edges is quadratic in its number of tiles. Deduplication only needs cluster membership, so it
first verifies each set in a large cluster against two representative members (hubs). The sets connected this way
form a core, and tiles of the same core are never compared. All other pairs are still filtered and verified, so the
resulting clusters are the same.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrain.errors import ConfigError
from tradegrain.functions.sql import named, with_columns
from tradegrain.llm import prefix_groups
from tradegrain.llm.blocks import BLOCK_WORDS, BlockedCorpus
from tradegrain.llm.text import doc_id
from tradegrain.llm.totals import materialize_and_free_shuffle
from tradegrain.operators.components import connected_components
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.operators.ranking import first_row_per_key
from tradegrain.sources.scratch import scratch_scope

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

# Target number of shingles per tile. Each set counts as at least 512, which also bounds the number of sets per tile.
TILE_SHINGLES = 2**18

# Row key, shared only by duplicate rows. Rows with a null id sort last.
_IDENTITY = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash) AS identity"

# Takes distinct sets, a threshold percentage and a tile size, and returns their edges as `LINK_SCHEMA` rows.
_EdgeFinder = Callable[[DataFrame, int, int], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the lowest id in its component) and `n_links` (the
    number of edges to other rows).

    Each document is split on ASCII whitespace, ASCII-lowercased and represented as a set of 64-bit shingle hashes.
    Two rows are linked if the Jaccard similarity of their sets is at least `percent` percent.

    A text with fewer than `shingle_words` words forms a single shingle. Null texts and texts without words are never
    linked, and long texts are not truncated. Duplicate rows are linked to each other. Rows with a null id are linked
    as usual, but `component_id` is null only if every id in the component is. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    clusters = _classes(
        docs, _find_all_edges, percent, shingle_words, tile_shingles, block_words
    )
    return clusters.selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep one row with the lowest id from each `cluster_near_duplicates` cluster, preserving all columns."""
    linked = _classes(
        docs, _find_spanning_edges, percent, shingle_words, tile_shingles, BLOCK_WORDS
    ).filter("n_links > 0")
    key_counts = linked.groupBy("identity", *named(leads="identity = leader")).count()
    duplicate_keys = materialize_and_free_shuffle(
        key_counts.filter("NOT leads OR count > 1")
    )
    hashed_docs = docs.select(
        F.struct("*").alias("row"), doc_id(), F.xxhash64("text").alias("text_hash")
    )
    keyed_docs = hashed_docs.selectExpr("row", _IDENTITY)
    deduplicated = keyed_docs.join(
        broadcast_or_materialize(duplicate_keys.select("identity")),
        "identity",
        "left_anti",
    )
    duplicate_leader_keys = duplicate_keys.filter("leads").select("identity")
    if not duplicate_leader_keys.isEmpty():
        duplicate_leaders = keyed_docs.join(
            broadcast_or_materialize(duplicate_leader_keys), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_row_per_key(
                duplicate_leaders, ["identity"], ["xxhash64(string(row))"]
            )
        )
    return deduplicated.select("row.*")


def _classes(
    docs: DataFrame,
    find_edges: _EdgeFinder,
    percent: int,
    width: int,
    tile_shingles: int,
    block_words: int,
) -> DataFrame:
    """Return each row's `identity`, `size`, `n_links` (edges found) and `leader` (lowest identity in its component)."""
    if not 0 < percent <= 100 or width < 1:
        raise ConfigError(
            "a similarity join needs a percentage from 1 to 100 and shingles of a word or more"
        )
    with scratch_scope(docs.sparkSession) as retain:
        corpus = BlockedCorpus(docs, F.xxhash64("text"), block_words)
        doc_frequencies = corpus.tally(
            partial(prefix_groups.document_counts, width=width)
        )
        build_sets = partial(prefix_groups.ordered_sets, width=width, percent=percent)
        doc_sets = materialize_and_free_shuffle(
            corpus.map_with_totals(
                [doc_frequencies], build_sets, prefix_groups.SHINGLE_SET_SCHEMA
            )
        ).selectExpr("*", _IDENTITY)

        candidates = doc_sets.filter("set_id IS NOT NULL")
        agg_exprs = {
            name: f"first({name})"
            for name in ("size", "anchor", "typicality", "prefix", "shared")
        }
        sets = materialize_and_free_shuffle(
            candidates.groupBy("set_id").agg(
                *named(**agg_exprs, copies="count(*)", lowest="min(identity)")
            )
        )
        links = find_edges(sets, percent, tile_shingles)

        singletons = doc_sets.filter("set_id IS NULL").selectExpr(
            "identity", "size", "0L AS n_links", "identity AS leader"
        )
        clustered = candidates.join(
            broadcast_or_materialize(_cluster_sets(sets, links)), "set_id"
        )
        return retain(singletons.union(clustered.select(singletons.columns)))


def _find_all_edges(sets: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    return _find_edges_outside_cores(
        with_columns(sets, core="string(NULL)"), percent, tile_shingles
    )


def _find_spanning_edges(
    sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Find enough edges to connect every cluster, including at least one for each set that has any."""
    skewed_anchors = _find_skewed_anchors(sets, tile_shingles)
    if skewed_anchors.isEmpty():
        return _find_all_edges(sets, percent, tile_shingles)
    hub_edges = _find_hub_edges(
        sets,
        sets.join(broadcast_or_materialize(skewed_anchors), "anchor", "left_semi"),
        percent,
    )
    cores = connected_components(hub_edges).selectExpr(
        "node AS set_id", "component AS core"
    )
    sets_with_core = sets.join(broadcast_or_materialize(cores), "set_id", "left")
    regrouped = with_columns(
        sets_with_core, anchor="IF(core IS NULL, anchor, xxhash64(core))"
    )
    return _find_edges_outside_cores(regrouped, percent, tile_shingles).union(
        cores.selectExpr("set_id", "core", "1L")
    )


def _find_hub_edges(sets: DataFrame, skewed_sets: DataFrame, percent: int) -> DataFrame:
    """Return verified edges from each set `a` to the hubs `b` of its anchor and of its most frequent prefix shingle.

    A shingle's hub, if any, is the set in `skewed_sets` with the highest `typicality` that has the shingle as its
    anchor or in its prefix. Including prefixes connects clusters that span multiple anchors.
    """
    probes = sets.selectExpr(
        "set_id",
        "size",
        "shared",
        "explode(array(anchor, element_at(prefix, -1))) AS shingle",
    )
    hub_candidates = skewed_sets.selectExpr(
        "struct(typicality, set_id) AS offer",
        "explode(array_append(prefix, anchor)) AS shingle",
    )
    hub_ids = hub_candidates.groupBy("shingle").agg(*named(set_id="max(offer).set_id"))
    probed_hub_ids = hub_ids.join(probes.select("shingle").distinct(), "shingle")
    hubs = materialize_and_free_shuffle(
        probed_hub_ids.join(sets, "set_id").selectExpr(
            "shingle", "struct(set_id, size, shared) AS hub"
        )
    )
    candidate_edges = probes.join(broadcast_or_materialize(hubs), "shingle").filter(
        "set_id <> hub.set_id"
    )
    overlap = F.arrow_udf(prefix_groups.pairwise_overlaps, "long")(
        "shared", "hub.shared"
    )
    verified_edges = candidate_edges.filter(
        (100 + percent) * overlap >= percent * F.expr("size + hub.size")
    )
    return materialize_and_free_shuffle(
        verified_edges.selectExpr("set_id AS a", "hub.set_id AS b")
    )


def _find_edges_outside_cores(
    sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Find all edges except those between sets in the same `core`. `core` is null for sets outside any core."""
    pairs = _tile_pairs(
        materialize_and_free_shuffle(_build_tiles(sets, tile_shingles)), percent
    )
    return materialize_and_free_shuffle(
        pairs.mapInArrow(
            partial(prefix_groups.join_tiles, percent=percent),
            prefix_groups.LINK_SCHEMA,
        )
    )


def _find_skewed_anchors(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the anchors whose sets need more than one tile, with the tile count in `parts`."""
    tile_counts = sets.groupBy("anchor").agg(
        *named(parts=f"ceil(sum(greatest(size, 512)) / {tile_shingles})")
    )
    return materialize_and_free_shuffle(tile_counts.filter("parts > 1"))


def _build_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per `tile` with its `groups`. Skewed anchors are salted across as many tiles as they need."""
    sets_with_parts = sets.join(
        broadcast_or_materialize(_find_skewed_anchors(sets, tile_shingles)),
        "anchor",
        "left",
    )
    salted_key = "xxhash64(anchor, pmod(xxhash64(set_id), parts))"
    partitioned = with_columns(
        sets_with_parts, tile=salted_key, n_shared="octet_length(shared) DIV 8"
    ).repartition("tile")
    groups = partitioned.groupBy("tile", "core", "size", "n_shared", "prefix").agg(
        *named(members="collect_list(struct(set_id, copies, shared))")
    )
    return groups.groupBy("tile", "core").agg(
        *named(
            n_sets="sum(size(members))",
            groups="collect_list(struct(size, n_shared, prefix, members))",
        )
    )


def _tile_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the `left` and `right` groups of each candidate tile pair. `right` is null for a tile's self-join.

    Applies a positional filter: starting at their first common shingle, both sets must have enough shingles
    remaining (`room`) to reach the required overlap.
    """
    groups = tiles.selectExpr("struct(n_sets, tile) AS place", "core", "inline(groups)")
    prefixes = groups.selectExpr(
        "place", "core", "size", "n_shared", "posexplode(prefix) AS (passed, shingle)"
    )
    bounds = named(room="max(n_shared - passed)", size="min(size)")
    posting_pairs = _candidate_posting_pairs(
        materialize_and_free_shuffle(
            prefixes.groupBy("shingle", "place", "core").agg(*bounds)
        )
    )
    candidates = posting_pairs.filter(
        f"least(a.room, b.room) * {100 + percent} >= {percent} * (a.size + b.size)"
    )
    pair_cols = named(
        smaller="least(a.place, b.place).tile", larger="greatest(a.place, b.place).tile"
    )
    pairs = materialize_and_free_shuffle(candidates.select(*pair_cols).distinct())
    # Join the smaller tile first, since only the side joined first is shuffled once per pair.
    cross_tile_pairs = pairs.join(
        tiles.selectExpr("tile AS smaller", "groups AS left"), "smaller"
    ).join(tiles.selectExpr("tile AS larger", "groups AS right"), "larger")
    return cross_tile_pairs.select("left", "right").union(
        tiles.filter("n_sets > 1 AND core IS NULL").selectExpr("groups", "NULL")
    )


def _candidate_posting_pairs(postings: DataFrame) -> DataFrame:
    """Self-join postings on shingle as `a` and `b`, excluding pairs from the same tile or core.

    Each pair appears in at least one order. A shingle's largest core is removed from one side of the join, so pairs
    within that core are never generated.
    """
    core_counts = postings.filter("core IS NOT NULL").groupBy("shingle", "core").count()
    largest_cores = core_counts.groupBy("shingle").agg(
        *named(core="max(struct(count, core)).core")
    )
    other_postings = postings.join(
        broadcast_or_materialize(largest_cores, bounded_by=postings),
        ["shingle", "core"],
        "left_anti",
    )
    pair_filter = "a.place <> b.place AND (a.core = b.core) IS NOT TRUE"
    return (
        other_postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter(pair_filter)
    )


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.selectExpr("set_id AS a", "root AS b"))
    clustered = materialize_and_free_shuffle(
        sets.join(
            links.groupBy("set_id").agg(*named(links="sum(links)")), "set_id", "left"
        )
        .join(components.selectExpr("node AS set_id", "component"), "set_id", "left")
        .select(
            "set_id",
            "lowest",
            *named(name="nvl(component, set_id)", n_links="nvl(links, 0) + copies - 1"),
        )
    )
    leaders = clustered.groupBy("name").agg(*named(leader="min(lowest)"))
    return clustered.join(
        broadcast_or_materialize(leaders, bounded_by=clustered), "name"
    ).select("set_id", "n_links", "leader")
