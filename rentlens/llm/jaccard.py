"""Exact n-gram Jaccard self-join with count-vector R-trees.

Each document is represented by its set of distinct `width`-word shingles, with A-Z lower-cased; a shorter text is a
single shingle. Two documents match when the Jaccard similarity of their sets is at least `percent`. Shingles are
compared by 64-bit hash.

An index over the whole corpus would not fit in one task, so the sets are first partitioned into bounded cells.
Matching sets must share one of their rarest tokens (prefix filtering), which serves as the blocking key, and hot
blocks are split into tiles. In each cell, tokens are hashed into groups and the group counts are indexed in an
R-tree. The sum of element-wise minima is an upper bound on the overlap and prunes candidate pairs; the remaining
pairs are verified against the actual sets. Identical sets are deduplicated before the join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.blocks import concat_ranges
from rentlens.llm.corpus import self_cleaning, stored, deduplicate_by_doc_id
from rentlens.llm.rtree import CountVectorTree, meets_jaccard_threshold
from rentlens.llm.shingles import bundle_shingles, build_shingle_sets
from rentlens.operators.graph import connected_components
from rentlens.operators.joins import splittable_join

TOKEN_GROUPS = 64
# Approximate number of tokens per tile; each set counts as at least _LOAD_PER_SET. A cell contains one or two tiles.
TILE_LOAD = 1 << 17
_LOAD_PER_SET = 256
# Number of blocks searched per set in the initial pass, largest blocks first.
_INITIAL_ATTEMPTS = 2


@self_cleaning
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, n_shingles, class_id and component_id for each document.

    class_id is the smallest doc_id with an identical shingle set, and component_id is the smallest doc_id in the
    connected component. Pairs already known to be connected are skipped, so a very large cluster takes linear work.

    A text that is null or has no words has no shingles and forms a singleton. Texts are never truncated. Null and
    duplicate ids are handled by `deduplicate_by_doc_id`, other columns are ignored, and empty input returns no rows.
    """
    members, sets = _build_equivalence_classes(docs, width, percent)
    entries = stored(_build_block_entries(sets, percent), "block-entries")
    initial_edges = stored(
        _find_verified_edges(
            _sample_hot_block_cells(entries), sets, percent, spanning=True
        ),
        "early-links",
    )
    labelled = entries.join(_label_components(initial_edges), "doc_id", "left")
    cells = _build_cross_label_cells(
        labelled.withColumn("label", F.coalesce("label", "doc_id")), percent
    )
    edges = stored(
        _find_verified_edges(cells, sets, percent, spanning=True), "links"
    ).unionByName(initial_edges)
    labels = _label_components(edges).withColumnRenamed("doc_id", "class_id")
    grouped = members.join(labels, "class_id", "left")
    return grouped.select(
        "doc_id",
        "n_shingles",
        "class_id",
        F.coalesce("label", "class_id").alias("component_id"),
    )


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as (pairs, members). Edge cases are handled as in `near_duplicate_groups`.

    `pairs` has class_id < other_class_id and their jaccard. `members` has doc_id, n_shingles, class_id and
    n_links, the number of other documents that each one matches, including exact duplicates.
    """
    members, sets = _build_equivalence_classes(docs, width, percent)
    cells = _build_cross_label_cells(
        _build_block_entries(sets, percent).withColumn("label", F.col("doc_id")),
        percent,
    )
    pairs = _find_verified_edges(cells, sets, percent, spanning=False).toDF(
        "class_id", "other_class_id", "jaccard"
    )
    pairs = stored(pairs, "pairs")
    class_sizes = members.groupBy("class_id").count()
    symmetric_pairs = pairs.select("class_id", "other_class_id").union(
        pairs.select("other_class_id", "class_id")
    )
    neighbour_sizes = splittable_join(
        symmetric_pairs, class_sizes.toDF("other_class_id", "count"), ["other_class_id"]
    )
    match_counts = neighbour_sizes.select("class_id", "count").union(class_sizes)
    degrees = match_counts.groupBy("class_id").agg(
        (F.sum("count") - 1).alias("n_links")
    )
    return pairs, splittable_join(members, degrees, ["class_id"]).select(
        *members.columns, "n_links"
    )


def _build_equivalence_classes(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, n_shingles, class_id) for all documents, and the bundled set of each class that may match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    sets = build_shingle_sets(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), width, percent
    )
    sets = stored(
        sets.withColumn(
            "digest", F.when(F.size("shingles") > 0, F.md5(F.to_json("shingles")))
        ),
        "sets",
    )
    candidates = sets.filter(F.col("digest").isNotNull())
    class_aggs = (F.first(name).alias(name) for name in ("size", "shingles"))
    classes = stored(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *class_aggs),
        "classes",
    )
    singletons = sets.filter(F.col("digest").isNull()).select(
        "doc_id", "size", "doc_id"
    )
    with_class_id = candidates.join(
        classes.selectExpr("digest", "doc_id AS class_id"), "digest"
    )
    members = with_class_id.selectExpr(
        "doc_id", "size AS n_shingles", "class_id"
    ).union(singletons)
    return members, stored(bundle_shingles(classes), "bundles")


def _build_block_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Apply the prefix filter: return a row for each bundle that could be the rarest one a set shares with a match.

    `reach` is the upper bound on their overlap in that case: the total weight of that bundle and all more frequent ones.
    """
    load = F.greatest(F.size("bundles"), F.lit(_LOAD_PER_SET)).alias("load")
    exploded = sets.select(
        "doc_id", "size", load, F.posexplode(F.arrays_zip("bundles", "weights"))
    )
    max_overlap = F.sum("col.weights").over(
        Window.partitionBy("doc_id").orderBy(F.desc("pos"))
    )
    entries = exploded.select(
        "doc_id",
        "size",
        "load",
        F.col("col.bundles").alias("block"),
        max_overlap.alias("reach"),
    )
    return entries.filter(100 * F.col("reach") >= percent * F.col("size"))


def _assign_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "block"), n_tiles)


def _sample_hot_block_cells(entries: DataFrame) -> DataFrame:
    """Assign each set a random tile in its largest blocks. The tiles overlap, so they connect most of a large cluster."""
    block_stats = entries.groupBy("block").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("load") / TILE_LOAD).alias("tiles")
    )
    candidates = splittable_join(entries, block_stats.filter("sets > 1"), ["block"])
    block_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("sets"), "block")
    )
    hot_entries = candidates.withColumn("choice", block_rank).filter(
        F.col("choice") <= _INITIAL_ATTEMPTS
    )
    tiled = hot_entries.withColumn("tile", _assign_tile(F.col("tiles")))
    return tiled.selectExpr(
        "doc_id",
        "block",
        "tile",
        "tile AS low",
        "tile AS high",
        "size AS reach",
        "doc_id AS label",
    )


def _build_cross_label_cells(entries: DataFrame, percent: int) -> DataFrame:
    """Build cells (block, low tile, high tile) covering each block's candidate pairs that differ in `label`.

    The label with the highest load is the block's core. Its sets get dedicated tiles, which are paired only with
    non-core tiles. A block that contains only core sets produces no cells.
    """
    entries = stored(entries, "labelled-entries")
    bound_aggs = F.min("size").alias("size"), F.max("reach").alias("reach")
    by_label = entries.groupBy("block", "label").agg(
        F.sum("load").alias("load"), *bound_aggs
    )
    cores = by_label.groupBy("block").agg(
        F.max(F.struct("load", "label")).alias("core")
    )
    non_core = splittable_join(by_label, cores, ["block"]).filter(
        F.col("label") != F.col("core.label")
    )
    blocks = non_core.groupBy("block", "core").agg(
        F.ceil(F.sum("load") / TILE_LOAD).alias("outer_tiles"),
        F.min("size").alias("outer_size"),
        F.max("reach").alias("outer_reach"),
    )
    in_core = F.col("label") == F.col("core.label")
    outer_tiles = F.col("outer_tiles")
    may_match = meets_jaccard_threshold(
        F.least("reach", "outer_reach"), F.col("size"), F.col("outer_size"), percent
    )
    candidates = splittable_join(entries, blocks, ["block"]).filter(
        ~in_core | may_match
    )
    # A core smaller than one tile shares the non-core tiles.
    core_tiles = F.floor(F.col("core.load") / TILE_LOAD)
    in_core_tile = in_core & (core_tiles > 0)
    tile = F.when(in_core_tile, outer_tiles + _assign_tile(core_tiles)).otherwise(
        _assign_tile(outer_tiles)
    )
    partner_tiles = F.sequence(
        F.lit(0),
        F.when(in_core_tile, outer_tiles).otherwise(outer_tiles + core_tiles) - 1,
    )
    replicated = candidates.select(
        "doc_id",
        "block",
        "reach",
        "label",
        tile.alias("tile"),
        F.explode(partner_tiles).alias("partner"),
    )
    return replicated.withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    ).drop("partner")


def _find_verified_edges(
    cells: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Return the verified edges (node < other, jaccard) of all cells; if `spanning`, only enough to keep connectivity."""

    def join_cell(cell: pa.Table) -> pa.Table:
        edges = list(_CellIndex(cell).links(percent, spanning))
        columns = [
            pa.array([edge[i] for edge in edges], dtype)
            for i, dtype in enumerate(("int64", "int64", "double"))
        ]
        return pa.table(columns, ["node", "other", "jaccard"])

    by_cell = cells.join(sets, "doc_id").groupBy("block", "low", "high")
    return by_cell.applyInArrow(
        join_cell, "node long, other long, jaccard double"
    ).distinct()


def _label_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, label) for each edge endpoint, where label is the smallest id in its connected component."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("label"))
    labels = splittable_join(components, min_ids, ["component"])
    return stored(labels.select(F.col("node").alias("doc_id"), "label"), "labels")


class _CellIndex:
    """In-memory index of one cell's sets, with zero-based token ids and count vectors."""

    def __init__(self, cell: pa.Table):
        self.ids, self.sizes, self.reach = (
            cell[name].to_numpy() for name in ("doc_id", "size", "reach")
        )
        self.labels = cell["label"].to_numpy().copy()
        tile, low, high = (cell[name].to_numpy() for name in ("tile", "low", "high"))
        self.indexed = np.flatnonzero(tile == low)
        self.probing = np.flatnonzero(tile == high)
        self.one_tile = low[0] == high[0]
        bundle_lists = cell["bundles"].combine_chunks()
        self.lengths = bundle_lists.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.weights = cell["weights"].combine_chunks().flatten().to_numpy()
        bundles, self.tokens = np.unique(
            bundle_lists.flatten().to_numpy(), return_inverse=True
        )
        self.marks = np.full(len(bundles), -1)
        self.points = np.zeros((len(cell), TOKEN_GROUPS), np.int64)
        row_indices = np.repeat(np.arange(len(cell)), self.lengths)
        np.add.at(
            self.points.reshape(-1),
            row_indices * TOKEN_GROUPS + (bundles % TOKEN_GROUPS)[self.tokens],
            self.weights,
        )

    def links(self, percent: int, spanning: bool):
        """Yield (smaller id, larger id, jaccard) for matching sets with different labels."""
        tree = CountVectorTree(self.points[self.indexed], self.sizes[self.indexed])
        labels = self.labels
        sizes = self.sizes
        for probe in self.probing:
            candidates = self.indexed[
                tree.search(self.points[probe], sizes[probe], percent)
            ]
            candidates = candidates[candidates < probe] if self.one_tile else candidates
            candidates = candidates[
                meets_jaccard_threshold(
                    np.minimum(self.reach[candidates], self.reach[probe]),
                    sizes[candidates],
                    sizes[probe],
                    percent,
                )
            ]
            # Verify a small batch first: in a near-duplicate cluster, the first few edges make the rest redundant.
            for batch in (candidates[:4], candidates[4:]):
                for other, jaccard in self._verified(
                    probe, batch[labels[batch] != labels[probe]], percent
                ):
                    if labels[other] != labels[probe]:
                        yield *sorted((self.ids[probe], self.ids[other])), jaccard
                        if spanning:
                            labels[labels == labels[probe]] = labels[other]

    def _verified(self, probe: int, candidates: np.ndarray, percent: int):
        """Return (index, jaccard) for the candidates whose exact similarity to the probe meets the threshold."""
        if not len(candidates):
            return ()
        self.marks[
            self.tokens[self.starts[probe] : self.starts[probe] + self.lengths[probe]]
        ] = probe
        lengths = self.lengths[candidates]
        token_indices = concat_ranges(self.starts[candidates], lengths)
        shared_weights = self.weights[token_indices] * (
            self.marks[self.tokens[token_indices]] == probe
        )
        overlap = np.add.reduceat(shared_weights, np.cumsum(lengths) - lengths)
        is_match = meets_jaccard_threshold(
            overlap, self.sizes[candidates], self.sizes[probe], percent
        )
        return zip(
            candidates[is_match],
            (overlap / (self.sizes[candidates] + self.sizes[probe] - overlap))[
                is_match
            ],
        )
