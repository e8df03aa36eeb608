"""Multiply a sparse incidence matrix by its transpose in bounded-size blocks, for the Jaccard join.

Only blocks that could contain a link are computed, and each block's pairs are aggregated within its task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from tallyhouse.llm.components import connected_components, local_components
from tallyhouse.llm.runtime import (
    Columns,
    arrow_schema,
    map_batches,
    materialize_rows,
    materialize_with_metrics,
)
from tallyhouse.llm.shingles import ROW_SHINGLES, SET_KEY, LinkRule
from tallyhouse.operators.skew import skew_join

# Maximum number of array entries expanded in one step of a tile's product.
STEP_ENTRIES = 1 << 21
# Number of dense multiply-adds that cost as much as one sparse overlap increment.
DENSE_SPEEDUP = 400

LINK_COLUMNS = "node long, root long, links long"
PAIR_COLUMNS = "left_id long, right_id long, overlap long, similarity double"


def assign_tiles(distinct_sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Assign `tile` and `node` ids, keeping only sets that share a rare shingle beyond their own duplicates."""
    row_size = F.greatest(F.size("shared"), F.lit(ROW_SHINGLES))
    # Similar sets usually have the same minimum hash. Range partitioning can still split a large group that shares it.
    sort_keys = ["anchor", "n_shingles", *SET_KEY]
    rows = distinct_sets.where("widest_rare > copies").withColumns(
        {"room": row_size, "anchor": F.array_min("shared")}
    )

    def add_partition_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_offset = 0
        for batch in batches:
            offsets = next_offset + sizes_to_offsets(batch["room"].to_numpy())
            position_columns = {
                "part": np.full(len(batch), TaskContext.get().partitionId()),
                "offset": offsets[:-1],
            }
            yield dict(zip(batch.schema.names, batch.columns)) | position_columns
            next_offset = offsets[-1]

    ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialize_rows(
        map_batches(
            ordered,
            add_partition_offsets,
            f"{rows.schema.toNullable().toDDL()}, part int, offset long",
        )
    )
    # Tiles span partition boundaries. Otherwise more partitions would mean more tiles to probe.
    partition_sizes = dict(indexed.groupBy("part").sum("room").collect())
    starts = sizes_to_offsets(
        np.array(
            [
                partition_sizes.get(part, 0)
                for part in range(max(partition_sizes, default=0))
            ]
        )
    )
    node = F.from_json(F.lit(str(starts.tolist())), "array<long>")[
        F.col("part")
    ] + F.col("offset")
    return indexed.withColumn("node", node).withColumn(
        "tile", F.expr(f"node div {rule.tile_room}")
    )


def all_links(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    """Return `LINK_COLUMNS` rows that count every link once at each endpoint."""
    return materialize_rows(
        _multiply_tiles(
            tiles,
            tiles,
            _all_tile_probes(tiles, rule),
            rule,
            _summarise_links,
            LINK_COLUMNS,
        )
    )


def connecting_links(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    """Return `LINK_COLUMNS` rows that yield the same connected components as `all_links`.

    In the first pass, each set probes only the first tile containing each of its rare shingles, which connects most
    of a large cluster. In the second, only sets outside a shingle's largest component probe that shingle's other tiles.
    """
    shingle_index = _index_rare_shingles(tiles)
    first_tile = F.min(F.struct("tile", "smallest", "largest")).alias("first")
    first_tiles, metrics = materialize_with_metrics(
        shingle_index.groupBy("shingle").agg(first_tile, F.count("*").alias("tiles")),
        most_tiles=F.max("tiles"),
    )
    probes = _find_tile_probes(
        shingle_index,
        first_tiles.select("shingle", "first.*"),
        F.col("host") < F.col("tile"),
        rule,
    )
    links = materialize_rows(
        _multiply_tiles(tiles, tiles, probes, rule, _summarise_links, LINK_COLUMNS)
    )
    if metrics["most_tiles"] <= 2:
        return links

    with_roots = tiles.join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_index = _index_rare_shingles(with_roots, "root")
    set_counts = component_index.groupBy("shingle", "root").agg(
        F.sum(F.size("nodes")).alias("sets")
    )
    largest_components = materialize_rows(
        set_counts.groupBy("shingle").agg(
            F.max(F.struct("sets", "root"))["root"].alias("root")
        )
    )
    other_components = materialize_rows(
        skew_join(component_index, largest_components, ["shingle", "root"], "left_anti")
    )
    probes = _find_tile_probes(
        other_components, shingle_index, F.col("host") != F.col("tile"), rule
    )
    probed_tiles = tiles.join(probes.select("tile").distinct(), "tile")
    return links.union(
        materialize_rows(
            _multiply_tiles(
                probed_tiles, tiles, probes, rule, _summarise_links, LINK_COLUMNS
            )
        )
    )


def linked_pairs(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    """Return one `PAIR_COLUMNS` row for each linked pair of rows."""
    return _multiply_tiles(
        tiles, tiles, _all_tile_probes(tiles, rule), rule, _list_links, PAIR_COLUMNS
    )


def _index_rare_shingles(tiles: DataFrame, *extra_keys: str) -> DataFrame:
    """Build an inverted index from rare `shingle` and `tile` to `nodes` and their `smallest` and `largest` set size."""
    exploded = tiles.withColumn(
        "shingle", F.explode(F.slice("shared", 1, F.col("n_rare")))
    )
    size_bounds = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
        "largest"
    )
    return materialize_rows(
        exploded.groupBy("shingle", "tile", *extra_keys).agg(
            F.collect_list("node").alias("nodes"), *size_bounds
        )
    )


def _all_tile_probes(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    """Return probes of all earlier candidate tiles, so that each candidate pair is compared exactly once."""
    shingle_index = _index_rare_shingles(tiles)
    return _find_tile_probes(
        shingle_index, shingle_index, F.col("host") < F.col("tile"), rule
    )


def _find_tile_probes(
    probe_index: DataFrame, build_index: DataFrame, condition: Column, rule: LinkRule
) -> DataFrame:
    """Pair each probe-side `node` with every `tile` that may contain a match. Joins tiles rather than documents."""
    build_index = build_index.selectExpr(
        "shingle",
        "tile AS host",
        "smallest AS host_smallest",
        "largest AS host_largest",
    )
    candidates = skew_join(probe_index, build_index, ["shingle"]).where(
        condition
        & rule.reached(F.col("largest"), F.col("host_smallest"))
        & rule.reached(F.col("host_largest"), F.col("smallest"))
    )
    probe_nodes = F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes")
    tile_pairs = candidates.groupBy("host", "tile").agg(probe_nodes)
    return materialize_rows(
        tile_pairs.select(F.col("host").alias("tile"), F.explode("nodes").alias("node"))
    )


def _multiply_tiles(
    build_sets: DataFrame,
    probe_sets: DataFrame,
    probes: DataFrame,
    rule: LinkRule,
    output_fn: Callable[..., Columns],
    columns: str,
) -> DataFrame:
    """Multiply each tile of `build_sets` by itself and by the `probe_sets` that `probes` assigns to it.

    `output_fn` receives each block's rows, followed by the left indices, right indices and overlaps of its links.
    A tile's probe rows are salted into buckets (`lane`) of about one tile each, which bounds the block size however
    large a group is. Its build rows (`home`) are replicated to every bucket.
    """
    schema = arrow_schema(columns)
    set_columns = ["node", F.col("first.doc_id"), "copies", "n_shingles", "shared"]
    # Force a sort-merge join: near-duplicates compress so well that Spark would consider them small enough to broadcast.
    probe_rows = probes.join(probe_sets.drop("tile").hint("merge"), "node")
    salt_counts = materialize_rows(
        probe_rows.groupBy("tile").agg(
            F.ceil(F.sum("room") / rule.tile_room).alias("lanes")
        )
    )
    salt = F.pmod(F.xxhash64("node"), F.col("lanes")).alias("lane")
    all_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1)
    ).alias("lane")
    probe_side = skew_join(probe_rows, salt_counts, ["tile"]).select(
        "tile", salt, F.lit(False).alias("home"), *set_columns
    )
    build_side = build_sets.join(salt_counts, "tile", "left").select(
        "tile", all_salts, F.lit(True).alias("home"), *set_columns
    )

    def multiply_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("home", "descending"), ("node", "ascending")])
        sizes = rows["n_shingles"].to_numpy()
        n_build_rows = int(rows["home"].to_numpy().sum())
        overlaps = _compute_overlaps(rows["shared"].combine_chunks(), n_build_rows)
        # Count pairs within the tile only once, in its first salt bucket.
        overlaps[:n_build_rows] = (
            np.tril(overlaps[:n_build_rows], -1) if rows["lane"][0].as_py() == 0 else 0
        )
        left, right = np.nonzero(overlaps >= rule.least_overlap(sizes)[:, None])
        overlap = overlaps[left, right]
        is_link = rule.reached(overlap, sizes[left] + sizes[right] - overlap)
        return pa.table(
            output_fn(rows, left[is_link], right[is_link], overlap[is_link]), schema
        )

    return (
        build_side.unionByName(probe_side)
        .groupBy("tile", "lane")
        .applyInArrow(multiply_block, columns)
    )


def _compute_overlaps(sets: pa.ListArray, n_build_rows: int) -> np.ndarray:
    """Multiply an incidence matrix by the transpose of its first `n_build_rows` rows.

    Sparse columns are accumulated pair by pair. Columns present in many rows use dense matrix multiplication.
    """
    _, columns = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    rows = parent_indices(sets.value_lengths().to_numpy())
    row_counts = np.bincount(columns)
    build_row_counts = np.bincount(
        columns[rows < n_build_rows], minlength=len(row_counts)
    )
    rows = rows[np.argsort(columns, kind="stable")]
    starts = sizes_to_offsets(row_counts)
    overlaps = np.zeros((len(sets), n_build_rows), np.int64)
    pair_counts = np.where(row_counts > 1, row_counts * build_row_counts, 0)
    is_dense = pair_counts * DENSE_SPEEDUP > overlaps.size

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in (
        sparse_columns[part]
        for part in slice_by_size(pair_counts[sparse_columns], STEP_ENTRIES)
    ):
        pairs_per_entry = np.repeat(build_row_counts[chunk], row_counts[chunk])
        left = np.repeat(
            rows[concat_ranges(starts[chunk], row_counts[chunk])], pairs_per_entry
        )
        right = rows[
            concat_ranges(np.repeat(starts[chunk], row_counts[chunk]), pairs_per_entry)
        ]
        np.add.at(overlaps.ravel(), left * n_build_rows + right, 1)

    dense_columns = np.flatnonzero(is_dense)
    for chunk in (
        dense_columns[part]
        for part in slice_by_size(np.full(len(dense_columns), len(sets)), STEP_ENTRIES)
    ):
        matrix = np.zeros((len(sets), len(chunk)), np.float32)
        matrix[
            rows[concat_ranges(starts[chunk], row_counts[chunk])],
            parent_indices(row_counts[chunk]),
        ] = 1
        overlaps += (matrix @ matrix[:n_build_rows].T).astype(np.int32)
    return overlaps


def _summarise_links(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> Columns:
    """Return each linked row's count of linked documents in this block, and an edge to its local component root."""
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(rows)) + np.bincount(
        right, copies[left], len(rows)
    )
    roots = local_components(len(rows), left, right)
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": nodes[roots[is_linked]],
        "links": link_counts[is_linked].astype(np.int64),
    }


def _list_links(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, overlap: np.ndarray
) -> Columns:
    sizes = rows["n_shingles"].to_numpy()
    endpoint_ids = rows["doc_id"].take(left), rows["doc_id"].take(right)
    return {
        "left_id": pc.min_element_wise(*endpoint_ids),
        "right_id": pc.max_element_wise(*endpoint_ids, skip_nulls=False),
        "overlap": overlap,
        "similarity": overlap / (sizes[left] + sizes[right] - overlap),
    }
