"""Exact Jaccard similarity self-join over word shingles.

Let A be the document-shingle incidence matrix. The product of A and its transpose gives all pairwise overlaps. It is
computed blockwise, after pruning candidates that cannot reach the threshold t given their set sizes:

1. A set of n shingles needs an overlap of at least t * n. Shingles unique to one document contribute no overlap, so
   their columns are dropped, along with rows left too short. Sets with the same size and remaining shingles have
   the same matches and are merged into one row. This covers exact duplicates and those differing only in unique words.
2. The remaining rows are sorted so that similar rows are adjacent, then partitioned into tiles of bounded size.
3. Prefix filtering: matching sets share one of the n - ceil(t * n) + 1 rarest shingles of each. A row probes only
   tiles with such a shingle and a set of compatible size, so a shared passage amid enough other text adds no probes.
4. Each tile is multiplied by itself and by its probe rows, and overlaps below the pair's minimum are discarded.

Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle forms a single shingle.
A text that is null or has no words has no shingles and matches nothing. Shingles are compared by 64-bit hash.
Every row is treated as a document, even if its `doc_id` is null or duplicated. Other columns are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.runtime import materialize_rows
from tallyhouse.llm.shingles import (
    SET_KEY,
    LinkRule,
    deduplicate_sets,
    document_key,
    shingle_sets,
)
from tallyhouse.llm.tiled_product import (
    all_links,
    connecting_links,
    assign_tiles,
    linked_pairs,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import create_scratch_dir, temporary

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE_ROWS = 1024


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `n_links`.

    `n_links` counts the other rows with a similarity of at least `threshold`. `component_id` is the smallest id in
    the row's connected component, including its own, and is null only if all of them are. Pairs are never shuffled.
    """
    groups_df = _assign_duplicate_groups(
        docs, LinkRule.of(threshold, shingle_words, tile_rows), all_links
    )
    return groups_df.select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words. Since links are not counted, sets
    that are already connected are not compared, so the work scales linearly even for very large groups.
    """
    representatives_df = _assign_duplicate_groups(
        docs, LinkRule.of(threshold, shingle_words, tile_rows), connecting_links
    ).where("document = first")
    distinct_df = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    distinct_df = distinct_df.groupBy("document").agg(F.first("row").alias("row"))
    return distinct_df.join(
        representatives_df.select("document").distinct(), "document", "left_semi"
    ).select("row.*")


def similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each matching pair of distinct shingle sets once, as `left_id`, `right_id`, `overlap` and `similarity`.

    Each set is identified by the smallest id among its rows. Unlike `near_duplicate_groups`, the output grows
    quadratically with group size.
    """
    rule = LinkRule.of(threshold, shingle_words, tile_rows)
    output_dir = create_scratch_dir(docs.sparkSession, "pairs")
    with temporary():
        tiles_df = assign_tiles(
            deduplicate_sets(shingle_sets(docs, rule, merges_alike=False)), rule
        )
        return materialize_rows(linked_pairs(tiles_df, rule), output_dir)


def _assign_duplicate_groups(
    docs: DataFrame,
    rule: LinkRule,
    find_links: Callable[[DataFrame, LinkRule], DataFrame],
) -> DataFrame:
    """Return each row's `document`, `n_shingles`, group representative (`first`) and `n_links` based on `find_links`."""
    output_dir = create_scratch_dir(docs.sparkSession, "groups")
    with temporary():
        sets_df = shingle_sets(docs, rule, merges_alike=True)
        distinct_sets_df = deduplicate_sets(sets_df)
        tiles_df = assign_tiles(distinct_sets_df, rule)
        links_df = find_links(tiles_df, rule)
        components_df = materialize_rows(
            tiles_df.select(*SET_KEY, "node", "first")
            .join(links_df.groupBy("node").agg(F.sum("links").alias("links")), "node")
            .join(connected_components(links_df), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        representatives_df = materialize_rows(
            components_df.groupBy("root").agg(F.min("first").alias("leader"))
        )
        linked_sets_df = skew_join(components_df, representatives_df, ["root"]).select(
            *SET_KEY, "leader", "links"
        )
        merged_rows_match = rule.reached(
            F.col("n_shared"), 2 * F.col("n_shingles") - F.col("n_shared")
        )
        set_groups_df = distinct_sets_df.join(linked_sets_df, SET_KEY, "left").select(
            *SET_KEY,
            F.coalesce("leader", F.when(merged_rows_match, F.col("first"))).alias(
                "first"
            ),
            (
                F.when(merged_rows_match, F.col("copies") - 1).otherwise(0)
                + F.coalesce("links", F.lit(0))
            ).alias("n_links"),
        )
        doc_groups_df = skew_join(
            sets_df.select("document", "n_shingles", *SET_KEY),
            materialize_rows(set_groups_df),
            SET_KEY,
            "left",
        )
        representative = F.coalesce("first", "document").alias("first")
        return materialize_rows(
            doc_groups_df.select(
                "document", "n_shingles", representative, "n_links"
            ).fillna({"n_links": 0}),
            output_dir,
        )
