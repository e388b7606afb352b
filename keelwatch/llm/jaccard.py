"""Jaccard similarity self-join on word n-gram sets, computed as a blocked sparse matrix product.

If ``A`` is the document-by-n-gram incidence matrix, ``A @ A.T`` holds the overlap of every pair.
Nearly all entries are far below the threshold, so bounds derived from the set sizes prune them
before they are computed:

1. Identical sets are deduplicated to a single row.
2. Prefix filtering: similar sets must share some of their rarest n-grams, so the product is first
   computed over those columns only. Counts are summed per pair, and pairs below their bound are
   pruned. High-frequency columns are not expanded into pairs; rows with enough of them move to
   the next step as a group.
3. The remaining candidates are grouped into blocks. Each block's full product is computed in tiles
   of bounded size, giving the exact overlaps.

No pair at or above the threshold is missed. N-grams are compared by a hash of at least 52 bits.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import (
    Ragged,
    stashed_column_names,
    restore_columns,
    stash_columns,
    expand_ranges,
    valid_text,
    with_text_results,
)
from keelwatch.llm.components import connected_components, find_local_roots
from keelwatch.llm.set_join import (
    MIN_RESERVE,
    RESERVE_DIVISOR,
    ROW_KEY,
    SHINGLE_WORDS,
    THRESHOLD,
    BlockingConfig,
    SetJoin,
)
from keelwatch.llm.shingles import Shingler
from keelwatch.llm.sparse_product import count_overlaps
from keelwatch.llm.steps import join_lookup, step
from keelwatch.llm.tiles import TILE_KEY, tile_sides
from keelwatch.session import releasing_shuffles


class _TileLinks(NamedTuple):
    """Links found in one tile. ``left`` and ``right`` are row indices into the tile."""

    tile: pa.Table
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray
    union: np.ndarray


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the exact Jaccard similarity of their n-gram sets is at least
    ``threshold``. ``n_links`` counts a document's links, and ``component_id`` is the smallest id in
    its connected component, including its own. The full list of pairs is never materialised.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words is a single n-gram, and long texts are never truncated. Null or blank
    texts have no links. Rows with a null id have no links and a null component. Duplicate rows each
    produce an output row and are linked to each other. If different texts share an id, their groups
    are merged. Other columns are ignored, and empty input returns no rows.
    """
    with releasing_shuffles(docs.sparkSession):
        groups = _JaccardJoin(docs, shingle_words, threshold, blocking).groups()
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return the links between distinct n-gram sets and a mapping from documents to those sets.

    Links are defined as in ``find_similarity_groups``. The first DataFrame has ``left_id``,
    ``right_id``, ``overlap`` and ``similarity``, with each set represented by its smallest document
    id. The second maps every ``doc_id`` to that ``representative``.
    """
    schema = "left_id bigint, right_id bigint, overlap bigint, similarity double"
    with releasing_shuffles(docs.sparkSession):
        jaccard_join = _JaccardJoin(docs, shingle_words, threshold, blocking)
        pairs = jaccard_join.reported(_list_pairs, schema)
    return pairs, jaccard_join.rows.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_similarity_groups``.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are always
    retained. Retained rows are returned unchanged.
    """
    with releasing_shuffles(docs.sparkSession):
        groups = _JaccardJoin(docs, shingle_words, threshold, blocking).groups()
    linked = (
        groups.filter(F.col("n_links") > 0).groupBy(*ROW_KEY, "component_id").count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_keys = linked.filter(~is_canonical | (F.col("count") > 1)).select(
        *ROW_KEY, is_canonical.alias("stays")
    )
    duplicate_keys = step(duplicate_keys, staying=F.count_if("stays"))

    keyed = stash_columns(docs, "doc_id", "text").withColumn(
        "text_hash", F.xxhash64(valid_text())
    )
    deduped = join_lookup(keyed, duplicate_keys, ROW_KEY, "left_anti", skewed=False)
    if duplicate_keys.figures["staying"]:
        canonical_copies = join_lookup(
            keyed,
            duplicate_keys.rows.filter("stays"),
            ROW_KEY,
            "left_semi",
            skewed=False,
        )
        row = F.struct(*stashed_column_names(docs))
        canonical_rows = canonical_copies.groupBy(*ROW_KEY).agg(
            F.min_by(row, F.to_json(row)).alias("row")
        )
        deduped = deduped.select(*stashed_column_names(docs)).union(
            canonical_rows.select("row.*")
        )
    return restore_columns(deduped, docs)


class _JaccardJoin(SetJoin):
    """Set similarity join over a corpus, using a blocked sparse matrix product."""

    def groups(self) -> DataFrame:
        """Return ``rows`` with ``component_id`` and ``n_links`` added."""
        schema = "representative bigint, set_id bigint, root bigint, others bigint"
        tile_results = self.reported(_aggregate_links, schema)
        components = connected_components(tile_results.select("representative", "root"))
        link_counts = (
            tile_results.groupBy("representative", "set_id")
            .agg(F.sum("others").alias("others"))
            .join(
                components.toDF("representative", "component_id"),
                "representative",
                "left",
            )
        )
        rows = join_lookup(
            self.rows.drop("prefix"), link_counts, ["representative", "set_id"], "left"
        )
        return rows.withColumns(
            {
                "component_id": F.coalesce("component_id", "representative"),
                "n_links": F.col("copies") - 1 + F.zeroifnull("others"),
            }
        )

    def reported(
        self, build_output: Callable[[_TileLinks], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``build_output`` to each tile's links. Every link appears in exactly one tile."""
        shingler = self._shingler
        threshold = self._threshold

        def process_tile(tile: pa.Table) -> pa.Table:
            return build_output(_find_links_in_tile(tile, shingler.value, threshold))

        def compare_in_tiles(tiles: DataFrame) -> DataFrame:
            earlier_blocks = F.filter(
                "seats.block", lambda block: block < F.col("block")
            )
            rows = tiles.withColumn("earlier_blocks", earlier_blocks)
            rows = rows.drop("seats", "partners", "text_hash")
            return rows.groupBy("block", *TILE_KEY).applyInArrow(process_tile, schema)

        return self._in_tiles(self._seats(), compare_in_tiles)

    @cached_property
    def _shingler(self) -> Broadcast:
        shingler = Shingler.fit(self._texts, self._shingle_words)
        return self._texts.sparkSession.sparkContext.broadcast(shingler)

    def _described(self) -> DataFrame:
        shingler = self._shingler
        threshold = self._threshold
        return with_text_results(
            self._texts,
            "set_id bigint, set_check bigint, n_shingles bigint, prefix array<bigint>",
            lambda texts: _compute_set_signatures(
                shingler.value.sets(texts), threshold
            ),
        )

    def _seats(self) -> DataFrame:
        """Assign strips to cover all pairs in a block. Small candidate groups share a block."""
        strip_cells = self._blocking.strip_cells
        members = step(self._neighbourhoods(), weight=F.sum("weight"))
        n_blocks = 1 + (members.figures["weight"] or 0) * 3 // strip_cells

        block = F.pmod("leader", F.lit(n_blocks)).alias("block")
        block_members = members.rows.select("set_id", "weight", block).distinct()
        n_strips = F.ceil(F.sum("weight") / strip_cells).alias("partners")
        assignments = join_lookup(
            block_members, block_members.groupBy("block").agg(n_strips), ["block"]
        )
        return assignments.drop("weight").withColumn(
            "strip", F.pmod("set_id", "partners")
        )


def _compute_set_signatures(sets: Ragged, threshold: Fraction) -> tuple:
    digests = b"".join(xxhash.xxh3_128_digest(sets.at(i)) for i in range(sets.size))
    set_id, set_check = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    sizes = sets.lengths
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(
        sizes, max_unmatched + MIN_RESERVE + max_unmatched // RESERVE_DIVISOR
    )
    prefixes = sets.values[expand_ranges(sets.bounds[:-1], prefix_lengths)].view(
        np.int64
    )
    return (
        set_id,
        set_check,
        sizes,
        Ragged.from_lengths(prefixes, prefix_lengths).to_lists(),
    )


def _find_links_in_tile(
    tile: pa.Table, shingler: Shingler, threshold: Fraction
) -> _TileLinks:
    """Find similar pairs in a tile. A pair sharing several blocks is emitted only in the first."""
    tile = tile.sort_by("doc_id")
    left, right, is_candidate = tile_sides(tile)
    sets = shingler.sets(Ragged.from_binary(tile["text"].combine_chunks()))
    overlap = count_overlaps(sets.take(left), sets.take(right))
    union = sets.lengths[left, None] + sets.lengths[right] - overlap
    is_similar = overlap * threshold.denominator >= union * threshold.numerator

    earlier_blocks = Ragged.from_lists(tile["earlier_blocks"])
    shares_earlier_block = (
        count_overlaps(earlier_blocks.take(left), earlier_blocks.take(right)) > 0
    )
    i, j = np.nonzero(is_similar & is_candidate & ~shares_earlier_block)
    return _TileLinks(tile, left[i], right[j], overlap[i, j], union[i, j])


def _aggregate_links(links: _TileLinks) -> pa.Table:
    """Return each linked set's smallest reachable id and linked row count within the tile."""
    tile, left, right, _, _ = links
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = ids[find_local_roots(len(tile), left, right)]
    summary = {
        "representative": ids,
        "set_id": tile["set_id"],
        "root": roots,
        "others": link_counts,
    }
    return pa.table(summary).filter(link_counts > 0)


def _list_pairs(links: _TileLinks) -> pa.Table:
    ids = links.tile["doc_id"].to_numpy()
    endpoints = np.sort([ids[links.left], ids[links.right]], axis=0)
    return pa.table(
        {
            "left_id": endpoints[0],
            "right_id": endpoints[1],
            "overlap": links.overlap,
            "similarity": links.overlap / links.union,
        }
    )
