"""Find the exact groups of near copies with built-in functions only.

The groups are those of ``jaccard``, but their links are not counted. So two sets that are known to
be connected need no comparison, which makes up for comparing the others one pair at a time:

1. A small neighbourhood is compared whole. The sets of a large one are dealt into small hands and
   compared within them, which is enough to connect most of a crowd of copies.
2. In the large neighbourhoods, all pairs that are not connected yet are compared, in tiles.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.components import connected_components
from keelwatch.llm.set_join import SHINGLE_WORDS, THRESHOLD, BlockingConfig, SetJoin
from keelwatch.llm.steps import join_lookup, step
from keelwatch.llm.tiles import TILE_KEY
from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.session import releasing_shuffles, materialize_with_stats

_MAX_SMALL_BLOCK_ROWS = 96
_SUB_BLOCK_ROWS = 12
_BUCKETS = 1 << 18
_HASH_BITS = 52
_MAX_LEVEL = 2047

_NORMALISATION_MAP = (
    string.ascii_uppercase + "\t\n\v\f\r",
    string.ascii_lowercase + " " * 5,
)


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """``doc_id`` and ``component_id`` of the documents that have a copy or a near copy.

    Words, links and components are defined as for ``similarity_groups``. Rows without an id or
    without words are left out, and repeated rows each keep their row.
    """
    with releasing_shuffles(docs.sparkSession):
        groups = _DuplicateGroupSearch(
            docs, shingle_words, threshold, blocking
        ).linked()
    return groups.select("doc_id", "component_id")


class _DuplicateGroupSearch(SetJoin):
    """The steps of the search over one corpus."""

    def linked(self) -> DataFrame:
        """The ``rows`` that are not alone in their component, with its id."""
        components = self._components()
        ends = F.explode(F.array("node", "component_id")).alias("representative")
        nodes = components.select(ends, "component_id").distinct()
        rows = join_lookup(self.rows.drop("prefix"), nodes, ["representative"], "left")
        rows = rows.filter(F.col("component_id").isNotNull() | (F.col("copies") > 1))
        return rows.withColumn(
            "component_id", F.coalesce("component_id", "representative")
        )

    def _components(self) -> DataFrame:
        nodes = self._sets.select("set_id", F.col("doc_id").alias("node"))
        members = step(self._neighbourhoods().join(nodes, "set_id").distinct()).rows
        limit = min(_MAX_SMALL_BLOCK_ROWS, self._blocking.strip_rows)
        large = members.groupBy("leader").count().filter(F.col("count") > limit)
        hands = F.ceil(F.col("count") / _SUB_BLOCK_ROWS).alias("hands")
        large = step(large.select("leader", hands))
        members = join_lookup(members, large, ["leader"], "left")

        known = materialize_with_stats(
            connected_components(
                self._in_tiles(_assign_sub_blocks(members), self._links)
            )
        )
        if not large.n_rows:
            return known
        undecided = members.filter(F.col("hands").isNotNull())
        links = self._in_tiles(self._seats_in_strips(undecided, known), self._links)
        return (
            known
            if links.isEmpty()
            else materialize_with_stats(connected_components(known.union(links)))
        )

    def _seats_in_strips(self, members: DataFrame, known: DataFrame) -> DataFrame:
        """Seats at which all sets of a neighbourhood meet, but for two of its largest component."""
        node = F.coalesce("component_id", "node").alias("node")
        members = members.join(known, "node", "left").select(
            "set_id", "weight", "leader", node
        )
        members = step(members).rows
        parts = members.groupBy("leader", "node").agg(F.sum("weight").alias("weight"))
        strip_cells = self._blocking.strip_cells
        layouts = parts.groupBy("leader").agg(
            F.max_by("node", "weight").alias("core"),
            F.ceil(F.max("weight") / strip_cells).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / strip_cells).alias("outer"),
        )
        inner = F.col("inner")
        outer = F.col("outer")
        in_core = F.col("node") == F.col("core")
        strip = F.when(in_core, outer + F.pmod("set_id", inner)).otherwise(
            F.pmod("set_id", outer)
        )
        return join_lookup(members, layouts.filter(outer > 0), ["leader"]).select(
            "set_id",
            "node",
            F.col("leader").alias("block"),
            strip.alias("strip"),
            F.when(in_core, outer).otherwise(outer + inner).alias("partners"),
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """The pairs of different nodes whose sets are similar within a tile."""
        tile = ["block", *TILE_KEY]
        rows = tiles.select(*tile, "strip", "node", "grams")
        pairs = rows.alias("a").join(rows.alias("b").hint("merge"), tile)
        sizes = [F.size(f"{side}.grams").cast("bigint") for side in "ab"]
        needed = self._needed_overlap(sizes[0] + sizes[1])
        meet = (F.col("a.strip") != F.col("b.strip")) | (
            F.col(TILE_KEY[0]) == F.col(TILE_KEY[1])
        )
        compared = (
            meet & (F.col("a.node") < F.col("b.node")) & (F.least(*sizes) >= needed)
        )
        similar = F.when(
            compared, F.size(F.array_intersect("a.grams", "b.grams")) >= needed
        )
        return pairs.filter(similar).select("a.node", "b.node").toDF("low", "high")

    def _described(self) -> DataFrame:
        def key(gram: Column) -> Column:
            level = F.get("levels", _bucket(gram)).cast("bigint")
            return F.shiftleft(level, _HASH_BITS) + F.shiftrightunsigned(
                gram, 64 - _HASH_BITS
            )

        texts = _with_words(self._texts).withColumn("levels", self._levels().scalar())
        keys = F.sort_array(F.array_distinct(F.transform(self._grams(), key)))
        sets = texts.withColumn("ordered", keys).drop("words", "levels")
        sets = with_pushdown_barrier(sets, keys=F.col("ordered"))
        size = F.size("keys").cast("bigint")
        return sets.withColumns(
            {
                "set_id": F.xxhash64("keys"),
                "set_check": F.xxhash64(size, "keys"),
                "n_shingles": size,
                "prefix": F.slice(
                    "keys", 1, (self._spare(size) + self._reserve(size)).cast("int")
                ),
            }
        )

    def _shipped(self, texts: DataFrame) -> DataFrame:
        return with_pushdown_barrier(
            _with_words(texts), grams=F.array_distinct(self._grams())
        )

    def _levels(self) -> DataFrame:
        """One array that ranks a fixed number of buckets by how many n-grams fall into them."""
        starts = _with_words(self._texts).withColumn("start", F.explode(self._starts()))
        bucket = _bucket(self._gram_at(F.col("start"))).alias("bucket")
        totals = starts.groupBy(bucket).count().toArrow()
        counts = np.zeros(_BUCKETS)
        counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        # Counts vary by chance with their square root, so finer steps would tell nothing more.
        _, ranks = np.unique(np.floor(4 * np.sqrt(counts)), return_inverse=True)
        levels = np.minimum(ranks, _MAX_LEVEL).astype(np.int16)
        return self._texts.sparkSession.createDataFrame(pa.table({"levels": [levels]}))

    def _grams(self) -> Column:
        """The hash of every n-gram of ``words``."""
        return F.transform(self._starts(), self._gram_at)

    def _starts(self) -> Column:
        """Where the n-grams of ``words`` begin. A text of too few words is one n-gram."""
        last = F.greatest(F.size("words") - self._shingle_words, F.lit(0))
        return F.when(F.size("words") > 0, F.sequence(F.lit(0), last)).otherwise(
            F.array()
        )

    def _gram_at(self, start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + n) for n in range(self._shingle_words))
        )


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.translate("text", *_NORMALISATION_MAP), " "), "")
    return with_pushdown_barrier(texts, words=words).drop("text")


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(_BUCKETS - 1).cast("int")


def _assign_sub_blocks(members: DataFrame) -> DataFrame:
    """A neighbourhood of several hands is dealt twice, so that its hands overlap."""
    deals = F.when(F.col("hands").isNull(), F.lit([0])).otherwise(F.lit([0, 1]))
    hand = F.pmod(F.xxhash64("deal", "set_id"), "hands")
    return members.withColumn("deal", F.explode(deals)).select(
        "set_id",
        "node",
        F.xxhash64("leader", "deal", hand).alias("block"),
        F.lit(0).alias("strip"),
        F.lit(1).alias("partners"),
    )
