"""Find candidate pairs for a set similarity join on n-grams, using only built-in functions.

This uses prefix filtering. All sets share one sort order, rarest n-grams first. A set's prefix
length is the number of n-grams a similar set may lack, plus a reserve, so two similar sets share at
least a reserve's worth of n-grams within their prefixes. An n-gram's posting list (its column in
the incidence matrix) contains the sets that have it in their prefix. Of the shared reserve,

- either more than a third is in short posting lists, which are expanded into pairs and counted,
- or at least two thirds are in long posting lists, whose sets become candidate groups.

A phrase shared by unrelated texts creates a few long posting lists, and affects more texts as the
corpus grows. Those texts are pruned, because a few lists do not make up two thirds of a reserve.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.batches import valid_text
from keelwatch.llm.steps import join_lookup, step
from keelwatch.llm.tiles import TILE_KEY, with_tiles
from keelwatch.session import materialize_with_stats

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# The reserve is MIN_RESERVE n-grams, plus one per RESERVE_DIVISOR n-grams a similar set may lack.
MIN_RESERVE = 8
RESERVE_DIVISOR = 3

ROW_KEY = ["doc_id", "text_hash"]

_SET_KEY = ["set_id", "set_check"]
_MIN_STRIPS_PER_WAVE = 128


class BlockingConfig(NamedTuple):
    """Limits for partitioning the comparisons. They affect task size but never the result.

    Posting lists with up to ``column_rows`` entries are expanded into pairs. Each strip of a tile
    holds about ``strip_cells`` n-grams and at most about ``strip_rows`` documents.
    """

    column_rows: int = 12
    strip_cells: int = 1 << 18
    strip_rows: int = 512


class SetJoin(ABC):
    """Base class for a similarity self-join over a corpus. Subclasses build and compare the sets."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        blocking: BlockingConfig,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n-grams need a word, and the threshold lies above 0 and up to 1"
            )
        self._shingle_words = shingle_words
        self._blocking = blocking
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = docs.select(
            F.col("doc_id").cast("bigint"), valid_text().alias("text")
        ).withColumn("text_hash", F.xxhash64("text"))
        set_metadata = self._described().select(
            *ROW_KEY, *_SET_KEY, "n_shingles", "prefix"
        )
        set_metadata = step(set_metadata, cells=F.sum("n_shingles"))
        self._cells = set_metadata.figures["cells"] or 0
        self.rows = _with_representatives(set_metadata.rows)
        is_representative = F.col("can_link") & (
            F.col("doc_id") == F.col("representative")
        )
        self._sets = self.rows.filter(is_representative)

    @abstractmethod
    def _described(self) -> DataFrame:
        """Return the texts with their ``set_id``, ``set_check``, ``n_shingles`` and ``prefix``."""

    def _shipped(self, texts: DataFrame) -> DataFrame:
        """Return the texts in the format that is shuffled to the tiles."""
        return texts

    def _in_tiles(
        self, assignments: DataFrame, compare: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replicate each assigned set to its tiles and return the results of ``compare``.

        An assignment maps a ``set_id`` to a ``strip`` of a ``block``, to be compared with the strips
        numbered below ``partners``. The tile count is quadratic in the block size, so tiles are
        shuffled in waves of about half the corpus, and only each wave's results are materialized.
        """
        assignment = F.struct(
            *(name for name in assignments.columns if name != "set_id")
        )
        assignments = assignments.groupBy("set_id").agg(
            F.sort_array(F.collect_list(assignment)).alias("seats")
        )
        members = self._sets.select(*ROW_KEY, "set_id", "n_shingles", "copies").join(
            assignments, "set_id"
        )
        members = members.groupBy(*members.columns).count()
        n_tiles = F.aggregate(
            "seats.partners", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        members = step(
            members, repeats=F.max("count"), cells=F.sum(n_tiles * F.col("n_shingles"))
        )
        max_repeats = members.figures["repeats"]
        total_cells = members.figures["cells"]

        texts = join_lookup(self._texts, members, ROW_KEY, skewed=False).drop(
            "count", "n_shingles"
        )
        if max_repeats and max_repeats > 1:
            texts = texts.distinct()
        tiles = with_tiles(
            self._shipped(texts).select("*", F.inline("seats")), F.col("partners")
        )
        wave_cells = max(
            self._cells // 2, _MIN_STRIPS_PER_WAVE * self._blocking.strip_cells
        )
        n_waves = 1 + (total_cells or 0) // wave_cells
        wave_id = F.pmod(F.xxhash64("block", *TILE_KEY), F.lit(n_waves))
        results = [
            step(compare(tiles.filter(wave_id == i))).rows for i in range(n_waves)
        ]
        return materialize_with_stats(reduce(DataFrame.union, results))

    def _neighbourhoods(self) -> DataFrame:
        """Assign sets to candidate groups keyed by ``leader``. Any two similar sets share a group.

        A set's ``weight`` is the number of cells it occupies in a strip.
        """
        exploded_prefix = F.posexplode("prefix").alias("place", "gram")
        postings = self._sets.select("set_id", "n_shingles", exploded_prefix)
        # Spark also applies this limit before the shuffle, so no task gets all of a long posting list.
        limit, strip_cells, strip_rows = self._blocking
        rank = F.row_number().over(Window.partitionBy("gram").orderBy("set_id"))
        capped_postings = postings.withColumn("rank", rank).filter(
            F.col("rank") <= limit + 1
        )
        posting_list = F.sort_array(
            F.collect_list(F.struct("set_id", "n_shingles", "place"))
        )
        inverted_index = capped_postings.groupBy("gram").agg(
            posting_list.alias("holders")
        )
        inverted_index = step(inverted_index.filter(F.size("holders") > 1)).rows

        is_frequent = F.size("holders") > limit
        pairs = self._promising_pairs(inverted_index.filter(~is_frequent))
        pair_members = pairs.select(
            F.inline(F.array("a", "b")), F.col("a.set_id").alias("leader")
        )
        frequent_grams = inverted_index.filter(is_frequent).select("gram")
        group_members = self._crowds(
            join_lookup(postings, frequent_grams, ["gram"], "left_semi")
        )
        members = step(
            pair_members.union(group_members.select(*pair_members.columns)).distinct()
        ).rows

        # Map each leader to its own minimum leader to merge the posting lists of near-duplicates.
        min_leaders = (
            members.groupBy("set_id").agg(F.min("leader")).toDF("leader", "lowest")
        )
        remapped = join_lookup(members, min_leaders, ["leader"])
        weight = F.greatest("n_shingles", F.lit(strip_cells // strip_rows))
        weight = F.least(weight, F.lit(strip_cells)).alias("weight")
        return remapped.select(
            "set_id", weight, F.col("lowest").alias("leader")
        ).distinct()

    def _promising_pairs(self, inverted_index: DataFrame) -> DataFrame:
        """Expand short posting lists into pairs that pass the size, position and overlap filters."""
        later_postings = F.slice(
            "holders", F.col("pos") + 2, self._blocking.column_rows
        )
        pairs = inverted_index.select(
            "holders", F.posexplode("holders").alias("pos", "a")
        )
        pairs = pairs.select("a", F.explode(later_postings).alias("b"))
        min_overlap = self._needed_overlap(
            F.col("a.n_shingles") + F.col("b.n_shingles")
        )
        min_prefix_overlap = F.least(min_overlap, self._reserve(min_overlap))
        for side in map(F.col, "ab"):
            max_missing = side.n_shingles - min_overlap
            pairs = pairs.filter(
                (max_missing >= 0) & (side.place < max_missing + min_prefix_overlap)
            )
        grouped = pairs.groupBy(
            *(F.col(side).dropFields("place").alias(side) for side in "ab")
        )
        return grouped.count().filter(F.col("count") * 3 > min_prefix_overlap)

    def _crowds(self, postings: DataFrame) -> DataFrame:
        """Assign group leaders to sets with at least two thirds of a reserve in ``postings``.

        Two such sets only need to be grouped on their first shared n-gram, so each set's trailing
        n-grams are skipped.
        """
        sorted_grams = F.sort_array(F.collect_set(F.struct("place", "gram"))).alias(
            "held"
        )
        sets = postings.groupBy("set_id", "n_shingles").agg(sorted_grams)
        min_overlap = F.col("n_shingles") - self._spare(F.col("n_shingles"))
        n_leading = (
            F.size("held")
            - F.ceil(F.least(min_overlap, self._reserve(min_overlap)) * 2 / 3)
            + 1
        )
        grams = F.slice("held.gram", 1, n_leading.cast("int")).alias("grams")
        candidates = step(
            sets.filter(n_leading > 0).select("set_id", "n_shingles", grams)
        ).rows
        candidates = candidates.select(
            "set_id", "n_shingles", F.explode("grams").alias("gram")
        )
        leaders = candidates.groupBy("gram").agg(F.min("set_id"), F.count("*"))
        leaders = (
            leaders.toDF("gram", "leader", "sets")
            .filter(F.col("sets") > 1)
            .drop("sets")
        )
        return join_lookup(candidates, leaders, ["gram"])

    def _needed_overlap(self, total_size: Column) -> Column:
        ratio = self._threshold / (1 + self._threshold)
        return F.ceil(total_size * ratio.numerator / ratio.denominator)

    def _spare(self, size: Column) -> Column:
        """Return the maximum number of a set's n-grams that a similar set may lack."""
        ratio = 1 - self._threshold
        return F.floor(size * ratio.numerator / ratio.denominator)

    def _reserve(self, size: Column) -> Column:
        return MIN_RESERVE + F.floor(self._spare(size) / RESERVE_DIVISOR)


def _with_representatives(df: DataFrame) -> DataFrame:
    """Add the count (``copies``) and minimum id (``representative``) of rows with the same set."""
    df = df.withColumn(
        "can_link", F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    aggregates = F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    set_groups = df.filter("can_link").groupBy(*_SET_KEY, "can_link").agg(*aggregates)
    df = join_lookup(
        df, set_groups.filter(F.col("copies") > 1), [*_SET_KEY, "can_link"], "left"
    )
    return df.withColumns(
        {
            "representative": F.coalesce("representative", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
