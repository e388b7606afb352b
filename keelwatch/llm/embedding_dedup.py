"""Find near-duplicate vectors with a multi-pass sorted neighbourhood search on random projections.

Each pass hashes every vector to one bit per random hyperplane and sorts by the resulting key.
Similar vectors share a long key prefix, so they sort close together and a sliding window finds
them. Candidate pairs are verified by exact cosine similarity, and the pairs from all passes are
merged into connected components. A component can exceed the window size, so the links within each
component are then counted exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import Ragged, prepare_workers
from keelwatch.llm.components import connected_components, find_local_roots
from keelwatch.llm.tiles import TILE_KEY, tile_sides, with_tiles
from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.numbering import with_row_index
from keelwatch.session import materialize

THRESHOLD = 0.93
WINDOW = 256
RECALL = 0.999
TASK_ROWS = 2048

_KEY_BITS = 48
_BAND_ROWS = 256
_BLOCKING_COLUMNS = ["label", "dimensions"]
_SORT_COLUMNS = ["pass", *_BLOCKING_COLUMNS, "key", "vec_id"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    recall: float = RECALL,
    seed: int = 0,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. ``component_id`` is the smallest id in a vector's
    connected component, and the vector with that id is marked ``kept``. Pairs below the threshold
    are never linked.

    The initial number of passes is estimated from the size of the largest label. More are added if
    the sort keys are densely clustered, so that each label's expected recall for pairs exactly at
    the threshold is about ``recall``. Components larger than the window do not trigger extra
    passes. Recall is higher for more similar pairs.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different dimensions are not compared. Identical vectors
    are linked, and are deduplicated before the passes run. Rows that share an id are deduplicated
    to the maximum ``(label, embedding)``, and rows with a null id are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < window <= task_rows):
        raise ValueError(
            "threshold and recall lie between 0 and 1, and a window fits in a task"
        )
    prepare_workers(vectors.sparkSession)
    rows = vectors.dropna(subset="vec_id").groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    rows = rows.agg(F.max(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    digest = F.when(
        _is_valid_vector(), F.md5(F.to_json(F.struct("label", "embedding")))
    )
    rows = materialize(rows.withColumn("digest", digest))

    first_row = F.min(F.struct("vec_id", "label", "embedding")).alias("first")
    by_digest = rows.dropna(subset="digest").groupBy("digest")
    deduped = by_digest.agg(first_row, F.count("*").alias("copies")).select(
        "digest", "first.*", "copies"
    )
    deduped = materialize(deduped.withColumn("dimensions", F.size("embedding")))

    max_block_size = (
        deduped.groupBy(*_BLOCKING_COLUMNS).count().agg(F.max("count")).first()[0] or 0
    )
    initial_passes = estimate_passes(max_block_size, threshold, window, recall)
    sorted_keys = with_row_index(
        _compute_sort_keys(deduped, range(initial_passes), seed), _SORT_COLUMNS
    )
    links = _find_window_links(sorted_keys, deduped, threshold, window, task_rows)
    components = connected_components(links)
    if max_block_size > window + 1:
        required_passes = _estimate_passes_from_data(
            sorted_keys, components, threshold, window, recall
        )
        if required_passes > initial_passes:
            sorted_keys = with_row_index(
                _compute_sort_keys(
                    deduped, range(initial_passes, required_passes), seed
                ),
                _SORT_COLUMNS,
            )
            links = _find_window_links(
                sorted_keys, deduped, threshold, window, task_rows
            )
            components = connected_components(links.union(components))
    link_counts = _count_links(
        _group_members(deduped, components), threshold, task_rows
    )

    digest_stats = deduped.join(link_counts, "vec_id", "left").select(
        "digest",
        (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    joined = join_lookup(
        rows, digest_stats.filter(F.col("n_links") > 0), ["digest"], "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def estimate_passes(size: int, threshold: float, window: int, recall: float) -> int:
    """Estimate the passes needed to reach ``recall`` at ``threshold`` among ``size`` vectors.

    A pair falls on the same side of a hyperplane with probability ``1 - angle / pi``. A pass finds
    the pair if that holds for enough bits to narrow uniformly distributed vectors to half a window.
    """
    if size <= window + 1:
        return 1
    pass_recall = (1 - math.acos(threshold) / math.pi) ** math.log2(2 * size / window)
    return math.ceil(math.log1p(-recall) / math.log1p(-pass_recall))


def _estimate_passes_from_data(
    sorted_keys: DataFrame,
    components: DataFrame,
    threshold: float,
    window: int,
    recall: float,
) -> int:
    """Estimate from the observed keys how many passes give every label an expected ``recall``.

    A pass finds a vector's near duplicate if they share a longer key prefix than the vector shares
    with the first row outside its window, on either side. Components larger than the window are
    excluded, since their density comes from their own linked members.
    """
    large_components = (
        components.groupBy("component_id").count().filter(F.col("count") >= window)
    )
    excluded = join_lookup(components, large_components, ["component_id"], "left_semi")
    excluded = excluded.select(
        F.explode(F.array("node", "component_id")).alias("vec_id")
    ).distinct()

    boundary_position = F.explode(
        F.array(F.col("position") - window - 1, F.col("position") + window + 1)
    )
    boundary_keys = sorted_keys.select(
        "pass",
        *_BLOCKING_COLUMNS,
        boundary_position.alias("position"),
        F.col("key").alias("beyond")
    )
    suffix_bits = F.length(F.bin(F.col("key").bitwiseXOR(F.col("beyond"))))
    probabilities = (
        sorted_keys.join(
            boundary_keys, ["pass", *_BLOCKING_COLUMNS, "position"], "left"
        )
        .groupBy("vec_id", "pass", *_BLOCKING_COLUMNS, "position")
        .agg(F.zeroifnull(F.max(_KEY_BITS + 1 - suffix_bits)).alias("bits"))
        .groupBy("vec_id", *_BLOCKING_COLUMNS)
        .agg(
            F.pow(F.lit(1 - math.acos(threshold) / math.pi), F.avg("bits")).alias(
                "chance"
            )
        )
        .join(excluded, "vec_id", "left_anti")
    )
    probability_bin = F.exp(F.floor(F.log("chance") * 32) / 32).alias("chance")
    histogram = probabilities.groupBy(*_BLOCKING_COLUMNS, probability_bin).count()

    # Candidate pass counts are log-spaced, 16 per doubling, across the positive 32-bit range.
    pass_counts = F.array_distinct(
        F.expr("transform(sequence(0, 16 * 31), n -> ceil(pow(2, n / 16)))")
    )
    miss_rate = F.sum(F.col("count") * F.pow(1 - F.col("chance"), "passes")) / F.sum(
        "count"
    )
    candidates = histogram.withColumn("passes", F.explode(pass_counts)).groupBy(
        *_BLOCKING_COLUMNS, "passes"
    )
    candidates = candidates.agg(miss_rate.alias("missed")).filter(
        F.col("missed") <= 1 - recall
    )
    min_passes = candidates.groupBy(*_BLOCKING_COLUMNS).agg(
        F.min("passes").alias("passes")
    )
    return min_passes.agg(F.max("passes")).first()[0] or 0


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _unit_vectors(vectors: Ragged) -> np.ndarray:
    matrix = vectors.values.astype(np.float64).reshape(vectors.size, -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_sort_keys(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Return one narrow row per vector and pass, with the projection sign bits in ``key``."""

    @F.arrow_udf("array<bigint>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        batch = Ragged.from_lists(embeddings)
        keys = np.zeros((batch.size, len(passes)), np.int64)
        for dimensions in np.unique(batch.lengths):
            rows = np.flatnonzero(batch.lengths == dimensions)
            unit_vectors = _unit_vectors(batch.take(rows))
            for i, pass_id in enumerate(passes):
                planes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (dimensions, _KEY_BITS)
                )
                keys[rows, i] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return Ragged.from_lengths(
            keys.ravel(), np.full(batch.size, len(passes))
        ).to_lists()

    return vectors.select(
        "vec_id",
        *_BLOCKING_COLUMNS,
        F.posexplode(hash_embeddings("embedding")).alias("pass", "key")
    )


def _find_window_links(
    sorted_keys: DataFrame,
    vectors: DataFrame,
    threshold: float,
    window: int,
    task_rows: int,
) -> DataFrame:
    """Return edges connecting all verified pairs at most ``window`` positions apart in a pass.

    The sorted rows are split into equal-sized chunks regardless of key distribution. Each chunk
    also includes the first rows of the next, so that no window is truncated.
    """

    def find_chunk_links(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("position")
        embeddings = Ragged.from_lists(chunk["embedding"])
        blocks = chunk.group_by(["pass", *_BLOCKING_COLUMNS]).aggregate(
            [("position", "min")]
        )
        starts = (
            np.sort(blocks["position_min"].to_numpy()) - chunk["position"][0].as_py()
        )
        pairs = [
            rows[0]
            + _find_pairs_in_window(
                _unit_vectors(embeddings.take(rows)), threshold, window
            )
            for rows in np.split(np.arange(len(chunk)), starts[1:])
        ]
        ids, nodes = np.unique(chunk["vec_id"].to_numpy(), return_inverse=True)
        roots = ids[find_local_roots(len(ids), *nodes[np.concatenate(pairs).T])]
        return pa.table({"vec_id": ids, "root": roots}).filter(ids != roots)

    chunk_id, overlap_chunk_id = (
        F.floor((F.col("position") - offset) / task_rows) for offset in (0, window)
    )
    chunked = (
        sorted_keys.drop("key")
        .withColumn(
            "stretch", F.explode(F.array_distinct(F.array(chunk_id, overlap_chunk_id)))
        )
        .filter(F.col("stretch") >= 0)
        .join(vectors.select("vec_id", "embedding"), "vec_id")
    )
    return chunked.groupBy("stretch").applyInArrow(
        find_chunk_links, "vec_id bigint, root bigint"
    )


def _find_pairs_in_window(
    unit_vectors: np.ndarray, threshold: float, window: int
) -> np.ndarray:
    matches = []
    for start in range(0, len(unit_vectors), _BAND_ROWS):
        cosines = (
            unit_vectors[start : start + _BAND_ROWS]
            @ unit_vectors[start : start + _BAND_ROWS + window].T
        )
        pairs = np.argwhere(cosines >= threshold)
        distance = pairs[:, 1] - pairs[:, 0]
        matches.append(start + pairs[(distance > 0) & (distance <= window)])
    return np.concatenate(matches)


def _group_members(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """Return linked vectors, with cosine similarity to their component's centroid in ``centre``."""
    endpoints = F.explode(F.array("node", "component_id")).alias("vec_id")
    members = (
        components.select(endpoints, "component_id").distinct().join(vectors, "vec_id")
    )
    members = materialize(
        members.select("vec_id", "component_id", "copies", "embedding")
    )

    coordinates = members.select(
        "component_id", F.posexplode("embedding").alias("axis", "value")
    )
    sums = coordinates.groupBy("component_id", "axis").agg(
        F.sum("value").alias("value")
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value"))).value.alias(
        "centre"
    )

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    norms = F.sqrt(dot("embedding", "embedding")) * F.sqrt(dot("centre", "centre"))
    cosine = F.zeroifnull(
        F.nanvl(F.try_divide(dot("embedding", "centre"), norms), F.lit(0.0))
    )
    with_centroid = join_lookup(
        members, sums.groupBy("component_id").agg(centroid), ["component_id"]
    )
    return materialize(with_centroid.withColumn("centre", cosine))


def _count_links(members: DataFrame, threshold: float, task_rows: int) -> DataFrame:
    """Return each member's component and, in ``others``, its link count to rows of other vectors.

    Core vectors, those within half the threshold angle of the centroid, are guaranteed to link to
    each other, so they are counted without comparison. The remaining outer vectors are compared
    against the whole component in tiles.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = tile_sides(tile)
        unit_vectors = _unit_vectors(Ragged.from_lists(tile["embedding"]))
        copies = tile["copies"].to_numpy()
        is_linked = (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        ) & is_candidate
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        return tile.select(["vec_id", "component_id"]).append_column(
            "others", pa.array(link_counts)
        )

    in_core = F.col("centre") > math.cos(math.acos(threshold) / 2) + 1e-9
    strip_rows = max(1, task_rows // 2)
    sizes = members.groupBy("component_id").agg(
        F.sum(F.when(in_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(in_core) / strip_rows).alias("core_strips"),
        F.ceil(F.count_if(~in_core) / strip_rows).alias("rim_strips"),
    )
    members = join_lookup(members, sizes, ["component_id"])
    core_counts = members.filter(in_core).select(
        "vec_id", "component_id", (F.col("core_rows") - F.col("copies")).alias("others")
    )

    id_hash = F.xxhash64("vec_id")
    outer_strips = F.col("rim_strips")
    core_strips = F.col("core_strips")
    strip = F.when(in_core, outer_strips + F.pmod(id_hash, core_strips)).otherwise(
        F.pmod(id_hash, outer_strips)
    )
    n_paired_strips = F.when(in_core, outer_strips).otherwise(
        outer_strips + core_strips
    )
    tiles = with_tiles(members.withColumn("strip", strip), n_paired_strips)
    tile_counts = tiles.groupBy("component_id", *TILE_KEY).applyInArrow(
        count_tile_links, "vec_id bigint, component_id bigint, others bigint"
    )
    grouped_counts = core_counts.union(tile_counts).groupBy("vec_id", "component_id")
    return grouped_counts.agg(F.sum("others").alias("others"))
