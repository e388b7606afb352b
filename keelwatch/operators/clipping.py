"""Sigma clipping: iteratively remove each group's outlier scores until none remain.

The retained scores always form one interval, so a pass needs only their sums and their tails.
Each group's task receives exact sums and a bounded number of the lowest and highest scores, and
runs passes until it converges or exhausts a tail. In the latter case, the group is processed again
with the narrower interval. All arithmetic uses arbitrary-precision integer cents.
"""

import math
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.scoring import ANOMALY_STDDEVS
from keelwatch.limits import max_group_rows
from keelwatch.operators.benchmarks import BY_YEAR
from keelwatch.operators.lookup import join_lookup
from keelwatch.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS_SCHEMA = "key string, reports bigint, cents string, squares string"
_RESULT_SCHEMA = (
    "key string, settled boolean, scored bigint, kept bigint, rounds int, "
    "mean_z double, stddev_z double, min_z double, max_z double"
)


def clipped_benchmarks(
    counts_df: DataFrame,
    group_cols: Sequence[str] = BY_YEAR,
    num_stddevs: float = ANOMALY_STDDEVS,
) -> DataFrame:
    """Sigma-clip ``score_counts`` and return each group's counts and post-clipping statistics."""
    tail_size = max(1, max_group_rows(counts_df.sparkSession) // 2)
    key = F.to_json(F.struct(*group_cols)).alias("key")
    scores = materialize(
        counts_df.dropna(subset="z_score").select(key, "z_score", "reports")
    )
    results_df = last_round_df = materialize(
        _clip_tails(scores, tail_size, num_stddevs)
    )
    while not (unconverged_df := last_round_df.where("not settled")).isEmpty():
        joined_df = join_lookup(
            scores, unconverged_df.select("key", "min_z", "max_z"), ["key"]
        )
        in_range_df = joined_df.where("z_score BETWEEN min_z AND max_z").select(
            *scores.columns
        )
        last_round_df = materialize(_clip_tails(in_range_df, tail_size, num_stddevs))
        results_df = results_df.union(last_round_df)

    agg_exprs = {
        name: F.max_by(name, "settled").alias(name)
        for name in last_round_df.columns[2:]
    }
    agg_exprs["scored"] = F.max("scored").alias("scored")
    agg_exprs["rounds"] = F.sum("rounds").cast("int").alias("rounds")
    key_fields = F.inline(
        F.array(F.from_json("key", counts_df.select(*group_cols).schema))
    )
    return (
        results_df.groupBy("key")
        .agg(*agg_exprs.values())
        .select(key_fields, *agg_exprs)
    )


def _clip_tails(scores: DataFrame, tail_size: int, num_stddevs: float) -> DataFrame:
    """Run one clipping round. Spark applies the tail limit in each task before the shuffle."""
    combined_df = scores.mapInPandas(_exact_sums, _SUMS_SCHEMA)
    for side, sort_order in (("low", F.asc), ("high", F.desc)):
        row_num = F.row_number().over(
            Window.partitionBy("key").orderBy(sort_order("z_score"))
        )
        tail_df = scores.withColumn("place", row_num).where(F.col("place") <= tail_size)
        combined_df = combined_df.unionByName(
            tail_df.withColumn("end", F.lit(side)), allowMissingColumns=True
        )
    return combined_df.groupBy("key").applyInPandas(
        lambda pdf: _run_clipping_passes(pdf, num_stddevs), _RESULT_SCHEMA
    )


def _score_to_cents(score: float) -> int:
    return round(score * 100 if abs(score) < 1e12 else Fraction(score) * 100)


def _exact_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield exact partial sums as strings, since no Spark numeric type fits every squared double."""
    for batch in batches:
        sums = []
        for key, pdf in batch.groupby("key"):
            value_counts = list(
                zip(map(_score_to_cents, pdf.z_score.tolist()), pdf.reports.tolist())
            )
            count, *power_sums = (
                sum(n * cents**power for cents, n in value_counts) for power in range(3)
            )
            sums.append((key, count, *map(str, power_sums)))
        yield pd.DataFrame(sums, columns=["key", "reports", "cents", "squares"])


def _run_clipping_passes(pdf: pd.DataFrame, num_stddevs: float) -> pd.DataFrame:
    """Clip one group. If not converged, ``min_z`` and ``max_z`` bound the remaining scores."""
    sums = pdf[pdf.end.isna()]
    threshold_sq = Fraction(num_stddevs) ** 2
    count, total, sum_sq = (
        sum(map(int, sums[name])) for name in ("reports", "cents", "squares")
    )
    tails = [pdf[pdf.end == side].sort_values("place") for side in ("low", "high")]
    lower_tail, upper_tail = (
        deque(zip(tail.z_score.tolist(), tail.reports.tolist())) for tail in tails
    )

    key = pdf.key.iloc[0]
    initial_count = count
    num_passes = 0
    while lower_tail and upper_tail:
        # Keep a score if (count * cents - total)**2 * (count - 1) <= threshold_sq * count * spread.
        spread = count * sum_sq - total * total
        max_scaled_deviation = math.isqrt(
            threshold_sq * count * spread // max(count - 1, 1)
        )
        lower_bound = max(
            -((max_scaled_deviation - total) // count),
            _score_to_cents(lower_tail[0][0]),
        )
        upper_bound = min(
            (total + max_scaled_deviation) // count, _score_to_cents(upper_tail[0][0])
        )
        outliers = []
        while lower_tail and _score_to_cents(lower_tail[0][0]) < lower_bound:
            outliers.append(lower_tail.popleft())
        while upper_tail and _score_to_cents(upper_tail[0][0]) > upper_bound:
            outliers.append(upper_tail.popleft())
        if not outliers:
            stddev = float((Decimal(spread) / max(count * (count - 1), 1)).sqrt() / 100)
            statistics = (
                total / (100 * count),
                stddev,
                lower_tail[0][0],
                upper_tail[0][0],
            )
            return pd.DataFrame(
                [(key, True, initial_count, count, num_passes, *statistics)]
            )
        num_passes += 1
        for score, n in outliers:
            cents = _score_to_cents(score)
            count = count - n
            total = total - n * cents
            sum_sq = sum_sq - n * cents * cents
    bounds = _cents_to_score_bound(lower_bound), -_cents_to_score_bound(-upper_bound)
    return pd.DataFrame([(key, False, initial_count, 0, num_passes, 0.0, 0.0, *bounds)])


def _cents_to_score_bound(cents: int) -> float:
    """Return a float lower bound that selects exactly the scores of at least ``cents`` cents."""
    nearest = float(Decimal(f"{cents}e-2"))
    is_rounded_down = math.isfinite(nearest) and _score_to_cents(nearest) < cents
    return math.nextafter(nearest, math.inf) if is_rounded_down else nearest
