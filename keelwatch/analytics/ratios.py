"""Outlier detection, correlation and drift analysis for financial ratios."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.numeric import stddev_or_null
from keelwatch.functions.scoring import ANOMALY_STDDEVS, exceeds_stddevs
from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.reports import current_ratios, unpivot_ratios
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize

# Standard population stability index (PSI) thresholds: < 0.1 is stable, >= 0.25 is shifted.
PSI_STABLE_THRESHOLD = 0.1
PSI_SHIFTED_THRESHOLD = 0.25

_PERCENTILES = [step / 100 for step in range(101)]
_DECILES = range(10, 100, 10)

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
_MIN_BIN_SHARE = 0.0001


def find_ratio_outliers(
    reports: DataFrame, sequence_col: str, num_stddevs: float = ANOMALY_STDDEVS
) -> DataFrame:
    """Return current ratios more than ``num_stddevs`` standard deviations from the yearly mean."""
    ratio_values = unpivot_ratios(
        materialize(current_ratios(reports, sequence_col)), *COMPANY_YEAR
    )
    yearly_stats = ratio_values.groupBy("year", "ratio").agg(
        F.avg("ratio_value").alias("year_mean"),
        stddev_or_null("ratio_value").alias("year_stddev"),
    )
    return join_lookup(ratio_values, yearly_stats, ["year", "ratio"]).filter(
        exceeds_stddevs("ratio_value", "year_mean", "year_stddev", num_stddevs)
    )


def compute_correlations(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of ``columns`` in a single pass.

    A constant column yields null, whereas ``corr`` would fail in ANSI mode.
    """
    pair_metrics = [
        F.struct(
            F.lit(a).alias("first_name"),
            F.lit(b).alias("second_name"),
            F.count("*").alias("examples"),
            F.try_divide(
                F.covar_samp(a, b), stddev_or_null(a) * stddev_or_null(b)
            ).alias("correlation"),
        )
        for a, b in combinations(columns, 2)
    ]
    return examples.agg(F.array(*pair_metrics).alias("pairs")).select(F.inline("pairs"))


def compute_ratio_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Measure drift from ``baseline`` to ``recent`` for each ratio that has values in both.

    ``stability_index`` is the PSI, binned by the baseline's approximate deciles. A decile equal
    to an adjacent percentile indicates a value that many reports share, such as 0. That value
    gets its own bin so that a shift away from it is detected in either direction.
    A model trained on the baseline should be retrained once its features have shifted.
    """
    baseline_values = unpivot_ratios(materialize(baseline))
    recent_values = unpivot_ratios(recent)
    percentiles_agg = F.percentile_approx("ratio_value", _PERCENTILES).alias("at")
    quantiles = F.col("at")
    value = F.col("ratio_value")
    bin_edges = baseline_values.groupBy("ratio").agg(percentiles_agg)
    bin_edges = bin_edges.select(
        "ratio",
        F.array(*(quantiles[n] for n in _DECILES)).alias("cuts"),
        F.array(
            *(
                F.when(
                    quantiles[n].isin(quantiles[n - 1], quantiles[n + 1]), quantiles[n]
                )
                for n in _DECILES
            )
        ).alias("ties"),
    )
    is_tied = F.coalesce(F.array_contains("ties", value), F.lit(False))
    ratio_values = baseline_values.withColumn("is_recent", F.lit(False)).unionByName(
        recent_values.withColumn("is_recent", F.lit(True))
    )
    is_recent = F.col("is_recent")
    bin_counts = (
        join_lookup(ratio_values, bin_edges, ["ratio"])
        .groupBy("ratio", F.size(F.filter("cuts", lambda edge: edge < value)), is_tied)
        .agg(
            F.count_if(~is_recent).alias("baseline"),
            F.count_if(is_recent).alias("recent"),
        )
    )
    ratio_window = Window.partitionBy("ratio")
    baseline_share, recent_share = (
        F.greatest(
            F.try_divide(count_col, F.sum(count_col).over(ratio_window)),
            F.lit(_MIN_BIN_SHARE),
        )
        for count_col in ("baseline", "recent")
    )
    psi = F.col("stability_index")
    drift_status = F.when(psi < PSI_STABLE_THRESHOLD, "stable").when(
        psi < PSI_SHIFTED_THRESHOLD, "drifting"
    )
    return (
        bin_counts.withColumn(
            "distance",
            (recent_share - baseline_share) * F.log(recent_share / baseline_share),
        )
        .groupBy("ratio")
        .agg(
            F.sum("baseline").alias("baseline_values"),
            F.sum("recent").alias("recent_values"),
            F.sum("distance").alias("stability_index"),
        )
        .filter(F.col("recent_values") > 0)
        .withColumn("verdict", drift_status.otherwise("shifted"))
    )
