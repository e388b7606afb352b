"""Materialize the intermediate results of a long join chain using few jobs and tasks.

Spark keeps metadata for every job and task in memory, however small. An iterative search
materializes hundreds of tables, most of them small. Each step therefore collects its metrics in
the job that writes it, and is read back with a partition count based on size, not file count.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_sized_lookup, estimate_size_bytes
from keelwatch.session import materialize

_TASK_BYTES = 4 * 1024 * 1024


class MaterializedStep(NamedTuple):
    """A materialized DataFrame with its row count, size and requested metrics (``figures``)."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]


def step(rows: DataFrame, /, **aggregates: Column) -> MaterializedStep:
    """Materialize ``rows`` and compute ``aggregates`` over them in the same pass."""
    metric_exprs = aggregates | {
        "n_rows": F.count("*"),
        "n_bytes": estimate_size_bytes(rows),
    }
    # An ``Observation`` object would prevent MLlib from serializing this session's models.
    observed = rows.observe(
        "step", *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    materialized = materialize(observed)
    metrics_row = observed._jdf.queryExecution().observedMetrics().apply("step")
    metrics = {name: metrics_row.get(i) for i, name in enumerate(metric_exprs)}
    n_rows = metrics.pop("n_rows")
    n_bytes = metrics.pop("n_bytes")
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, 1 + n_bytes // _TASK_BYTES
    )
    return MaterializedStep(
        materialized.coalesce(n_partitions), n_rows, n_bytes, metrics
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MaterializedStep,
    keys: Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, materializing the lookup unless it is a ``MaterializedStep``."""
    if not isinstance(lookup, MaterializedStep):
        lookup = step(lookup)
    return join_sized_lookup(rows, lookup.rows, lookup.n_bytes, keys, how, skewed)
