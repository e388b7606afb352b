"""Report assembly, the shared first step of jobs that read fetched statements."""

from pyspark.sql import DataFrame

from keelwatch.operators import assembly
from keelwatch.operators.lookup import build_prefilter
from keelwatch.session import materialize
from keelwatch.sources.tables import overwrite_table


def assemble_statements(
    universe: DataFrame, lines: DataFrame, prices: DataFrame | None, destination: str
) -> DataFrame:
    """Assemble reports for the companies in ``universe``, with close prices if ``prices`` is given.

    Companies with a missing statement and statements with no date are recorded in
    ``destination/skipped`` and do not fail the job. Lines and prices of companies outside the
    universe are filtered out before any shuffle, unless the universe is too large to broadcast.
    """
    filter_to_universe = build_prefilter(universe, "ticker")
    statements = assembly.pivot_statements(filter_to_universe(lines))
    joined = materialize(assembly.join_universe_statements(universe, statements))
    overwrite_table(assembly.get_skip_reasons(joined), f"{destination}/skipped")
    reports = assembly.assemble_reports(joined)
    return (
        reports
        if prices is None
        else assembly.with_close_price(reports, filter_to_universe(prices))
    )
