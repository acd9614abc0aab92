"""Jobs that write: cleaning with CSV export, warehouse publishing, refresh, incremental loads."""

from __future__ import annotations

import os

from builders import staging_rows

from paymart.operators import cleaning, reports, warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_reports_over_a_rolled_up_empty_mart(spark):
    mart = warehouse.mart_from_staging(staging_rows(spark, []))
    for report in (reports.executive_kpis, reports.portfolio_summary, reports.premium_by_province):
        assert _rows(report(reports.premium_rollup(mart))) == _rows(report(mart))
