"""The report run writes the same tables as the reports computed one by one."""

from __future__ import annotations

import os

import pytest

from shoplens.jobs.reports import events_of
from shoplens.plans import reports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_run_matches_each_report_alone(spark, folder, scratch):
    from tests.conftest import data_root

    events = events_of(spark, os.path.join(data_root(), folder))
    written = reports.run_eda_reports(events, os.path.join(scratch, "reports"))
    alone = reports.eda_report_plans(events)
    assert set(written) == set(alone)
    for name, plan in alone.items():
        assert written[name] is not None, name
        assert _rows(written[name]) == _rows(plan()), name


def test_user_summary_is_one_row_per_user(spark, odd):
    events = events_of(spark, odd)
    summary = reports.user_event_summary(events)
    assert summary.count() == events.select("user_id").distinct().count()
    assert _rows(reports.funnel_from_flags(summary)) == _rows(reports.purchase_funnel(events))
    assert _rows(reports.abandonment_from_flags(summary)) == _rows(reports.cart_abandonment(events))
