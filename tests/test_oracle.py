"""Batch jobs against the hand-written DuckDB statements at sf0.01."""

import pytest

from flipwatch.plans import jobs, reference_sql
from tests.helpers import rowset

CHECKED = [
    "all_alerts", "all_alerts_as_coded", "all_verdicts", "state_changes", "sample_breaches", "k_of_n",
    "moving_average", "sliding_last_n", "latest_samples", "current_state", "alert_counts",
    "alert_summary_by_series", "alert_episodes", "alerts_for_new_range", "custom_predicate",
    "render_rule_messages", "route_transitions",
]

JOBS = {
    "alert_counts": jobs.alert_counts,
    "route_transitions": jobs.route_transitions,
}


@pytest.mark.parametrize("name", CHECKED)
def test_matches_statement(spark, duck, sf001, name):
    job = JOBS.get(name) or getattr(jobs, name)
    got = job(spark, sf001).toPandas()
    want = duck.execute(reference_sql.ORACLES[name]).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert len(got) > 0
    assert rowset(got, cols) == rowset(want, cols)
