"""Plan checks: no Python evaluation, and scans read only the columns a query needs."""

from __future__ import annotations

import pytest

from audora.plans import demographics, enrichment, interests, profiles, reconcile

CASES = [
    interests.high_value_interests,
    interests.interest_signal_counts,
    demographics.money_stats,
    demographics.top_states,
    reconcile.vendor_anomalies,
    enrichment.enrich_new_emails,
    profiles.flatten_paths,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CASES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = plan_text(demographics.top_states(spark, sf0001))
    assert "created_at" not in plan


def test_roster_slice_is_pushed_to_scan(spark, sf0001):
    plan = plan_text(enrichment.slice_roster(spark, sf0001))
    assert "PushedFilters" in plan and "row_no" in plan.split("PushedFilters")[1][:200]


WINDOWED = [
    demographics.money_stats,
    demographics.top_states,
    interests.high_value_interests,
    interests.top_interests,
    reconcile.compare_income,
    reconcile.vendor_anomalies,
]


def window_partition_sizes(df) -> list[int]:
    """Number of partition keys of every Window operator in the physical plan."""
    sizes, stack = [], [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            sizes.append(node.partitionSpec().size())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return sizes


@pytest.mark.parametrize("query", WINDOWED, ids=lambda q: q.__name__)
def test_every_window_is_partitioned(spark, sf0001, query):
    sizes = window_partition_sizes(query(spark, sf0001))
    assert sizes and min(sizes) > 0


def test_detector_sees_an_unpartitioned_window(spark, sf0001):
    # The ten-row ranking of top stores numbers its rows with a global window.
    assert 0 in window_partition_sizes(enrichment.top_stores(spark, sf0001))


@pytest.mark.parametrize("query", [demographics.money_stats, demographics.money_histogram, demographics.age_histogram], ids=lambda q: q.__name__)
def test_statistics_read_counts_instead_of_payloads(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert "FileScan" not in plan and "ExistingRDD" in plan
