"""Physical plans: no cross joins and no Python evaluation in the batch jobs."""

import contextlib
import io

import pytest

from marginkit.operators import joins
from marginkit.plans import (
    breakdowns,
    channels,
    customer_changes,
    customers,
    estimates,
    feed,
    intake,
    key_repair,
    layers,
    maintenance,
    products,
    quality,
    reports,
    restatements,
)

# Operators that would mean a Cartesian product or rows evaluated in Python.
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]

MODULES = [layers, reports, breakdowns, customers, products, quality, maintenance, feed, estimates]
MODULES += [channels, customer_changes, intake, key_repair, restatements]
STORING = {"curated_order_lines_job", "customer_upsert_job", "customer_history_job", "profit_aggregate_merge_job"}


def _jobs():
    return [
        pytest.param(getattr(module, attr), id=attr)
        for module in MODULES
        for attr in sorted(dir(module))
        if attr.endswith("_job") and not attr.startswith("_") and attr not in STORING
    ]


def _plan(df):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    return plan.getvalue()


def test_hot_keys_of_both_dimensions_are_sampled_before_any_join(spark, data_dir, monkeypatch):
    sampled = []
    hot_keys = joins.hot_keys

    def watched(fact, *keys):
        sampled.append((_plan(fact), keys))
        return hot_keys(fact, *keys)

    monkeypatch.setattr(joins, "fits_broadcast", lambda *args, **kwargs: False)
    monkeypatch.setattr(joins, "hot_keys", watched)
    assert layers.enriched_orders_job(spark, f"{data_dir}/sf0.01").count()
    assert [keys for _, keys in sampled] == [("customer_id", "product_id")]
    assert "Join" not in sampled[0][0]


@pytest.mark.parametrize("job", _jobs())
def test_plan_has_no_cross_join_or_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert [op for op in FORBIDDEN if op in plan] == []
