"""Test value intervals, graph operators and running totals against pure-Python references."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from cloudspend.audits.overlap import BILL_KEY
from cloudspend.functions.money import to_decimal
from cloudspend.operators.graphs import find_ancestors, connected_components
from cloudspend.operators.spans import build_value_intervals
from cloudspend.storage import tables
from cloudspend.streaming.charges import detect_overruns
from tests.building import at, make_df, values

EDGES_SCHEMA = {"one": "bigint", "other": "bigint"}


@pytest.mark.parametrize("max_rows_per_key", [10**6, 500, 0])
def test_intervals_are_unaffected_by_splitting_hot_keys(
    spark, settings, max_rows_per_key
):
    settings({"spark.sql.shuffle.partitions": 200})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    seconds = [rng.randrange(8000) for _ in range(12_000)]
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, str(rng.randrange(30))]),
            "seen": at("2024-03-01") + timedelta(seconds=second),
            # A long constant run spans many time slices, with frequent changes on either side.
            "value": 1 if 2000 < second < 5000 else rng.choice([1, 1, 2, None]),
        }
        for second in seconds
    ]
    expected = set()
    for key in {row["key"] for row in rows}:
        events = sorted(
            (row["seen"], row["value"] or 0) for row in rows if row["key"] == key
        )
        change_points = [
            next(run)
            for _, run in groupby(dict(events).items(), lambda event: event[1])
        ]
        for interval_no, (start, end) in enumerate(
            pairwise([*change_points, (None, None)]), 1
        ):
            expected.add((key, interval_no, start[1] or None, start[0], end[0]))

    input_df = make_df(
        spark, {"key": "string", "seen": "timestamp", "value": "int"}, rows
    )
    intervals = values(
        build_value_intervals(
            input_df, ["key"], "seen", ["value"], None, max_rows_per_key
        )
    )
    assert len(intervals) == len(expected) and set(intervals) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (5000, 5000),
        (5001, None),
    ]
    components = {}
    for edge in edges:
        merged = set().union(
            *(components.get(node, {node}) for node in edge if node is not None)
        )
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    edges_df = make_df(
        spark, EDGES_SCHEMA, [dict(zip(EDGES_SCHEMA, edge)) for edge in edges]
    )
    assert values(connected_components(edges_df)) == expected


def test_ancestors_in_deep_trees_and_cycles(spark):
    parent_by_node = {node: node + 1 for node in range(130)} | {
        200: 201,
        201: 202,
        202: 203,
        203: 201,
    }
    parent_by_node |= {300: 300, 400: None}
    start_nodes = [0, 100, 200, 202, 300, 400, 500]
    expected = set()
    for start in start_nodes:
        node = start
        while node is not None and (start, node) not in expected:
            expected.add((start, node))
            node = parent_by_node.get(node)

    nodes_df = make_df(
        spark, {"node": "bigint"}, [{"node": node} for node in start_nodes * 2]
    )
    parents_df = make_df(
        spark,
        EDGES_SCHEMA,
        [dict(zip(EDGES_SCHEMA, edge)) for edge in parent_by_node.items()],
    )
    assert values(find_ancestors(nodes_df, parents_df)) == sorted(expected)


def test_detects_overruns_with_microsecond_precision_during_bursts(spark):
    rng = random.Random(7)
    march = {"year": 2024, "month": 3}
    charges, limits, expected = [], [], []
    for account, range_micros in enumerate((1, 10**2, 10**6, 10**10, 10**12)):
        timestamps = [
            at("2024-03-05") + timedelta(0, 0, rng.randrange(range_micros))
            for _ in range(500)
        ]
        bill_key = march | {"linked_account": str(account)}
        charges += [bill_key | {"amount": 0.1, "delivered_at": ts} for ts in timestamps]
        limits.append(bill_key | {"previous_cost": 30.0})
        overrun_ts = sorted(timestamps)[300]
        expected.append(
            (str(account), overrun_ts, sum(ts <= overrun_ts for ts in timestamps) / 10)
        )

    limits = make_df(spark, tables.OVERRUN_ALERTS.schema, limits)
    limits = limits.select(
        *BILL_KEY, to_decimal("previous_cost").alias("previous_cost")
    )
    alerts_df = detect_overruns(
        make_df(spark, tables.OVERRUN_LEDGER.schema, charges), limits
    )
    assert values(alerts_df, "linked_account", "alert_at", "cost_at_alert") == expected
