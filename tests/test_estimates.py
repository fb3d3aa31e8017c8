"""Verify that approximate and iterative jobs stay within their error bounds on the sample tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import pytest

from hexloom.activity import estimates
from hexloom.definitions import with_common_views
from hexloom.networks import contracts
from tests.support.brute_force import group_rows


@pytest.fixture
def exact(run_sql, data_dir):
    return lambda query: run_sql(with_common_views(query), data_dir).to_pylist()


def test_active_senders_are_within_five_percent(spark, data_dir, exact):
    transactions = exact("""SELECT chain, block_time::DATE AS day, from_address
           FROM delivered_transactions JOIN blocks USING (chain, block_hash)""")
    daily_transactions = group_rows(transactions, "chain", "day")
    actual = estimates.approx_active_senders(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_transactions)
    for row in actual:
        for estimate, window_days in ((row.daily_senders, 1), (row.weekly_senders, 7)):
            senders = {
                transaction["from_address"]
                for days_ago in range(window_days)
                for transaction in daily_transactions.get(
                    (row.chain, row.day - timedelta(days_ago)), []
                )
            }
            assert abs(estimate - len(senders)) <= max(2, 0.05 * len(senders))


def test_gas_price_quantile_rank_error_is_within_one_percent(spark, data_dir, exact):
    price_rows = exact(
        """SELECT block_time::DATE AS day, hex_number(effective_gas_price)::VARCHAR::DOUBLE AS price
           FROM (SELECT DISTINCT * FROM raw_transactions) JOIN main_blocks USING (block_hash) WHERE price IS NOT NULL"""
    )
    daily_prices = {
        key[0]: [row["price"] for row in rows]
        for key, rows in group_rows(price_rows, "day").items()
    }
    actual = estimates.approx_gas_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(prices)) for day, prices in daily_prices.items()
    )
    for row in actual:
        for percentile in (10, 50, 90, 99):
            estimate, prices = row[f"p{percentile}"], daily_prices[row.day]
            assert estimate in prices
            assert 100 * sum(price < estimate for price in prices) <= (
                percentile + 1
            ) * len(prices)
            assert 100 * sum(price <= estimate for price in prices) >= (
                percentile - 1
            ) * len(prices)


def test_heavy_calls_have_full_recall_and_bounded_count_error(spark, data_dir, plain):
    calls = [
        row
        for row in plain.table("raw_traces")
        if row["to_address"] and len(row["input"] or "") >= 10
    ]
    counts = Counter((row["to_address"], row["input"][:10]) for row in calls)
    actual = {
        row[:2]: row.calls
        for row in estimates.approx_heavy_calls(spark, data_dir).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.005 * len(calls)} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert counts[key] >= 0.004 * len(calls) and abs(
            estimate - counts[key]
        ) <= 0.001 * len(calls)


def test_call_graph_rank_matches_reference_pagerank_after_twenty_iterations(
    spark, data_dir, exact
):
    edges = exact("""SELECT from_address, to_address, count(*) FROM latest_traces
           WHERE error IS NULL AND to_address <> from_address GROUP BY ALL""")
    edges = [tuple(edge.values()) for edge in edges]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            math.fsum(scores[node] for node in nodes - set(out_weights)) / len(nodes),
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    actual = contracts.call_graph_rank(spark, data_dir).collect()
    assert {row.address: row.score for row in actual} == pytest.approx(
        scores, rel=1e-10
    )
    assert +Counter({row.address: row.callers for row in actual}) == Counter(
        target for _, target, _ in edges
    )


def test_similar_contracts_finds_near_best_match_for_ninety_percent(
    spark, data_dir, plain
):
    methods = defaultdict(set)
    for row in plain.table("raw_traces"):
        if (
            row["type"] in ("CALL", "STATICCALL")
            and row["to_address"]
            and len(row["input"] or "") >= 10
        ):
            methods[row["to_address"]].add(row["input"][:10])
    similarities = defaultdict(dict)
    for left, right in permutations(
        [addr for addr, selectors in methods.items() if len(selectors) >= 3], 2
    ):
        similarities[left][right] = len(methods[left] & methods[right]) / len(
            methods[left] | methods[right]
        )
    actual = {
        row.contract: row
        for row in contracts.similar_contracts(spark, data_dir).collect()
    }
    assert all(
        0.5 <= row.similarity == similarities[addr][row.similar_contract]
        for addr, row in actual.items()
    )
    best = {addr: max(scores.values()) for addr, scores in similarities.items()}
    hits = [
        addr in actual and actual[addr].similarity >= score - 0.1
        for addr, score in best.items()
        if score >= 0.6
    ]
    assert sum(hits) >= int(0.9 * len(hits))
