"""Operators without reference SQL: brute-force and bound checks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ksiega.operators.components import connected_components
from ksiega.operators.ranking import top_k_per_group
from ksiega.plans import loading, marts, parties, sampling, staging
from ksiega.sources.tables import read_account_chart, read_ledger_export
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def export(spark):
    return read_ledger_export(spark, data_dir())


@pytest.fixture(scope="module")
def raw(export):
    return loading.load_ledger(export).cache()


@pytest.fixture(scope="module")
def stg_traced(spark, raw):
    return staging.stage_lines(raw, read_account_chart(spark, data_dir()), keep_trace=True).cache()


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_connected_components_small_graph(spark):
    # Made-up graph: a chain a-b-c-d through connectors, a separate pair, a loner.
    links = [("d", "n3"), ("c", "n3"), ("c", "n2"), ("b", "n2"), ("b", "n1"), ("a", "n1"),
             ("x", "m"), ("y", "m")]
    nodes = spark.createDataFrame([(n,) for n in "abcdxyz"], "node string")
    edges = spark.createDataFrame(links, "node string, via string")
    got = {r.node: r.component for r in connected_components(nodes, edges, "node", "via").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}


def test_entity_resolution_matches_union_find(spark, export):
    got = {r.tax_id: (r.entity_id, r.entity_size, r.names)
           for r in parties.counterparty_entity_resolution(export).collect()}
    lines = loading.lines_once(export).select(
        parties.tax_id("nip").alias("t"), parties.fold_name(F.col("podmiot")).alias("n")).distinct()
    pairs = [(r.t, r.n) for r in lines.collect() if r.t]
    linked = [(t, n) for t, n in pairs if n]
    find = _union_find([(f"t:{t}", f"n:{n}") for t, n in linked])
    ids = sorted({t for t, _ in pairs})
    members = defaultdict(set)
    names = defaultdict(set)
    for t in ids:
        members[find(f"t:{t}")].add(t)
    for t, n in linked:
        names[find(f"t:{t}")].add(n)
    expected = {t: (min(members[find(f"t:{t}")]), len(members[find(f"t:{t}")]),
                    len(names[find(f"t:{t}")])) for t in ids}
    assert got == expected


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("g", "b", 5), ("g", "a", 5), ("g", "c", 9), ("h", "z", 1)],
                               "grp string, key string, v int")
    got = [(r.grp, r.rank, r.key) for r in top_k_per_group(
        df, ["grp"], [F.col("v").desc(), F.col("key")], 2).orderBy("grp", "rank").collect()]
    assert got == [("g", 1, "c"), ("g", 2, "a"), ("h", 1, "z")]


def test_sample_sizes_and_determinism(spark, raw):
    n = 25
    sample = sampling.sample_lines_for_audit(raw, n=n, seed=11)
    got = Counter((r.document_type, r.posting_year) for r in sample.collect())
    sizes = Counter((r.document_type, r.posting_year)
                    for r in raw.select("document_type", F.year("posting_date_raw").alias("posting_year"))
                    .collect())
    assert got == Counter({k: min(n, v) for k, v in sizes.items()})
    again = sampling.sample_lines_for_audit(raw, n=n, seed=11).select("export_file", "line_no")
    assert sorted(again.collect()) == sorted(sample.select("export_file", "line_no").collect())
    other = sampling.sample_lines_for_audit(raw, n=n, seed=12).select("export_file", "line_no")
    assert sorted(other.collect()) != sorted(again.collect())


def _rank_bounds(values, q):
    """Values whose rank range meets the band of 0.01 x n around ceil(q x n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    lo, hi = target - 0.01 * n, target + 0.01 * n
    first = {}
    last = {}
    for i, v in enumerate(ordered, start=1):
        first.setdefault(v, i)
        last[v] = i
    return {v for v in first if first[v] <= hi and last[v] >= lo}


def test_amount_quantiles_within_rank_bounds(stg_traced):
    stg = stg_traced.select(*staging.STG_COLUMNS)
    from ksiega.plans.ledgers import approx_amount_quantiles_by_account

    got = {r.parent: r for r in approx_amount_quantiles_by_account(stg).collect()}
    groups = defaultdict(list)
    for r in stg.where(F.col("debit_account_parent").isNotNull()).select(
            "debit_account_parent", "amount_pln").collect():
        groups[r.debit_account_parent].append(r.amount_pln)
    assert set(got) == set(groups)
    for parent, values in groups.items():
        assert got[parent].lines == len(values)
        assert got[parent].p50 in _rank_bounds(values, 0.5)
        assert got[parent].p99 in _rank_bounds(values, 0.99)


def test_days_outstanding_quantiles_within_rank_bounds(stg_traced):
    from ksiega.plans.payables import days_outstanding_quantiles

    ap = marts.mart_accounts_payable(stg_traced.select(*staging.STG_COLUMNS)).cache()
    got = {r.credit_account: r for r in days_outstanding_quantiles(stg_traced).collect()}
    groups = defaultdict(list)
    for r in ap.where(F.col("days_outstanding").isNotNull()).select(
            "credit_account", "days_outstanding").collect():
        groups[r.credit_account].append(r.days_outstanding)
    assert set(got) == set(groups)
    for account, values in groups.items():
        assert got[account].rows == len(values)
        values.sort()
        assert got[account].p50 == values[-(-len(values) // 2) - 1]
        assert got[account].p90 == values[-(-len(values) * 9 // 10) - 1]


def test_running_sums_of_one_large_group(spark):
    from ksiega.operators.running import running_sums

    rows = [("hot", i * 7919 % 1000, "x") for i in range(1000)] + [("cold", None, "y"), ("cold", 1, "y")]
    df = spark.createDataFrame(rows, "name string, place int, other string").repartition(5)
    found = running_sums(df, "name", ["place"], {"n": F.lit(1), "total": F.col("place")}).collect()
    assert sorted((r.place, r.n, r.total) for r in found if r.name == "hot") == [
        (i, i + 1, i * (i + 1) // 2) for i in range(1000)]
    assert sorted((r.n, r.total) for r in found if r.name == "cold") == [(1, None), (2, 1)]


def test_distinct_counterparties_within_five_percent(raw):
    got = parties.approx_distinct_counterparties_by_month(raw).collect()
    exact = Counter()
    seen = set()
    for r in raw.where(F.col("posting_date_raw").isNotNull()).select(
            F.year("posting_date_raw").alias("y"), F.month("posting_date_raw").alias("m"),
            parties.tax_id("counterparty_nip").alias("t")).collect():
        if r.t and (r.y, r.m, r.t) not in seen:
            seen.add((r.y, r.m, r.t))
            exact[(r.y, r.m)] += 1
    assert {(r.posting_year, r.posting_month_num) for r in got} == set(exact)
    for r in got:
        true = exact[(r.posting_year, r.posting_month_num)]
        assert abs(r.approx_counterparties - true) <= 0.05 * true
