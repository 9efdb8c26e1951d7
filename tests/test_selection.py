"""Values at given ranks against a sorted list, on made-up numbers."""

import random

import pytest

from shoplens.operators.selection import values_at


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_ranks_equal_a_sorted_list(spark, kind):
    rnd = random.Random(5)
    groups = {
        "a": [rnd.gauss(0, 1) * 10 ** rnd.randint(-9, 15) for _ in range(3000)],  # from tiny to huge
        "hot": [7.0] * 2000 + [rnd.random() for _ in range(50)],
        None: [3.0], "close": [1e15 + i for i in range(20)], "ends": [-1.7e308, 0.0, 1.7e308]}
    if kind == "bigint":
        groups = {g: [int(v * 1000) if abs(v) < 1e15 else rnd.randint(-2**63, 2**63 - 1) for v in vs] for g, vs in groups.items()}
        groups["neighbours"] = [2**62 + i for i in range(10)]
    else:
        groups["infinite"] = [float("-inf"), 1.0, 2.0, float("inf")]
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], f"g string, value {kind}")
    ranks = [(g, r) for g, vs in groups.items() for r in {0, 1, len(vs) // 3, len(vs) - 1, len(vs), -1}]
    found = {(r.g, r.rank): (r.value, r.before) for r in values_at(values, spark.createDataFrame(ranks, "g string, rank bigint"), "g").collect()}
    want = {(g, r): (sorted(groups[g])[r], sum(v < sorted(groups[g])[r] for v in groups[g])) for g, r in ranks if 0 <= r < len(groups[g])}
    assert found == want
