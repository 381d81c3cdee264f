"""Tests that compare the generic operators with brute-force results on multi-partition data."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dealscope.operators import checks
from dealscope.operators.correlation import pairwise_correlations
from dealscope.operators.frames import summarise
from dealscope.operators.hierarchy import roll_up
from dealscope.operators.joins import as_of_join, lookup_join
from dealscope.operators.ordering import first_per_key, running_totals
from dealscope.operators.quantiles import exact_quantiles, low_cardinality_median
from tests.support import index_rows_by_key

pytestmark = pytest.mark.usefixtures("scattered")


def create_partitioned_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = Random(1)
    groups = [rng.choice(["hot", "hot", "cold", None]) for _ in range(400)]
    amounts = [rng.randrange(-5, 20) for _ in groups]
    df = create_partitioned_df(
        spark, kind=groups, step=list(range(400)), amount=amounts
    )
    totals = index_rows_by_key(
        running_totals(df, ["step DESC"], ["kind"], so_far="amount"), "step"
    )
    for group in set(groups):
        steps = [step for step in reversed(range(400)) if groups[step] == group]
        expected = list(accumulate(amounts[step] for step in steps))
        assert [totals[step]["so_far"] for step in steps] == expected
        assert {totals[step]["so_far_total"] for step in steps} == {expected[-1]}


def test_quantiles_match_numpy(spark):
    rng = Random(2)
    samples = {
        "spread": [rng.gauss(0, 1e6) for _ in range(301)],
        "repeated": [float(rng.randrange(3)) for _ in range(200)],
        "pair": [1.0, 4.0],
        "single": [7.0],
    }
    pairs = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    df = create_partitioned_df(
        spark, name=[name for name, _ in pairs], value=[value for _, value in pairs]
    )
    quantiles = index_rows_by_key(
        exact_quantiles(df, "value", ["name"], low=0.1, middle=0.5, high=0.75), "name"
    )
    medians = index_rows_by_key(
        low_cardinality_median(df, "value", "name", "middle"), "name"
    )
    for name, values in samples.items():
        expected = [name, len(values), *np.quantile(values, [0, 0.1, 0.5, 0.75, 1])]
        assert list(quantiles[name].values()) == pytest.approx(expected)
        assert medians[name]["middle"] == pytest.approx(np.median(values))


def test_correlations_exclude_nulls_pairwise(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": base + 1e9,
            "b": base + rng.normal(size=300),
            "constant": 0.1,
            "void": np.nan,
        }
    )
    pdf["holes"] = np.where(base > 0, rng.normal(size=300), np.nan)
    pdf["flat_beside_holes"] = np.where(base > 0, 0.3, base)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(4)
    actual = index_rows_by_key(
        pairwise_correlations(df, pdf.columns), "feature_a", "feature_b"
    )
    assert len(actual) == 15
    for (a, b), row in actual.items():
        non_null = pdf[[a, b]].dropna()
        assert row["pair_count"] == len(non_null)
        expected = (
            pytest.approx(non_null[a].corr(non_null[b]), abs=1e-9)
            if non_null.nunique().min() > 1
            else None
        )
        assert row["correlation"] == expected


def get_ancestor_path(parents: dict, node: int) -> tuple[list[int], bool]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] not in parents


HIERARCHIES = {
    "long chain": {node: node - 1 for node in range(150)},
    "loops only": {0: 0, 1: 2, 2: 1} | {10 + i: 10 + (i + 1) % 16 for i in range(16)},
    "long loop with tails": {i: (i + 7) % 23 for i in range(23)}
    | {i: i - 1 for i in range(23, 60)}
    | {99: None},
    "random": {node: Random(node).randrange(-3, 120) for node in range(120)},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up_matches_brute_force_traversal(spark, parents):
    nodes_df = create_partitioned_df(
        spark,
        node=list(parents),
        parent=list(parents.values()),
        amount=[n + 1 for n in parents],
    )
    actual = index_rows_by_key(roll_up(nodes_df, ["amount"]), "node")
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    assert actual.keys() == parents.keys()
    for node, (path, has_root) in paths.items():
        assert (actual[node]["top"], actual[node]["depth"]) == (
            (path[-1], len(path) - 1) if has_root else (None, None)
        )
        assert actual[node]["amount"] == sum(
            member + 1 for member in parents if node in paths[member][0]
        )


def test_as_of_join_takes_latest_change_including_nulls(spark):
    df = create_partitioned_df(spark, key=["a", "a", "a", "b"], day=[1, 2, 9, 5])
    changes_df = create_partitioned_df(
        spark,
        key=["a", "a", "a", "c"],
        since=[2, 5, None, 1],
        state=["x", None, "undated", "z"],
    )
    actual = index_rows_by_key(
        as_of_join(df, changes_df, "key", "day", "since"), "key", "day"
    )
    assert {key: (row["since"], row["state"]) for key, row in actual.items()} == {
        ("a", 1): (None, None),
        ("a", 2): (2, "x"),
        ("a", 9): (5, None),
        ("b", 5): (None, None),
    }


def test_checks_count_violations_per_rule(spark):
    models = {
        "child": create_partitioned_df(
            spark,
            key=[1, 1, 1, 2, 2, 3, None, None],
            share=[0, 1, 1.5, -1, None, 0, 0, 9],
        ),
        "parent": create_partitioned_df(spark, key=[2, 2, None]),
    }
    expected = {
        checks.unique("child", "key"): 2,
        checks.not_null("child", "key"): 2,
        checks.accepted_values("child", "key", [1, 3]): 2,
        checks.relationships("child", "key", "parent", "key"): 4,
        checks.accepted_range("child", "share", 0, 1, where="key IS NOT NULL"): 2,
        checks.accepted_values("parent", "key", [2]): 0,
    }
    actual = index_rows_by_key(
        checks.run_checks(list(expected), models.get), "model", "column_name", "rule"
    )
    assert {key: (row["violations"], row["passed"]) for key, row in actual.items()} == {
        (check.model, check.column, check.rule): (count, count == 0)
        for check, count in expected.items()
    }


def test_lookup_join_allows_adaptive_skew_handling(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    counts_df = summarise(skewed_df, "key", siblings="count(*)")
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(skewed_df, counts_df, "key"))


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_final_plan(
        first_per_key(
            spark.range(0, 100, 1, 4).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]
