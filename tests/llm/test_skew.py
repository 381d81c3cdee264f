"""Tests that salting spreads a hot key holding a third of all rows across tasks, with adaptive execution disabled."""

from __future__ import annotations

from collections import Counter

from dealscope.llm.skew import salted_join


def test_salted_join_matches_each_row_once_and_balances_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    group_size_expr = "if(team = 0, 30000, 1) AS group_size"
    members_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS team", group_size_expr
    )
    leaders_df = members_df.filter("id = team").selectExpr(
        "team", "group_size", "-team AS leader"
    )
    rows = (
        salted_join(members_df, leaders_df, "team", "id")
        .selectExpr("id", "leader", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [
        (n, -n if n % 3 else 0) for n in range(90_000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 90_000 / 5
