import pytest
from pyspark.sql.functions import asc, col, desc, lit, repeat, spark_partition_id

from fallow.operators.id_set import IdSet
from fallow.operators.lookup import BROADCAST_SETTING, Lookup
from fallow.operators.ordering import top_n_per_group, add_running_total, sort_with_salt
from fallow.session import create_local_dataframe
from tests.support.tables import (
    get_file_stats,
    get_physical_plan,
    settings,
    collect_unique_tuples,
)

ROWS = [(1, 10), (2, 10), (3, None), (4, 20), (5, 30), (6, 10)]
BROADCAST_THRESHOLD_CONF_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("either_strategy")
def test_join_types_follow_sql_null_semantics(spark):
    df = create_local_dataframe(spark, ROWS, "id int, usr int")
    lookup = Lookup(
        create_local_dataframe(
            spark, [(10, "a"), (20, None), (40, "d")], "id bigint, tag string"
        ),
        "id",
    )
    matched = {(1, 10, "a"), (2, 10, "a"), (6, 10, "a"), (4, 20, None)}

    assert collect_unique_tuples(lookup.join(df, "usr")) == matched
    assert collect_unique_tuples(lookup.join(df, "usr", how="left")) == matched | {
        (3, None, None),
        (5, 30, None),
    }
    assert collect_unique_tuples(lookup.join(df, "usr", how="left_semi")) == {
        row[:2] for row in matched
    }
    assert collect_unique_tuples(lookup.join(df, "usr", how="left_anti")) == {
        (3, None),
        (5, 30),
    }


@pytest.mark.parametrize(
    ("limits", "shuffles"),
    [
        ({}, False),
        ({BROADCAST_SETTING: "20000", BROADCAST_THRESHOLD_CONF_KEY: "1"}, False),
        ({BROADCAST_SETTING: "100"}, True),
    ],
    ids=["ids", "bitmap", "shuffle"],
)
def test_id_set_strategies_return_same_results(spark, limits, shuffles):
    members = {*range(-3000, 3000, 3), 63, 64, 1024, 2**63 - 1, -(2**63)}
    values = [*range(-3100, 3100), None, 2**63 - 1, 2**63 - 2, -(2**63), 2**32 + 3]
    rows = list(zip(range(len(values)), values, reversed(values)))
    df = create_local_dataframe(spark, rows, "id int, a bigint, b bigint")
    with settings(spark, limits):
        id_set = IdSet(
            create_local_dataframe(
                spark, [(member,) for member in members], "user_id bigint"
            )
        )
        flagged_df = id_set.flag(df, {"a": "in_a", "b": "in_b"}, ["id"])
        assert ("hashpartitioning" in get_physical_plan(flagged_df)) == shuffles
        assert collect_unique_tuples(flagged_df) == {
            (n, a, b, a in members, b in members) for n, a, b in rows
        }
        assert collect_unique_tuples(id_set.keep(df, "a")) == {
            row for row in rows if row[1] in members
        }
        assert collect_unique_tuples(id_set.exclude(df, "a")) == {
            row for row in rows if row[1] not in members
        }


def test_size_check_includes_string_bytes(spark):
    keys_df = spark.range(20_000)
    with settings(
        spark, {BROADCAST_SETTING: "2000000", BROADCAST_THRESHOLD_CONF_KEY: "1000"}
    ):
        assert Lookup(keys_df, "id").is_small
        assert not Lookup(
            keys_df.withColumn("text", repeat(lit("x"), 500)), "id"
        ).is_small


@pytest.mark.parametrize("nesting", ["{}", "array(struct({}))", "map(1, {})"])
def test_highly_compressed_large_table_is_not_broadcast_by_default(
    spark, output, nesting
):
    value_expr = nesting.format("repeat('x', 10000)")
    spark.range(30_000).selectExpr("id", f"{value_expr} AS value").write.parquet(output)
    assert sum(size for size, _ in get_file_stats(output).values()) < 1_000_000
    assert not Lookup(spark.read.parquet(output), "id").is_small


def test_max_bytes_applies_to_table_with_small_size_estimate(spark):
    assert not Lookup(spark.range(1000), "id", max_bytes=20_000).is_small


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, hot_key):
    skewed_df = spark.range(0, 64_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS usr"
    )
    with settings(spark, {**AQE_DISABLED_CONF, "spark.sql.shuffle.partitions": "16"}):
        joined_df = Lookup(spark.range(64_000).withColumn("tag", lit(1)), "id").join(
            skewed_df, "usr", how="left"
        )
        assert joined_df.count() == 64_000
        assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("split", [False, True])
def test_running_total_matches_python_reference(spark, split):
    rows = [
        (None if n % 7 == 0 else n % 5 // 3, n * 7919 % 1009, n % 4 - 1)
        for n in range(1000)
    ]
    totals, expected = {}, set()
    for group, sort_key, value in sorted(rows, key=lambda row: row[1]):
        totals[group] = totals.get(group, 0) + value
        expected.add((group, sort_key, value, totals[group]))
    df = create_local_dataframe(spark, rows, "g int, o int, v int")
    assert (
        collect_unique_tuples(
            add_running_total(df, ["g"], ["o"], col("v"), "total", split)
        )
        == expected
    )


def test_top_n_per_group_reports_full_group_size(spark):
    df = spark.range(1002).selectExpr("id", "id < 1000 AS big")
    assert collect_unique_tuples(
        top_n_per_group(df, ["big"], [desc("id")], 3, row_id="id")
    ) == {
        (999, True, 1, 1000),
        (998, True, 2, 1000),
        (997, True, 3, 1000),
        (1001, False, 1, 2),
        (1000, False, 2, 2),
    }


def test_salted_sort_spreads_duplicate_keys_across_partitions(spark):
    skewed_df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 5, id) AS value"
    )
    with settings(spark, AQE_DISABLED_CONF):
        sorted_pdf = (
            sort_with_salt(skewed_df, asc("value"))
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted_pdf["value"].is_monotonic_increasing
    assert sorted_pdf["task"].value_counts(normalize=True).max() < 0.25
