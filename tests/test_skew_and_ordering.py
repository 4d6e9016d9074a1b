import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, spark_partition_id

from flowsieve.operators.ordering import with_row_number, with_running_totals
from flowsieve.operators.skew import find_hot_keys, join_many_to_many, lookup
from flowsieve.session import ROWS_PER_TASK_SETTING
from tests.support import assert_same_rows

ROW_COUNT = 30_000


@pytest.fixture
def shuffled_joins(tiny_tasks, setting):
    setting(ROWS_PER_TASK_SETTING, "2000")
    setting("spark.sql.shuffle.partitions", "16")


def make_skewed_df(spark, hot_key="'hot'"):
    """Build a DataFrame in which a third of the rows share one hot key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, string(id % 5000)) AS key"
    )


def get_max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_lookup_matches_plain_join_without_partition_skew(
    spark, shuffled_joins, how, hot_key
):
    facts = make_skewed_df(spark, hot_key)
    dimension = spark.range(3000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    joined = lookup(facts, dimension, "key", "id", how)
    assert_same_rows(joined, facts.join(dimension, "key", how))
    assert get_max_partition_rows(joined) < ROW_COUNT / 6


def test_uniform_distribution_has_no_hot_keys(spark, shuffled_joins):
    assert not find_hot_keys(make_skewed_df(spark).filter("key != 'hot'"), "key")


def test_many_to_many_join_handles_skew_on_both_sides(spark, shuffled_joins):
    left = spark.range(900).selectExpr("id AS a", "greatest(id, 450) AS key")
    right = spark.range(600).selectExpr("id AS b", "greatest(id, 450) AS key")
    joined = join_many_to_many(
        left, right, "key", ("a", "b"), find_hot_keys(left, "key")
    )
    assert (
        joined.count() == joined.distinct().count() == left.join(right, "key").count()
    )
    assert get_max_partition_rows(joined) < joined.count() / 2


def test_running_totals_match_window_function_without_partition_skew(
    spark, shuffled_joins
):
    df = make_skewed_df(spark, "NULL")
    totals = with_running_totals(
        df, {"so_far": col("id"), "place": lit(1)}, [desc("id")], ["key"]
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    assert_same_rows(
        totals,
        df.withColumns(
            {"so_far": F.sum("id").over(window), "place": rank().over(window)}
        ),
    )
    assert get_max_partition_rows(totals.filter("place > 0")) < ROW_COUNT / 10


def test_row_numbers_are_global_across_partitions(spark, shuffled_joins):
    numbered = with_row_number(
        spark.range(ROW_COUNT).repartition(5), "position", ["id"]
    )
    assert numbered.filter("position = id + 1").count() == ROW_COUNT
