from pyspark.sql.functions import spark_partition_id

from demandcast.operators.joins import join_group_values, join_null_safe
from tests.support import assert_same_rows, make_df


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("", 2), ("x", 3)])
    right_df = make_df(spark, "key string, b int", [(None, 10), ("x", 30)])
    assert set(join_null_safe(left_df, right_df, ["key"]).collect()) == {
        (None, 1, 10),
        ("x", 3, 30),
    }
    assert join_null_safe(left_df, right_df, ["key"], "left_anti").collect() == [
        ("", 2)
    ]


def test_join_group_values_spreads_skewed_key_across_partitions(spark):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = shuffle_session.range(3000).selectExpr(
        "if(id < 1000, 0, id DIV 3) AS pool", "id"
    )
    group_sizes_df = skewed_df.groupBy("pool").count().filter("pool <> 500")

    joined_df = join_group_values(skewed_df, group_sizes_df, ["pool"], ["id"], "left")
    assert_same_rows(joined_df, skewed_df.join(group_sizes_df, "pool", "left"))
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rows if row.pool == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
