"""Test bucketed joins and the large builds that use them."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.buckets import BucketedStore
from starloom.sources.exports import TABLES
from tests.support import make_export_df, rows_of
from tests.test_plans import largest_task_share, get_query_plan, make_skewed_df


def test_bucketed_join_preserves_null_unmatched_duplicate_and_hot_keys(spark):
    buckets = BucketedStore(3)
    column_mapping = {"id": "parent_id", "a.note": "a.note"}
    child_df = make_export_df(
        spark,
        "id string, `a.note` string",
        *((key, "own") for key in ("C7", "c7", "C07", "9", None)),
    )
    parent_df = make_export_df(
        spark,
        "id string, `a.note` string",
        *zip(("C7", "C7", "c7", "c7", None, None), "uvwxyz"),
    )
    joined_df = buckets.attach(
        buckets.store(child_df, "id"),
        buckets.store(parent_df, "id"),
        "id",
        "id",
        column_mapping,
        ["c7"],
    )
    expected_df = joins.attach(child_df, parent_df, "id", "id", column_mapping)
    assert (joined_df.dtypes, rows_of(joined_df)) == (
        expected_df.dtypes,
        rows_of(expected_df),
    )
    assert spark.sql("SHOW TABLES LIKE 'starloom*'").isEmpty()


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_bucketed_join_distributes_hot_key_across_tasks(at_scale, hot):
    buckets = BucketedStore(8)
    child_df = buckets.store(make_skewed_df(at_scale, hot), "key")
    parent_df = buckets.store(at_scale.range(100), "id")
    at_scale.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    joined_df = buckets.attach(
        child_df, parent_df, "key", "id", {"id": "found"}
    ).filter(F.expr(f"key <=> {hot}"))
    assert (
        largest_task_share(joined_df) < 1.2 / at_scale.sparkContext.defaultParallelism
    )


def test_high_bucket_count_writes_one_file_per_bucket(spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.buckets.MAX_UNSHUFFLED_BUCKETS", 2)
    bucketed_df = BucketedStore(3).store(spark.range(100, numPartitions=4), "id")
    assert (len(bucketed_df.inputFiles()), bucketed_df.count()) == (3, 100)


@pytest.mark.parametrize(("key", "in_buckets"), [("id", True), ("7", False)])
def test_aggregation_uses_bucketing_unless_key_is_skewed(
    at_scale, capsys, key, in_buckets
):
    counts_df = (
        BucketedStore(8)
        .store_for_grouping(make_skewed_df(at_scale, key), "key")
        .groupBy("key")
        .count()
    )
    assert ("Bucketed: true" in get_query_plan(counts_df, capsys)) == in_buckets
