import numpy as np

from anteroom.llm.arrays import bucket_totals


def test_bucket_totals_are_exact_for_small_and_large_counts_across_partitions(spark):
    ids, num_buckets = np.arange(70_000), 1300
    df = spark.range(0, len(ids), numPartitions=9).selectExpr(
        "array(0L, 300 + id % 100, 1000 + id % 300)"
    )
    expected = np.bincount(
        np.concatenate([0 * ids, 300 + ids % 100, 1000 + ids % 300]),
        minlength=num_buckets,
    )
    assert bucket_totals(df, np.asarray, num_buckets).tolist() == expected.tolist()


def test_bucket_totals_are_zero_for_empty_arrays_and_empty_input(spark):
    df = spark.range(3).selectExpr("CAST(array() AS array<bigint>)")
    assert bucket_totals(df, np.asarray, 5).tolist() == [0] * 5
    assert bucket_totals(df.limit(0), np.asarray, 5).tolist() == [0] * 5
