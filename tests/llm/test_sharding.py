import pytest
from pyspark.sql import functions as F

from anteroom.llm.sharding import oversized_buckets, write_shards
from tests.llm.support import assert_preserves_input_columns, documents
from tests.support import to_multiset, rows_in


def assign_shards_recursively(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Assign each (doc_id, hash bits, byte size) row to a shard by recursively splitting on the hash prefix."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return [(doc_id, f"b{prefix}") for doc_id, *_ in rows]
    child_buckets = (
        (prefix + bit, [row for row in rows if row[1].startswith(prefix + bit)])
        for bit in "01"
    )
    return [
        assignment
        for child_prefix, child_rows in child_buckets
        for assignment in assign_shards_recursively(child_rows, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets_and_writes_one_file_per_shard(spark, tmp_path):
    docs = documents(
        spark,
        [
            (doc_id, "é" * (400 if doc_id % 25 == 0 else doc_id % 17))
            for doc_id in range(200)
        ],
    )
    hashed_rows = docs.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    expected = assign_shards_recursively(
        [
            (n, f"{hash_value % 2**64:064b}", size)
            for n, hash_value, size in hashed_rows
        ],
        1000,
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=1000)
    assert rows_in(sharded_df, "doc_id", "shard") == to_multiset(expected)
    assert len({len(shard) for _, shard in expected}) > 2
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(
        {shard for _, shard in expected}
    )
    assert_preserves_input_columns(sharded_df, docs, "shard")


def test_duplicate_rows_use_overflow_shards_and_oversized_document_gets_own_shard(
    spark, tmp_path
):
    rows = [(1, "x" * 30)] * 40 + [
        (2, "y" * 1_000_000),
        (None, None),
        (None, ""),
        (None, "z" * 60),
        (1, "w" * 60),
    ]
    docs = documents(spark, rows).withColumn("shard", F.lit(7))
    sharded_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=100)
    assert rows_in(sharded_df, "doc_id", "text") == to_multiset(rows) and sorted(
        sharded_df.columns
    ) == sorted(docs.columns)
    shard_sizes_df = sharded_df.groupBy("shard").agg(
        F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("rows")
    )
    assert rows_in(shard_sizes_df.filter("size > 100"), "size", "rows") == to_multiset(
        [(1_000_000, 1)]
    )
    rerun_df = write_shards(docs.repartition(7), str(tmp_path / "again"), max_bytes=100)
    assert rows_in(rerun_df, "doc_id", "shard") == rows_in(
        sharded_df, "doc_id", "shard"
    )


def test_empty_input_writes_no_shards_and_size_limit_must_be_positive(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        oversized_buckets(documents(spark, []), 0)
