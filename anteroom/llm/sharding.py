"""Partition a corpus into size-bounded shards using extendible hashing.

A document's address is a hash of its ID and text. A bucket holds the addresses that share a bit prefix, and is split
on the next bit only if it is too large. As the corpus grows, documents therefore move only out of buckets that
overflow. Addresses have a leading 1 bit, which makes each prefix a unique integer bucket ID.
"""

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import corpus_work, stored_result, unpack_rows
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.ordered import OrderedGroups
from anteroom.scale.skew import broadcast_or_salted_join

SHARD_BYTES = 64 * 2**20

_ADDRESS_BITS = 62


@stored_result
def oversized_buckets(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return each ``bucket`` with more than ``max_bytes`` of text, with its ``depth``, ``n_rows`` and ``split`` flag.

    A bucket is split unless all its rows have the same address. The first pass sums sizes at a depth where all buckets
    are expected to fit, then rolls them up. Later passes process only the rows in buckets that are still too large.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending_rows = materialize_to_disk(
        docs.select(
            _hash_address().alias("address"),
            _byte_length(F.col("text")).alias("n_bytes"),
        )
    )
    largest_bucket_bytes = pending_rows.agg(F.sum("n_bytes")).first()[0] or 1
    results, first_depth = [], 0
    while largest_bucket_bytes:
        last_depth = min(
            first_depth + max(ceil(log2(largest_bucket_bytes / max_bytes)), 0) + 3,
            _ADDRESS_BITS,
        )
        buckets = materialize_to_disk(
            _bucket_sizes(pending_rows, first_depth, last_depth).filter(
                F.col("n_bytes") > max_bytes
            )
        )
        results.append(buckets)
        deepest_splits = buckets.filter(f"split AND depth = {last_depth}")
        if largest_bucket_bytes := deepest_splits.agg(F.max("n_bytes")).first()[0]:
            bucketed_rows = pending_rows.withColumn(
                "bucket", _bucket(F.lit(last_depth))
            )
            pending_rows = materialize_to_disk(
                broadcast_or_salted_join(
                    bucketed_rows,
                    deepest_splits.select("bucket"),
                    ["bucket"],
                    "left_semi",
                    ["address"],
                )
            )
        first_depth = last_depth + 1
    return reduce(DataFrame.unionByName, results)


def write_shards(
    docs: DataFrame, output_path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write all rows to a new directory with one Parquet file per shard, and return a DataFrame that reads them back.

    The added ``shard`` column is ``b`` followed by the bucket's bits. Rows are sorted by address, which gives a
    deterministic shuffle. Each shard holds at most ``max_bytes`` of UTF-8 text, except that a text above the limit
    gets its own shard. Null texts count as zero bytes. Duplicates of a document share an address; if they alone exceed
    the limit, they are distributed across overflow shards with suffixed names. Other columns pass through, but an
    existing ``shard`` column is replaced. Empty input produces no shards.
    """
    with corpus_work(docs.sparkSession):
        oversized = oversized_buckets(docs, max_bytes)
        sharded_rows = _with_shards(docs, oversized, max_bytes)
        # Shard numbers are nearly consecutive, so each task gets about one shard regardless of the shard count.
        n_extra_shards = F.expr(
            f"sum(IF(split, 1, least(n_rows, n_bytes DIV {max_bytes}) - 1))"
        )
        n_partitions = 1 + (oversized.agg(n_extra_shards).first()[0] or 0)
        repartitioned = sharded_rows.repartitionById(
            n_partitions, F.pmod("number", F.lit(n_partitions)).cast("int")
        )
        rows = unpack_rows(
            repartitioned.sortWithinPartitions("shard", "address"), shard=F.col("shard")
        )
        rows.write.partitionBy("shard").parquet(output_path)
    return docs.sparkSession.read.schema(rows.schema).parquet(output_path)


def _bucket_sizes(rows: DataFrame, first_depth: int, last_depth: int) -> DataFrame:
    totals = [F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows")]
    leaf_buckets = (
        rows.withColumn("n_rows", F.lit(1))
        .groupBy(_bucket(F.lit(last_depth)).alias("cell"))
        .agg(
            *totals,
            F.min("address").alias("address"),
            F.max("address").alias("last_address"),
        )
    )
    return (
        leaf_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(first_depth), F.lit(last_depth)))
        )
        .groupBy(_bucket(F.col("depth")).alias("bucket"), "depth")
        .agg(*totals, F.expr("min(address) < max(last_address) AS split"))
    )


def _with_shards(docs: DataFrame, oversized: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each row to a shard. Its bucket depth is the number of its address prefixes that were split.

    The hash directory is a bitmap with one bit per bucket, so a million shards need only a few thousand rows. Depths
    at which every bucket was split need no lookup.
    """
    splits = oversized.filter("split")
    rows = docs.select(
        F.struct("*").alias("row"),
        _hash_address().alias("address"),
        F.lit(0).alias("depth"),
    )
    for depth, count in splits.groupBy("depth").count().collect():
        if count == 2**depth:
            rows = rows.withColumn("depth", F.col("depth") + 1)
            continue
        split_bitmap = (
            splits.filter(f"depth = {depth}")
            .groupBy(F.expr("bucket DIV 64 AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bucket % 64))) AS bits"))
        )
        rows = rows.withColumn("bucket", _bucket(F.lit(depth))).withColumn(
            "word", F.expr("bucket DIV 64")
        )
        rows = broadcast_or_salted_join(
            rows, split_bitmap, ["word"], "left", ["address"]
        ).selectExpr(
            "row",
            "address",
            "depth + coalesce(getbit(bits, int(bucket % 64)), 0) AS depth",
        )
    rows = rows.withColumn("bucket", _bucket(F.col("depth")))
    rows = rows.withColumns(
        {"shard": F.expr("'b' || substring(bin(bucket), 2)"), "number": F.col("bucket")}
    )
    overflow_buckets = oversized.filter("NOT split AND n_rows > 1").selectExpr(
        "bucket", "true AS overflows"
    )
    return (
        rows
        if overflow_buckets.isEmpty()
        else _split_overflow_shards(rows, overflow_buckets, max_bytes)
    )


def _split_overflow_shards(
    rows: DataFrame, overflow_buckets: DataFrame, max_bytes: int
) -> DataFrame:
    """Assign duplicates to overflow shards by row number within their bucket, independent of input partitioning."""
    rows = broadcast_or_salted_join(
        rows.withColumn("origin", F.spark_partition_id()),
        overflow_buckets,
        ["bucket"],
        "left",
        ["origin"],
    )
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    duplicates = (
        OrderedGroups(
            materialize_to_disk(rows.filter("overflows").withColumns(sort_keys)),
            ["bucket"],
            list(sort_keys),
        )
        .numbered()
        .rows
    )
    rows_per_shard = F.greatest(
        F.floor(max_bytes / _byte_length(F.col("row.text"))), F.lit(1)
    )
    overflow_rows = duplicates.withColumn(
        "shard",
        F.concat_ws("-", "shard", F.floor((F.col("position") - 1) / rows_per_shard)),
    )
    return (
        overflow_rows.withColumn("number", F.xxhash64("shard"))
        .select(rows.columns)
        .union(rows.filter("overflows IS NULL"))
    )


def _hash_address() -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _ADDRESS_BITS)
        + 2**_ADDRESS_BITS
    )


def _bucket(depth: Column) -> Column:
    return F.call_function("shiftright", F.col("address"), _ADDRESS_BITS - depth)


def _byte_length(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0))
