"""Skewed key detection and salted joins.

Sampling only affects how rows are distributed across tasks. Every row is processed, and results do not depend on
which keys are sampled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.scale.lineage import materialize_to_disk, parked_and_counted

GROUP_ROWS_SETTING = "spark.anteroom.maxGroupRows"
DEFAULT_GROUP_ROWS = 50_000

BROADCAST_ROWS_SETTING = "spark.anteroom.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000

# Expected sample count for a group at the limit, high enough that a group twice that size is almost never missed.
_SAMPLES_PER_FULL_GROUP = 50
_MAX_SALTS = 2**16


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table of keys."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def estimate_group_sizes(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return ``_group`` (the keys as a struct) and its estimated ``_size`` for each group found in a sample."""
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / limit)
    sample_df = rows.select(F.struct(*keys).alias("_group")).sample(fraction, seed=0)
    return sample_df.groupBy("_group").agg(F.expr(f"count(*) / {fraction}D AS _size"))


class HeavyKeys:
    """Skewed keys whose estimated row count exceeds ``limit`` (default: the group row limit). Falsy if there are none.

    Detection reads only the key columns and shuffles only a sample. If there are too many heavy keys to
    broadcast, only the heaviest are salted in joins, since each remaining key holds a tiny fraction of the table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], limit: int | None = None):
        spark = rows.sparkSession
        limit = limit or get_max_group_rows(spark)
        max_keys = get_max_broadcast_rows(spark)
        heavy_keys_df = estimate_group_sizes(rows, keys, limit).filter(
            f"_size > {limit}"
        )
        self._keys = list(keys)
        self._all = self._salted = None
        if heavy_keys_df.isEmpty():
            return
        top_keys_df, (key_count,) = parked_and_counted(heavy_keys_df, "true")
        if key_count > max_keys:
            self._all = top_keys_df
            top_keys_df = materialize_to_disk(
                top_keys_df.orderBy(F.desc("_size")).limit(max_keys)
            )
        salt_count_sql = (
            f"int(least(ceil(4 * _size / {limit}), {_MAX_SALTS})) AS _salts"
        )
        self._salted = F.broadcast(top_keys_df.selectExpr("_group", salt_count_sql))

    def __bool__(self) -> bool:
        return self._salted is not None

    def split(
        self, rows: DataFrame, salt_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those with non-heavy keys and those with heavy keys."""
        if self._all is None:
            flagged_df = self._with_salts(rows).withColumnRenamed("_salts", "_heavy")
        else:
            flagged_df = self.join(
                rows, self._all.selectExpr("_group.*", "1 AS _heavy"), "left", salt_cols
            )
        return flagged_df.filter("_heavy IS NULL").drop("_heavy"), flagged_df.filter(
            "_heavy IS NOT NULL"
        ).drop("_heavy")

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that flags rows whose key is in the broadcast set of heaviest keys."""
        return (
            self._with_salts(rows)
            .withColumn(flag_col, F.expr("_salts IS NOT NULL"))
            .drop("_salts")
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with few rows per key, salting the heavy keys.

        For a right join, ``rows`` must be the DataFrame that was sampled.

        Rows with a heavy key are salted by a hash of ``salt_cols``, and only that key's lookup rows are replicated
        across the salts. Unlike a random salt, a hash keeps partitioning deterministic when a task is retried.
        """
        if self._salted is None:
            return rows.join(lookup_df, self._keys, how)
        salt = F.pmod(F.xxhash64(*salt_cols), F.expr("coalesce(_salts, 1)"))
        salted_df = self._with_salts(rows).withColumn("_salt", salt).drop("_salts")
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in self._keys)
        replicated_df = (
            self._with_salts(lookup_df)
            .withColumn("_salts", F.expr(f"IF({keys_not_null}, _salts, NULL)"))
            .withColumn(
                "_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
            )
        )
        joined_df = salted_df.withColumn("_dealt", F.lit(True)).join(
            replicated_df, [*self._keys, "_salt"], how
        )
        if how == "right":
            # A heavy key always has rows on the left, so drop lookup replicas whose salt matched none of them.
            joined_df = joined_df.filter("_dealt OR _salts IS NULL")
        return joined_df.drop("_salt", "_salts", "_dealt")

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        if self._salted is None:
            return rows.withColumn("_salts", F.expr("int(NULL)"))
        return (
            rows.withColumn("_group", F.struct(*self._keys))
            .join(self._salted, "_group", "left")
            .drop("_group")
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join a potentially skewed table to a lookup table with few rows per key. See ``HeavyKeys.join``."""
    return HeavyKeys(rows, keys).join(rows, lookup_df, how, salt_cols)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if its row count allows and a salted join otherwise."""
    lookup_df, (row_count,) = parked_and_counted(lookup_df, "true")
    if row_count <= get_max_broadcast_rows(rows.sparkSession):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(rows, lookup_df, keys, how, salt_cols)
