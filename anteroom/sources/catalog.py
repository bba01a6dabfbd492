"""Catalog storage for large moderated tables, bucketed for the joins that update them."""

from pyspark.sql import DataFrame

from anteroom.rules import VERSION_KEY


def save_bucketed(df: DataFrame, name: str, num_buckets: int, path: str) -> DataFrame:
    """Save a flat or history table as a new catalog table, bucketed by its key columns, and return it.

    Joins that apply decisions, writes and edits then shuffle only the logs, not the table. History tables are
    also bucketed by version, so a record with many versions does not cause bucket skew.
    """
    keys = [column for column in VERSION_KEY if column in df.columns]
    df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys).sortBy(
        *keys
    ).saveAsTable(name, "parquet", path=path)
    return df.sparkSession.table(name)
