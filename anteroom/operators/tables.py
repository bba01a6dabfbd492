"""Align, union and upsert tables with arbitrary payload columns.

A change set for a keyed table contains full rows to upsert and keys to delete, distinguished by ``_deleted``.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.functions.text import quoted
from anteroom.rules import KEY, VERSION_KEY
from anteroom.scale.skew import broadcast_or_salted_join


def align_columns(
    df: DataFrame, reference: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the columns of ``reference`` in the same order, followed by ``extra_columns``."""
    return df.selectExpr(
        *map(quoted, dict.fromkeys([*reference.columns, *extra_columns]))
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def labelled(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named tables, prepending a ``label_column`` with the name of each row's source table."""
    return union_tables(
        table.select(F.lit(name).alias(label_column), "*")
        for name, table in tables.items()
    )


def filter_by_record_keys(df: DataFrame, records: DataFrame) -> DataFrame:
    """Filter a flat table or history to the keys in ``records``. Avoids shuffling it when there are few keys."""
    row_key = [column for column in VERSION_KEY if column in df.columns]
    return align_columns(
        broadcast_or_salted_join(
            df, records.select(KEY).distinct(), KEY, "left_semi", row_key
        ),
        df,
    )


def to_upsert_changes(df: DataFrame) -> DataFrame:
    """Return a change set that upserts every row."""
    return df.withColumn("_deleted", F.lit(False))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return target.join(updates, list(keys), "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to ``target``. Each key must appear at most once in ``changes``."""
    return align_columns(
        upsert(target, changes, keys).filter("_deleted IS NOT TRUE"), target
    )
