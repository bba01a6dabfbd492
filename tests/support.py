"""Helpers for building small tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anteroom import ContentTypes
from anteroom.operators.version_scan import ITERATION_ROWS_SETTING
from anteroom.scale.skew import GROUP_ROWS_SETTING
from anteroom.sources import schemas

SMALL_ROW_LIMITS_CONF = {GROUP_ROWS_SETTING: "16", ITERATION_ROWS_SETTING: "60"}


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def content_types(
    spark: SparkSession, inline_limit: int = 64, **type_configs: dict
) -> ContentTypes:
    rows = [
        {"item_type": name, "menu_order": index, "has_handler": False, **config}
        for index, (name, config) in enumerate(type_configs.items())
    ]
    return ContentTypes(table(spark, schemas.CONTENT_TYPES, rows), inline_limit)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts row reads across all subsequent jobs."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return (
        df.where(F.udf(count_read, "boolean", useArrow=False).asNondeterministic()()),
        read_counter,
    )


def rows_in(result: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only `columns` if given."""
    return Counter(
        map(_to_hashable, (result.select(*columns) if columns else result).collect())
    )


def to_multiset(rows) -> Counter:
    return Counter(map(_to_hashable, rows))


def run_sql(sql: str, folder: Path) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_path}')"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, folder: Path) -> None:
    columns, rows = run_sql(sql, folder)
    assert result.columns == columns
    actual = rows_in(result)
    expected = to_multiset(rows)
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if value != value else value
