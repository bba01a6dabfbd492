"""Per-type settings: thresholds, storage kind, menu order and whether notifications are enabled."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.functions.scores import state_column
from anteroom.rules import (
    DEFAULT_MODERATION_THRESHOLD,
    DEFAULT_SPAM_THRESHOLD,
    THRESHOLDS,
)
from anteroom.scale.skew import get_max_broadcast_rows
from anteroom.sources import schemas

INLINE_LIMIT = 64

_DEFAULTS = {
    "spam_threshold": DEFAULT_SPAM_THRESHOLD,
    "moderation_threshold": DEFAULT_MODERATION_THRESHOLD,
    "has_handler": False,
}


class ContentTypes:
    """A site's content type settings, applicable to any DataFrame with an ``item_type`` column.

    Null, NaN or 0 thresholds fall back to their defaults, as do all settings of an unconfigured type.
    Settings are not inherited from a parent type.

    Up to ``inline_limit`` types are inlined as literals in the query plan, so classifying rows needs no
    join and filters on storage kind are pushed down to the scan. A larger table is joined instead, and
    broadcast if its row count is within the broadcast limit.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        schemas.validate_schema(table, schemas.CONTENT_TYPES, "content types")
        self.table = table.withColumns(
            {
                name: F.expr(
                    f"coalesce(nullif(nanvl(double({name}), 0), 0), {_DEFAULTS[name]}D)"
                )
                for name in THRESHOLDS
            }
        )
        first_rows = self.table.take(inline_limit + 1)
        self._inlined = first_rows if len(first_rows) <= inline_limit else None
        if self._inlined is None and self.table.count() <= get_max_broadcast_rows(
            table.sparkSession
        ):
            self._joinable = F.broadcast(self.table)
        else:
            self._joinable = self.table
        self._lookups: dict[str, Column] = {}

    def attach(self, df: DataFrame, *settings: str) -> DataFrame:
        """Add the given settings of each row's type as columns. Defaults to both thresholds."""
        settings = settings or THRESHOLDS
        if self._inlined is not None:
            return df.withColumns({name: self._lookup(name) for name in settings})
        joined = df.drop(*settings).join(
            self._joinable.select("item_type", *settings), "item_type", "left"
        )
        return joined.withColumns(
            {name: F.coalesce(name, F.lit(_DEFAULTS.get(name))) for name in settings}
        )

    def classify(self, df: DataFrame, output_col: str = "state") -> DataFrame:
        """Add each row's moderation state, based on the thresholds of its type."""
        return self.attach(df).withColumn(output_col, state_column()).drop(*THRESHOLDS)

    def of_kind(self, df: DataFrame, kind: str) -> DataFrame:
        """Filter to rows whose type has the given storage kind, ``flat`` or ``versioned``."""
        if self._inlined is None:
            return df.join(
                self._joinable.filter(F.col("kind") == kind), "item_type", "left_semi"
            )
        return df.filter(self._has_kind(kind))

    def unversioned(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose type has no history: flat types, unconfigured types and types without a kind."""
        if self._inlined is None:
            return df.join(
                self._joinable.filter("kind = 'versioned'"), "item_type", "left_anti"
            )
        return df.filter(~self._has_kind("versioned"))

    def with_handler(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose type is configured with a handler."""
        if self._inlined is None:
            return df.join(
                self._joinable.filter("has_handler"), "item_type", "left_semi"
            )
        return df.filter(
            F.col("item_type").isin(
                [row.item_type for row in self._inlined if row.has_handler]
            )
        )

    def lowest(self, threshold: str) -> float:
        """Return a lower bound on the threshold across all types, for predicate pushdown."""
        rows = self._inlined
        if rows is None:
            rows = self.table.select(F.min(threshold).alias(threshold)).collect()
        return min([_DEFAULTS[threshold], *(row[threshold] for row in rows)])

    def _has_kind(self, kind: str) -> Column:
        return F.col("item_type").isin(
            [row.item_type for row in self._inlined if row.kind == kind]
        )

    def _lookup(self, setting: str) -> Column:
        if setting not in self._lookups:
            values_by_type = F.from_json(
                F.lit(
                    json.dumps({row.item_type: row[setting] for row in self._inlined})
                ),
                f"map<string, {self.table.schema[setting].dataType.simpleString()}>",
            )
            configured_value = F.try_element_at(values_by_type, "item_type")
            self._lookups[setting] = F.coalesce(
                configured_value, F.lit(_DEFAULTS.get(setting))
            )
        return self._lookups[setting]
