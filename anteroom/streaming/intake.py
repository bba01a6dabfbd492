"""Merge a stream of raw writes into the flat table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators import intake
from anteroom.operators.tables import to_upsert_changes, align_columns, union_tables
from anteroom.rules import KEY
from anteroom.scale.lineage import materialize_to_disk
from anteroom.sources import schemas
from anteroom.streaming.base import StreamJob, Writes


class IntakeStream(StreamJob):
    """Maintains the flat table and its queue sizes. Handles out-of-order and duplicate writes."""

    def __init__(self, records: DataFrame, types: ContentTypes, folder: str | None):
        super().__init__(records.sparkSession, folder)
        self._initial = schemas.validate_schema(
            records, schemas.WRITABLE_RECORDS, "records"
        )
        self._types = types
        with_lineage = intake.with_write_lineage(records)
        self._table = self._stored("records", KEY, with_lineage)
        self._sizes = self._stored(
            "queue_sizes",
            ["item_type", "state"],
            _sum_counts(self._counted(with_lineage, 1)),
            "0",
        )
        self._quarantine = self._stored(
            "quarantine",
            ["write_id"],
            f"{schemas.WRITES}, reason string",
            "write_id DIV 65536",
        )

    def records(self) -> DataFrame:
        """Return the flat table as of the last committed micro-batch."""
        return align_columns(self._table.read(), self._initial)

    def quarantine(self) -> DataFrame:
        """Return the invalid writes received so far, deduplicated."""
        return self._quarantine.read()

    def queue_sizes(self) -> DataFrame:
        """Return counts per type and state: total ``records``, and ``new_records`` inserted by the stream."""
        return self._sizes.read()

    def _process(self, batch: DataFrame) -> Writes:
        parsed = intake.parse_writes(batch)
        existing = self._table.read_records(parsed.filter("reason IS NULL"))
        merged = materialize_to_disk(intake.merge_writes(existing, parsed))
        counts = union_tables(
            [self.queue_sizes(), self._counted(existing, -1), self._counted(merged, 1)]
        )
        return {
            self._sizes: _sum_counts(counts).withColumn(
                "_deleted", F.expr("records = 0")
            ),
            self._table: to_upsert_changes(merged),
            self._quarantine: to_upsert_changes(intake.invalid_writes(parsed)),
        }

    def _counted(self, records: DataFrame, sign: int) -> DataFrame:
        return self._types.classify(records).selectExpr(
            "item_type",
            "state",
            f"{sign} AS records",
            f"nvl2(inserted_by, {sign}, 0) AS new_records",
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    agg_exprs = F.expr("sum(records) AS records"), F.expr(
        "sum(new_records) AS new_records"
    )
    return counts.groupBy("item_type", "state").agg(*agg_exprs)
