"""Erase all content written by closed accounts from all of a site's tables in a single run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.jobs.versions import store_history
from anteroom.operators.stages import get_approved_versions
from anteroom.operators.tables import align_columns, union_tables
from anteroom.rules import KEY, VERSION_KEY
from anteroom.scale.lineage import materialize_to_disk, releases_scratch
from anteroom.scale.skew import broadcast_or_salted_join
from anteroom.sources import schemas
from anteroom.sources.outputs import Run, PartitionedTable

_COUNTS = (
    "submissions_removed",
    "versions_removed",
    "details_removed",
    "votes_removed",
    "live_fell_back",
    "live_withdrawn",
)


@releases_scratch
def erase_accounts(
    accounts: DataFrame,
    records: DataFrame,
    history: DataFrame,
    details: Mapping[str, DataFrame],
    votes: DataFrame,
    types: ContentTypes,
    folder: str | None,
) -> Run:
    """Write ``records``, ``history``, ``votes`` and each ``details`` table without the rows owned by ``accounts``.

    Deleting a version cascades to its subtype rows. Other users' replies, versions and votes are retained, nothing is
    renumbered, and ``stage`` and ``live`` fall back to the remaining versions. For each distinct non-null account,
    ``receipts`` counts the rows removed and the records whose live version it wrote, split by whether they fell back
    to an older version or no longer have a live one.
    """
    schemas.validate_schema(accounts, "user_id bigint", "accounts")
    schemas.validate_schema(records, f"{schemas.RECORDS}, author_id bigint", "records")
    schemas.validate_schema(history, f"{schemas.HISTORY}, author_id bigint", "history")
    schemas.validate_schema(votes, schemas.VOTES, "votes")
    for name, df in details.items():
        schemas.validate_schema(df, schemas.VERSION_KEYS, name)
    closed_accounts = materialize_to_disk(
        accounts.selectExpr("bigint(user_id) AS user_id").dropna().distinct()
    )

    def flag_for_erasure(df: DataFrame, user_col: str, id_cols: list[str]) -> DataFrame:
        owners = closed_accounts.selectExpr(
            f"user_id AS {user_col}", "user_id AS _closed"
        )
        return broadcast_or_salted_join(df, owners, [user_col], "left", id_cols)

    flagged_records = flag_for_erasure(records, "author_id", KEY)
    flagged_versions = flag_for_erasure(history, "author_id", VERSION_KEY)
    flagged_votes = flag_for_erasure(votes, "user_id", ["vote_id"])
    erased_versions = materialize_to_disk(
        flagged_versions.filter("_closed IS NOT NULL").select(*VERSION_KEY, "_closed")
    )
    flagged_details = {
        name: df.join(erased_versions, VERSION_KEY, "left")
        for name, df in details.items()
    }
    live_status = (
        get_approved_versions(flagged_versions, types)
        .groupBy(KEY)
        .agg(
            F.expr("max_by(_closed, version) AS _closed"),
            F.expr("bool_or(_closed IS NULL) AS survives"),
        )
    )
    erasure_events = [
        flagged_records.selectExpr("_closed", "'submissions_removed' AS loss"),
        erased_versions.selectExpr("_closed", "'versions_removed' AS loss"),
        *(
            df.selectExpr("_closed", "'details_removed' AS loss")
            for df in flagged_details.values()
        ),
        flagged_votes.select("_closed", "vote_id")
        .distinct()
        .selectExpr("_closed", "'votes_removed' AS loss"),
        live_status.selectExpr(
            "_closed", "IF(survives, 'live_fell_back', 'live_withdrawn') AS loss"
        ),
    ]
    return store_history(
        _drop_erased_rows(flagged_versions, history),
        types,
        folder,
        records=PartitionedTable(_drop_erased_rows(flagged_records, records)),
        votes=_drop_erased_rows(flagged_votes, votes),
        receipts=_build_erasure_report(closed_accounts, union_tables(erasure_events)),
        **{
            name: _drop_erased_rows(flagged_details[name], df)
            for name, df in details.items()
        },
    )


def _drop_erased_rows(flagged_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return align_columns(flagged_df.filter("_closed IS NULL"), original_df)


def _build_erasure_report(
    closed_accounts: DataFrame, erasure_events: DataFrame
) -> DataFrame:
    account_events = erasure_events.filter("_closed IS NOT NULL").withColumnRenamed(
        "_closed", "user_id"
    )
    counts = (F.expr(f"count_if(loss = '{name}') AS {name}") for name in _COUNTS)
    return (
        union_tables([account_events, closed_accounts]).groupBy("user_id").agg(*counts)
    )
