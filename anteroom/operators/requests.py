"""Parse commands from raw requests to the decision endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.functions.text import sql_list
from anteroom.rules import COMMANDS

MALFORMED_CONDITION = "status IN ('bad_shape', 'bad_id')"

# Up to 18 digits always fit in a 64-bit integer.
_NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Split each ``path`` into its four segments and add a ``status``. Supports streaming DataFrames.

    The format is ``item_type/id/expected_state/command``, up to the first ``?`` or ``&``. Nothing is trimmed,
    decoded or case-folded. The status is ``ok``, ``invalid_command``, ``bad_shape`` or ``bad_id``;
    the segments are null for the last two.
    """
    status = (
        F.when(
            F.expr("path IS NULL OR size(_parts) <> 4 OR array_contains(_parts, '')"),
            "bad_shape",
        )
        .when(~F.get("_parts", 1).rlike(_NUMERIC_ID_PATTERN), "bad_id")
        .when(
            F.expr(f"get(_parts, 3) NOT IN ({sql_list(COMMANDS)})"), "invalid_command"
        )
        .otherwise("ok")
    )
    return (
        requests.withColumn(
            "_parts",
            F.expr(
                "split(substring_index(substring_index(path, '?', 1), '&', 1), '/', 5)"
            ),
        )
        .withColumn("status", status)
        .withColumn("_parts", F.expr(f"IF({MALFORMED_CONDITION}, NULL, _parts)"))
        .selectExpr(
            "* EXCEPT (_parts)",
            "get(_parts, 0) AS item_type",
            "try_cast(get(_parts, 1) AS bigint) AS id",
            "get(_parts, 2) AS expected_state",
            "get(_parts, 3) AS command",
        )
    )
