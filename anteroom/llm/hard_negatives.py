"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Rows are hash-partitioned into columnar blocks, and anchors into batches. Each (block, batch) tile is searched with a
vertical scan in a task of bounded size, and only its top k rows per score range reach the global ranking. Nothing is
broadcast or collected, and labels are not part of the partition key, so a dominant label does not cause skew.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from anteroom.llm.vectors import (
    as_matrix,
    block_work,
    filter_finite_embeddings,
    quantize,
)
from anteroom.llm.vertical_scan import MAX_SQUARED_NORM, ColumnBlock
from anteroom.scale.lineage import (
    materialize_to_disk,
    parked_and_counted,
    new_scratch_path,
)
from anteroom.scale.ordered import top_n_per_group

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "ids": pa.binary(),
        "labels": pa.binary(),
        "cell_type": pa.string(),
        "columns": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "partner_id", "partner_score", "vec_id", "score"], pa.int64()
    )
)
_TILE_KEY = ["block", "batch"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    scale: int = 256,
    block_rows: int = 16384,
) -> DataFrame:
    """Mine hard negatives for the rows matching ``is_anchor`` in a table of ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top ``positives`` other rows
    with the same label. Each is paired with the top ``negatives`` rows with a different label that score between
    ``min_percent`` and ``max_percent`` of its score: similar enough to be informative, but unlikely to be mislabelled.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive that scores below 0 has an empty score range and produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    deterministically by id. Short and empty vectors are zero-padded, and a quantized vector whose norm exceeds 2^26
    raises an error. Other columns are ignored, and empty input gives empty output. Each task holds about
    ``block_rows`` rows and as many anchors; this setting does not affect the result.
    """
    if (
        min(positives, negatives, scale, block_rows) < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "counts and scale must be positive, and 0 <= min_percent < max_percent <= 100"
        )
    spark = embeddings.sparkSession
    output_path = new_scratch_path(spark)
    with block_work(spark):
        rows, counts = parked_and_counted(
            _prepare_embeddings(embeddings, is_anchor, scale), "true", "is_anchor"
        )
        index = _BlockIndex(
            rows, *(max(1, ceil(count / block_rows)) for count in counts)
        )
        anchors = rows.where("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label", "vector"
        )

        full_range = _score_range(
            "0L", "0L", f"-{MAX_SQUARED_NORM}L", f"{MAX_SQUARED_NORM}L"
        )
        positive_matches = index.search(
            anchors.withColumn("windows", F.array(full_range)),
            positives,
            same_label=True,
        )
        negative_range = _score_range(
            "vec_id",
            "score",
            f"({min_percent} * score + 99) DIV 100",
            f"{max_percent} * score DIV 100",
        )
        score_ranges = (
            positive_matches.where("score >= 0")
            .groupBy("anchor_id")
            .agg(F.collect_list(negative_range).alias("windows"))
        )
        negative_matches = index.search(
            anchors.join(score_ranges, "anchor_id"), negatives, same_label=False
        )
        triplets = negative_matches.selectExpr(
            "anchor_id",
            "partner_id AS positive_id",
            "_rank AS rank",
            "vec_id AS negative_id",
            "partner_score AS positive_score",
            "score AS negative_score",
        )
        return materialize_to_disk(triplets, output_path)


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    valid_embeddings = filter_finite_embeddings(embeddings).where(
        "vec_id IS NOT NULL AND label IS NOT NULL"
    )
    row = F.struct(
        F.xxhash64("label").alias("label"),
        quantize("embedding", scale).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    packed = valid_embeddings.select(F.col("vec_id").cast("long"), row.alias("row"))
    return (
        packed.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _score_range(partner_id: str, partner_score: str, low: str, high: str) -> Column:
    """Build an inclusive score range, prefixed with the id and score of the row it was derived from."""
    return F.expr(f"array({partner_id}, {partner_score}, {low}, {high})")


class _BlockIndex:
    """A vector index that materializes all rows once as columnar blocks."""

    def __init__(self, rows: DataFrame, n_blocks: int, n_batches: int):
        self._n_blocks = n_blocks
        self._n_batches = n_batches
        bucketed = rows.select(
            _dealt("vec_id", n_blocks).alias("block"), "vec_id", "label", "vector"
        )
        self._blocks = materialize_to_disk(
            bucketed.groupBy("block").applyInArrow(
                _pack_block, from_arrow_schema(_BLOCK_SCHEMA)
            )
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows, numbered by ``_rank``, for each score range in an anchor's ``windows``.

        ``same_label`` selects whether rows must match or differ from the anchor's label. The anchor itself is excluded.
        """
        blocks = self._blocks.withColumn("batch", _explode_range(self._n_batches))
        batches = anchors.withColumn("batch", _dealt("anchor_id", self._n_batches))
        batches = batches.withColumn("block", _explode_range(self._n_blocks))
        # Tiles are small but expensive to search, so partitions must not be coalesced by size.
        shuffle_partitions = int(
            anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = min(self._n_blocks * self._n_batches, shuffle_partitions)
        blocks, batches = (
            df.repartition(n_tasks, *_TILE_KEY).groupBy(_TILE_KEY)
            for df in (blocks, batches)
        )
        candidates = blocks.cogroup(batches).applyInArrow(
            lambda block, batch: _search_tile(block, batch, k, same_label),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        return top_n_per_group(
            candidates, ["anchor_id", "partner_id"], [F.desc("score"), "vec_id"], k
        )


def _dealt(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets))


def _explode_range(stop: int) -> Column:
    return F.expr(f"explode(sequence(0L, {stop - 1}L))")


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block into one row, with vectors sorted by id and stored in the smallest integer type that fits."""
    rows = rows.sort_by("vec_id")
    vectors = as_matrix(rows["vector"].combine_chunks())
    if np.square(vectors, dtype=np.float64).sum(axis=1).max() > MAX_SQUARED_NORM:
        raise OverflowError(
            "a vector is too long for exact scores; choose a smaller scale"
        )
    dtype = np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0)))
    ids, labels = (rows[name].to_numpy().tobytes() for name in ("vec_id", "label"))
    columns = vectors.T.astype(dtype).tobytes()
    return pa.table(
        [rows["block"][:1], [ids], [labels], [dtype.str], [columns]],
        schema=_BLOCK_SCHEMA,
    )


def _search_tile(
    block: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> pa.Table:
    if not len(block) or not len(anchors):
        return _RESULT_SCHEMA.empty_table()
    return pa.table(
        list(
            np.hstack(
                list(_iter_anchor_results(block.to_pylist()[0], anchors, k, same_label))
            )
        ),
        schema=_RESULT_SCHEMA,
    )


def _iter_anchor_results(
    block: dict, anchors: pa.Table, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield one matrix per anchor, with a row for each column of ``_RESULT_SCHEMA``."""
    ids, labels = map(
        partial(np.frombuffer, dtype=np.int64), (block["ids"], block["labels"])
    )
    column_block = ColumnBlock(
        np.frombuffer(block["columns"], block["cell_type"]).reshape(-1, len(ids))
    )
    queries = as_matrix(anchors["vector"].combine_chunks())
    for anchor, query in zip(
        anchors.select(["anchor_id", "label", "windows"]).to_pylist(),
        queries,
        strict=True,
    ):
        partner_ids, partner_scores, min_scores, max_scores = np.array(
            anchor["windows"], np.int64
        ).T
        eligible = ((labels == anchor["label"]) == same_label) & (
            ids != anchor["anchor_id"]
        )
        range_indices, row_indices, scores = column_block.best_in_windows(
            query, eligible, min_scores, max_scores, k
        )
        anchor_ids = np.full(len(row_indices), anchor["anchor_id"])
        yield np.stack(
            [
                anchor_ids,
                partner_ids[range_indices],
                partner_scores[range_indices],
                ids[row_indices],
                scores,
            ]
        )
