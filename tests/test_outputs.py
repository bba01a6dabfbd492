import os

import pyarrow.parquet as pq
import pytest

from anteroom import Output
from anteroom.scale.lineage import (
    materialize_to_disk,
    scratch_scope,
    get_checkpoint_dir,
)
from anteroom.session import settings
from anteroom.sources.files import HadoopFileSystem
from anteroom.sources.outputs import PartitionedTable
from anteroom.streaming.tables import CHECKPOINT, StoredTable
from tests.support import to_multiset, rows_in, table


def test_read_returns_latest_committed_run_and_ignores_failed_runs(spark, tmp_path):
    output = Output(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    output.publish(numbers=spark.range(3))
    with pytest.raises(KeyboardInterrupt), output.new_run() as run:
        run.write(numbers=spark.range(100))
        raise KeyboardInterrupt
    assert output.read("numbers").count() == 3
    output.publish(numbers=spark.range(2))
    assert output.read("numbers").count() == 2


def test_interrupted_overwrite_preserves_previous_export(spark, tmp_path, monkeypatch):
    output = Output(spark, tmp_path)
    original_rename = HadoopFileSystem.rename
    output.export("latest", spark.range(3))

    def interrupt_after_backup(fs, source, target):
        original_rename(fs, source, target)
        if target.endswith("_displaced"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "rename", interrupt_after_backup)
        output.export("latest", spark.range(2))
    assert spark.read.parquet(f"{tmp_path}/latest").count() == 3
    output.export("latest", spark.range(2))
    assert (
        output.read("latest").count()
        == spark.read.parquet(f"{tmp_path}/latest").count()
        == 2
    )


def test_retried_append_adds_only_missing_rows(spark, tmp_path):
    output = Output(spark, tmp_path)
    output.append("log", spark.range(3), ["id"])
    # Simulate the staging files left by a job interrupted before its commit.
    spark.range(3, 5).write.parquet(str(tmp_path / "log/_temporary/0/task_0_m_0"))
    for _ in range(2):
        output.append("log", spark.range(6), ["id"])
    assert rows_in(output.read_all("id bigint", "log", "absent")) == rows_in(
        spark.range(6)
    )


def test_committed_run_cannot_be_overwritten(spark, tmp_path):
    output = Output(spark, tmp_path)
    output.publish(numbers=spark.range(3))
    with pytest.raises(FileExistsError), output.new_run(0) as run:
        run.write(numbers=spark.range(1))
    assert output.read("numbers").count() == 3


def test_output_defaults_to_checkpoint_dir(spark):
    assert Output(spark).folder.startswith(get_checkpoint_dir(spark))


def test_any_type_name_round_trips_as_a_partition_value(spark, tmp_path):
    path_safe = [
        "Comment",
        "comment",
        "blog-post",
        "007",
        "a/b=c",
        "a b",
        "é",
        "_other",
        "NULL",
        "x" * 200,
        "%" * 80,
    ]
    names = [*path_safe, "", "x" * 400, "%" * 90, "\0", "__HIVE_DEFAULT_PARTITION__"]
    df = table(
        spark, "item_type string, id int", [(name, i) for i, name in enumerate(names)]
    )
    run = Output(spark, tmp_path).publish(
        records=PartitionedTable(df), nothing=PartitionedTable(df.limit(0))
    )
    assert rows_in(run.read("records")) == rows_in(df)
    assert {"item_type=Comment", "item_type=blog-post"} < set(
        os.listdir(f"{run.folder}/records")
    )
    raw_df = spark.read.parquet(f"{run.folder}/records")
    assert raw_df.columns == ["id", "item_type"] and len(
        rows_in(raw_df, "item_type")
    ) == len(names)
    assert rows_in(raw_df.filter(f"id < {len(path_safe)}")) == to_multiset(
        enumerate(path_safe)
    )
    assert run.read("nothing").dtypes == df.dtypes and run.read("nothing").isEmpty()


def test_sorted_tables_are_ordered_across_files(spark, tmp_path):
    df = spark.range(999, -1, -1).selectExpr(
        "IF(id % 2 = 0, 'even', 'odd') AS parity", "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        Output(spark, tmp_path).publish(
            numbers=PartitionedTable(df, "parity", sorted_by="id")
        )
    files = sorted(tmp_path.glob("run-*/numbers/parity=odd/*.parquet"))
    assert len(files) > 1
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == list(range(1, 1000, 2))


def commit_batch(output_dir, batch_id: int) -> None:
    """Mark a micro-batch as committed in the checkpoint's commit log, as Spark does."""
    (output_dir / CHECKPOINT / "commits").mkdir(parents=True, exist_ok=True)
    (output_dir / CHECKPOINT / "commits" / str(batch_id)).touch()


def test_stored_table_reads_only_committed_batches_and_prunes_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("anteroom.streaming.tables.BATCHES_PER_ROLLUP", 2)
    expected = {-1: "initial", 2: "initial", -300: "initial"}
    initial = table(spark, "id int, text string", list(expected.items()))
    stored = StoredTable(Output(spark, tmp_path), "notes", ["id"], initial, ranges="id")
    stored.store_initial()
    for batch_id, (row_id, text) in enumerate(
        [(3, "a"), (2, None), (3, None), (4, "b"), (2, "c"), (4, "d")]
    ):
        stored.add(
            table(
                spark,
                "id int, text string, _deleted boolean",
                [(row_id, text, text is None)],
            ),
            batch_id,
        )
        assert rows_in(stored.read()) == to_multiset(
            row for row in expected.items() if row[1]
        )
        commit_batch(tmp_path, batch_id)
        expected[row_id] = text
    assert rows_in(stored.around(initial)) == to_multiset(
        [(-1, "initial"), (2, "c"), (-300, "initial")]
    )
    scanned_dirs = {
        file.split("/")[-2]
        for file in stored.around(initial.filter("id = 2")).inputFiles()
    }
    assert scanned_dirs == {"key_range=0", "batches=0-3", "batches=4-5"}
    assert stored.around(initial.limit(0)).isEmpty()


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark):
    outer_df = materialize_to_disk(spark.range(2))
    with scratch_scope(spark):
        files = materialize_to_disk(spark.range(3)).inputFiles()
    assert (
        outer_df.count() == 2
        and files
        and not any(map(HadoopFileSystem(spark, files[0]).exists, files))
    )


def test_single_pass_writes_multiple_tables_including_empty_ones(spark, tmp_path):
    with Output(spark, tmp_path / "with, comma").new_run() as run:
        run.write_divided(
            spark.range(4).selectExpr("id", "IF(id = 0, 'a', 'b') AS target"),
            "target",
            ["a", "b", "c"],
        )
    tables = {
        name: Output(spark, tmp_path / "with, comma").read(name) for name in "abc"
    }
    assert {name: df.count() for name, df in tables.items()} == {"a": 1, "b": 3, "c": 0}
    assert all(df.columns == ["id"] for df in tables.values())
