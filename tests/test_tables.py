from dataclasses import replace
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from holdfast.sources import files
from holdfast.sources.tables import (
    read_table,
    with_record_numbers,
    write_history,
    write_ordered,
    write_table,
)
from holdfast.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    resolve_checkpoint_dir,
    materialize,
    releasing_tables,
)
from tests.awkward import TEXTS
from tests.builders import day, create_df, parse_timestamp
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("name", ["table", "table.csv"])
def test_write_table_round_trips_and_overwrites(spark, tmp_path, name):
    texts = [*TEXTS, "\r", "\r\n", '"', '""', "\\", '\\"', ",", " ", "\t", "\0"]
    rows = [
        (
            text,
            parse_timestamp("2023-03-12 02:30:00.000001"),
            Decimal("0.10"),
            0.1 + 0.2,
            text,
        )
        for text in texts
    ]
    schema = (
        "first string, at timestamp_ntz, price decimal(9,2), share double, last string"
    )
    df = create_df(spark, schema, *rows, [None] * 5)
    write_table(df, f"{tmp_path}/new/{name}")
    assert collect_sorted_rows(
        write_table(df, f"{tmp_path}/new/{name}")
    ) == collect_sorted_rows(df)


def test_write_ordered_sorts_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_ordered(spark.range(500, 0, -1), f"{tmp_path}/ids.csv", "id")
    part_files = sorted((tmp_path / "ids.csv").glob("part-*"))
    assert len(part_files) > 1
    assert [
        int(line)
        for part_file in part_files
        for line in part_file.read_text().split()[1:]
    ] == list(range(1, 501))


def test_csv_history_is_sorted_by_snapshot_and_numbered_across_part_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    history_df = spark.range(500).selectExpr(
        "id", "add_months(DATE '2024-01-31', int(id % 7)) AS snapshot_date"
    )
    numbered_rows = (
        with_record_numbers(write_history(history_df, f"{tmp_path}/scores.csv"))
        .orderBy("record_no")
        .collect()
    )
    part_files = sorted((tmp_path / "scores.csv").glob("part-*"))
    records = [
        line.split(",")
        for part_file in part_files
        for line in part_file.read_text().split()[1:]
    ]
    assert len(part_files) > 1 and records == sorted(
        records, key=lambda record: record[1]
    )
    assert numbered_rows == [
        (int(key), day(snapshot), record_no)
        for record_no, (key, snapshot) in enumerate(records, 1)
    ]


def test_read_table_normalizes_external_csv_column_names_and_types(spark, tmp_path):
    (tmp_path / "labeled.csv").write_bytes(
        b"CustomerID,SnapshotDate,last_purchase,churn_label,total_revenue,Segment,RecencyDays\r\n"
        b"012.0,2024-01-31 00:00:00,2024-01-05 10:00:00.250000,1.0,oops,Lost,26\r\n"
    )
    assert read_table(spark, f"{tmp_path}/labeled.csv").first().asDict() == {
        "customer_id": "012",
        "snapshot_date": day("2024-01-31"),
        "last_purchase": parse_timestamp("2024-01-05 10:00:00.250"),
        "churn_label": 1,
        "total_revenue": None,
        "segment": "Lost",
        "rfm_recency_days": 26,
    }


def test_unrelated_files_are_never_overwritten(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    unrelated_file = tmp_path / "notes.csv"
    unrelated_file.write_text("keep me")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.csv"):
            write_table(spark.range(1), str(target))
    assert unrelated_file.read_text() == "keep me"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (materialized_path,) = materialize(
        spark.range(1, numPartitions=1), "ids"
    ).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in materialized_path


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(1), "kept")
    with releasing_tables(), Workspace(spark) as workspace:
        temp_files = (
            materialize(retained_df, "ids").inputFiles()
            + workspace.store(retained_df, "ids").inputFiles()
        )
        assert all(files.exists(spark, path) for path in temp_files)
    assert not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 1


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        resolve_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
