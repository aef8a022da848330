import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.operators.cleaning import clean_transactions, get_rejected_lines
from holdfast.operators.features import compute_customer_features
from holdfast.plans.ingestion import ingest_landing, reconcile_landing
from holdfast.queries.intake import export_header_check
from holdfast.sources.exports import check_headers, read_export, read_landing_zone
from holdfast.sources.records import read_text_lines
from holdfast.sources.schema import MissingColumnsError
from holdfast.sources.tables import read_table
from tests import csv_model
from tests.builders import SAMPLE_EXPORT_CSV, create_df
from tests.comparison import assert_same_rows, collect_sorted_rows

HEADER = b"Invoice,Quantity,InvoiceDate,Price,CustomerID\n"


@pytest.fixture(scope="module")
def messy_files() -> dict[str, bytes]:
    rng = random.Random(3)
    files = {
        f"branch {i}+é.csv": csv_model.generate_messy_csv(rng, rng.randrange(40))
        for i in range(24)
    }
    files |= {
        name: HEADER + b"a,1,2024-01-05,3,9\n" for name in ("_north.csv", ".south.csv")
    }
    return {
        **files,
        "empty.csv": b"",
        "blank.csv": b"\r\n\n",
        "mark.csv": b"\xef\xbb\xbf",
    }


def _write_files(directory, files: dict[str, bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def _assert_matches_reference_parser(landing, files: dict[str, bytes]) -> None:
    assert_same_rows(
        landing.files.collect(),
        [
            (name, *csv_model.expected_landing_report(data))
            for name, data in files.items()
        ],
    )
    expected = [
        (name, *line)
        for name, data in files.items()
        for line in csv_model.expected_raw_lines(data)
    ]
    assert len(expected) > 100
    assert_same_rows(landing.lines.collect(), expected)


def test_parses_each_file_with_its_own_header(spark, tmp_path, messy_files):
    _assert_matches_reference_parser(
        read_landing_zone(spark, _write_files(tmp_path, messy_files)), messy_files
    )


@pytest.mark.parametrize("split_bytes", [7, 150])
def test_handles_arbitrary_input_splits_including_inside_quotes(
    spark, tmp_path, messy_files, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.files.maxPartitionNum": 8,
        }
    )
    landing_dir = _write_files(tmp_path, messy_files)
    assert (
        read_text_lines(spark, landing_dir)
        .agg(F.max("_metadata.file_block_start"))
        .first()[0]
        > 0
    )
    _assert_matches_reference_parser(read_landing_zone(spark, landing_dir), messy_files)


def test_parses_large_file_with_multiline_records(spark, tmp_path):
    header = b"Invoice,Description,Quantity,InvoiceDate,Price,CustomerID\n"
    files = {
        "long.csv": header
        + b"".join(b'%d,"one\ntwo\n%d",1\n' % (n, n) for n in range(25_000))
    }
    _assert_matches_reference_parser(
        read_landing_zone(spark, _write_files(tmp_path, files)), files
    )


def test_validates_headers_from_binary_column(spark, messy_files):
    report_df = check_headers(
        create_df(spark, "name string, file_bytes binary", *messy_files.items())
    )
    assert_same_rows(
        report_df.collect(),
        [
            (name, *csv_model.expected_header_report(data))
            for name, data in messy_files.items()
        ],
    )


def test_export_header_check_matches_reference_parser(spark, medium_tables):
    deliveries = pq.read_table(f"{medium_tables}/export_files.parquet").to_pylist()
    expected = [
        (
            row["file_id"],
            row["file_name"],
            *csv_model.expected_header_report(row["file_bytes"]),
        )
        for row in deliveries
    ]
    assert_same_rows(export_header_check(spark, medium_tables).collect(), expected)


def test_rejected_file_is_reported_without_blocking_valid_files(spark, tmp_path):
    files = {
        "good.csv": b"Invoice,Quantity,InvoiceDate,Price,CustomerID,TotalPrice\n1,2,2024-01-05,3.5,9.0,99\n",
        "bad.csv": b"Invoice,Quantity,InvoiceDate\n2,2,2024-01-05\n",
    }
    ingested_df = ingest_landing(
        spark,
        _write_files(tmp_path / "in", files),
        f"{tmp_path}/out",
        f"{tmp_path}/refused",
    )
    assert collect_sorted_rows(
        ingested_df, "source_file", "customer_id", "total_price", "country"
    ) == [("good.csv", "9", 7.0, None)]
    rejected_df = read_table(spark, f"{tmp_path}/refused")
    assert collect_sorted_rows(rejected_df, "source_file", "missing_required") == [
        ("bad.csv", "customer_id,unit_price")
    ]


def test_single_line_records_are_parsed_without_shuffle(spark, tmp_path, capsys):
    read_export(
        spark, _write_files(tmp_path, {"export.csv": SAMPLE_EXPORT_CSV.encode()})
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_reconciliation_covers_every_file_and_record(spark, tmp_path, as_if_huge):
    valid_line = b"a,2,2024-01-05,3.5,9\n"
    files = {
        "_north.csv": HEADER
        + valid_line * 2
        + b"b,-1,2024-01-05,1,9\r\nc,NA,2024-01-05,1,9\nd,1,never,1,9",
        "unclosed.csv": HEADER + valid_line + b'"' + valid_line * 100_000,
        "narrow.csv": b"Invoice\na\n",
        ".empty": b"",
    }
    reconciliation_df = reconcile_landing(
        spark,
        _write_files(tmp_path / "in", files),
        f"{tmp_path}/out",
        f"{tmp_path}/quarantine",
    )
    assert collect_sorted_rows(reconciliation_df) == [
        (".empty", "empty", 0, 0, 0, 0, 0.0),
        ("_north.csv", "loaded", 5, 2, 1, 2, 14.0),
        ("narrow.csv", "missing_columns", 1, 0, 0, 0, 0.0),
        ("unclosed.csv", "unclosed_quote", None, 0, 0, 0, 0.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        "source_file",
        "quantity",
        "reason",
    ) == [
        ("_north.csv", "-1", "quantity_not_positive"),
        ("_north.csv", "1", "bad_date"),
        ("_north.csv", "NA", "bad_quantity"),
    ]


class TestExport:
    @pytest.fixture(params=["in one piece", "in splits"])
    def export(self, request, spark, tmp_path, configure):
        if request.param == "in splits":
            configure(
                {
                    "spark.sql.files.maxPartitionBytes": 40,
                    "spark.sql.files.maxPartitionNum": 4,
                }
            )

        def write_and_read(*contents: bytes):
            return read_export(
                spark,
                _write_files(
                    tmp_path, {f"{i}.csv": data for i, data in enumerate(contents)}
                ),
            )

        return write_and_read

    def test_handles_quoting_and_invalid_utf8(self, export):
        # The descriptions are corrupted on purpose.
        content = (
            SAMPLE_EXPORT_CSV.encode()
            .replace(b"Lamp", b'"L\xffamp, ""tall""\nS\\M"')
            .replace(b"Mug", b'"BIG" MUG')
        )
        counts_df = (
            clean_transactions(export(b"\xef\xbb\xbf" + content))
            .groupBy("description")
            .count()
        )
        assert collect_sorted_rows(counts_df) == [
            ("BIG MUG", 3),
            ("Bowl", 3),
            ('Lamp, "tall"\nS\\M', 2),
        ]

    def test_preserves_rows_and_raw_text_with_mixed_line_endings(self, export):
        lines = "A\ufffd1,1,2024-01-05,3,9\nA1,1,2024-01-05,3,9\nA2,NA,2024-01-05,,9\n"
        raw_df = export(HEADER.replace(b"\n", b"\r\n") + lines.encode())
        assert collect_sorted_rows(raw_df, "invoice_no", "customer_id") == [
            ("A1", "9"),
            ("A2", "9"),
            ("A\ufffd1", "9"),
        ]
        assert collect_sorted_rows(get_rejected_lines(raw_df)) == [
            ("A2", "NA", "2024-01-05", None, "9", "bad_quantity")
        ]

    def test_missing_columns_are_omitted_so_each_line_counts_as_a_sku(self, export):
        raw_df = export(HEADER + b"a,1,2024-01-05,3,9\n" * 2 + b"b,1,2024-01-06,3,9\n")
        assert raw_df.columns == [
            "invoice_no",
            "quantity",
            "invoice_date",
            "unit_price",
            "customer_id",
        ]
        assert collect_sorted_rows(
            compute_customer_features(clean_transactions(raw_df)),
            "unique_skus",
            "avg_unique_skus",
        ) == [(3, 1.5)]

    def test_handles_per_file_headers_with_unnamed_and_duplicate_columns(self, export):
        second_file = b",Country,Invoice,Quantity,InvoiceDate,Price,price,CustomerID\r\n0,UK,b,2,2024-01-05,5,4,8\r\n"
        raw_df = export(HEADER + b"a,1,2024-01-05,3,9\n", second_file, b"")
        assert collect_sorted_rows(raw_df, "invoice_no", "unit_price", "country") == [
            ("a", "3", None),
            ("b", "5", "UK"),
        ]


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (HEADER.replace(b"Price", b"Cost"), MissingColumnsError, "unit_price"),
        (b"", MissingColumnsError, "no header"),
        (HEADER + b'a,"1\n', ValueError, "_export.csv ends inside a quoted field"),
    ],
)
def test_invalid_export_raises_descriptive_error(
    spark, tmp_path, content, error, message
):
    with pytest.raises(error, match=message):
        read_export(
            spark, _write_files(tmp_path, {"_export.csv": content}) + "/_export.csv"
        )
