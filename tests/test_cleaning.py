import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from holdfast.operators.cleaning import (
    clean_transactions,
    ledger,
    purchases,
    get_rejected_lines,
)
from holdfast.operators.uploads import (
    get_invalid_uploads,
    parse_uploads,
    validate_uploads,
)
from holdfast.sources.schema import MissingColumnsError, canonicalize_columns
from tests.builders import create_df, parse_timestamp
from tests.comparison import collect_sorted_rows

UPLOADS_SCHEMA = "upload_id long, received_at int, CustomerID string, SnapshotDate string, churn_probability string"


def test_keeps_valid_sales_including_duplicates(shop):
    totals = shop.agg(count("*"), count_distinct("invoice_no"), F.sum("total_price"))
    assert collect_sorted_rows(totals) == [(8, 6, 275.0)]
    assert collect_sorted_rows(shop.select("customer_id").distinct()) == [
        ("10",),
        ("2",),
        ("3",),
    ]


def test_rejected_lines_keep_source_columns_and_include_reason(shop_export):
    rejected = get_rejected_lines(shop_export)
    assert rejected.columns == [*shop_export.columns, "reason"]
    assert dict(collect_sorted_rows(rejected, "Invoice", "reason")) == {
        "C1007": "quantity_not_positive",
        "1008": "price_not_positive",
        "1009": "no_customer",
        "1010": "bad_date",
        "1011": "bad_quantity",
    }


def test_allows_missing_optional_columns_and_recomputes_total_price(shop_export):
    required_only_df = shop_export.drop("StockCode", "Description", "Country")
    cleaned = clean_transactions(required_only_df.withColumn("TotalPrice", lit(1)))
    assert cleaned.columns == [
        "invoice_date",
        "invoice_no",
        "customer_id",
        "quantity",
        "unit_price",
        "total_price",
    ]
    assert collect_sorted_rows(cleaned.agg(F.sum("total_price"))) == [(275.0,)]


def test_error_lists_all_missing_columns(shop_export):
    with pytest.raises(MissingColumnsError, match="customer_id, unit_price"):
        clean_transactions(shop_export.drop("Price", "Customer ID"))


def test_leftmost_column_alias_takes_precedence(spark):
    canonical_df = canonicalize_columns(
        create_df(spark, "` Unit Price ` int, Price int, `Till No.` int", (1, 2, 3))
    )
    assert canonical_df.first().asDict() == {"unit_price": 1, "till_no.": 3}


def test_nan_quantity_is_excluded_from_purchases_and_totals(spark):
    schema = "customer_id int, invoice_no int, invoice_date timestamp_ntz, quantity double, unit_price double"
    ts = parse_timestamp("2024-01-01")
    line_items = create_df(
        spark,
        schema,
        (1, 1, ts, float("nan"), 2.0),
        (1, 2, ts, 3.0, 2.0),
        (1, 3, ts, -1.0, 2.0),
    )
    assert collect_sorted_rows(purchases(line_items), "invoice_no") == [(2,)]
    assert collect_sorted_rows(
        ledger(line_items).agg(F.sum("total_price"), F.sum("quantity"))
    ) == [(4, 2.0)]


def test_invalid_upload_does_not_supersede_valid_upload(spark):
    uploads = create_df(
        spark,
        UPLOADS_SCHEMA,
        (1, 5, "7.0", "2024-01-31", "0.2"),
        (2, 5, " 7", "2024-01-31 10:00", "0.3"),
        (3, 4, "7", "2024-01-31", "0.4"),
        (4, 9, "7", "2024-01-31", "64%"),
    )
    statuses = dict(
        collect_sorted_rows(validate_uploads(uploads), "upload_id", "status")
    )
    assert statuses == {
        1: "superseded",
        2: "accepted",
        3: "superseded",
        4: "bad_probability",
    }
    assert collect_sorted_rows(get_invalid_uploads(uploads)) == [
        (4, 9, "7", "2024-01-31", "64%", "bad_probability")
    ]


def test_uploads_require_probability_column(spark):
    with pytest.raises(MissingColumnsError, match="churn_probability"):
        parse_uploads(create_df(spark, UPLOADS_SCHEMA).drop("churn_probability"))
