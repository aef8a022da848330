import pytest
from pyspark.sql.functions import month

from holdfast.operators.features import compute_customer_features
from holdfast.plans.incremental import DeliveryTable, FeatureStore, ScoreHistory
from tests.builders import day, create_df, parse_timestamp, sales
from tests.comparison import assert_same_rows, collect_sorted_rows


class TestFeatureStore:
    FIRST = [
        (1, "a", "2024-01-10", "X", 5),
        (2, "b", "2024-01-20", "X", 7),
        (2, "c", "2024-03-01", "Y", 1),
    ]
    LATE = [(1, "a", "2024-01-31 08:00", "Y", 2), (3, "d", "2024-03-05", "X", 9)]
    NEW = [(2, "e", "2024-04-30 12:00", "X", 4)]

    def test_incremental_loads_are_idempotent_and_match_full_rebuild(
        self, spark, tmp_path
    ):
        store = FeatureStore(spark, str(tmp_path))
        store.apply(sales(spark, *self.FIRST), "first")
        for _ in range(2):
            store.apply(sales(spark, *self.LATE), "late")
            changed_df = store.read("late").where("row_state != 'kept'")
            assert collect_sorted_rows(
                changed_df.select("customer_id", month("snapshot_date"), "row_state")
            ) == [
                (1, 2, "restated"),
                (1, 3, "restated"),
                (3, 3, "inserted"),
            ]
        store.apply(sales(spark), "nothing")
        store.apply(sales(spark, *self.NEW), "new")
        rebuilt_df = compute_customer_features(
            sales(spark, *self.FIRST, *self.LATE, *self.NEW)
        )
        assert_same_rows(
            store.read("new").drop("row_state").collect(), rebuilt_df.collect()
        )

    def test_rejects_path_traversal_in_load_id(self, spark, tmp_path):
        with pytest.raises(ValueError, match="load id"):
            FeatureStore(spark, str(tmp_path)).apply(sales(spark), "x/../../features")


def test_reads_latest_accepted_delivery_regardless_of_load_order(spark, tmp_path):
    header = "Invoice,Quantity,InvoiceDate,Price,CustomerID\n"
    deliveries = {
        1: ("north", header + "n1,1,2024-01-01,1,7\n" * 2),
        2: ("south", header + "s2,1,2024-01-01,1,7\n"),
        3: ("east", header + "e3,1,2024-01-01,1,7\n"),
        4: ("north", "Invoice,Quantity\nn4,1\n"),
        5: ("south", header + "s5,-1,2024-01-01,1,7\n"),
        6: ("east", header + "e6,1,2024-01-01,1,7\n"),
    }
    manifest_df = create_df(
        spark,
        "source_file string, file_name string, file_id long, received_at timestamp_ntz",
        *(
            (f"{file_id}.csv", name, file_id, parse_timestamp("2024-01-02"))
            for file_id, (name, _) in deliveries.items()
        ),
    )
    for file_id, (_, content) in deliveries.items():
        landing_dir = tmp_path / ("older" if file_id <= 3 else "newer")
        landing_dir.mkdir(exist_ok=True)
        (landing_dir / f"{file_id}.csv").write_text(content)

    table = DeliveryTable(spark, f"{tmp_path}/table")
    table.apply(f"{tmp_path}/older", manifest_df)
    assert collect_sorted_rows(
        table.apply(f"{tmp_path}/newer", manifest_df), "source_file"
    ) == [("4.csv",)]
    expected = [("east", "e6"), ("north", "n1"), ("north", "n1")]
    assert collect_sorted_rows(table.read(), "file_name", "invoice_no") == expected
    table.apply(f"{tmp_path}/older", manifest_df)
    assert collect_sorted_rows(table.read(), "file_name", "invoice_no") == expected


def test_score_merge_is_idempotent_and_ignores_stale_uploads(spark, tmp_path):
    def create_uploads_df(*rows):
        schema = "upload_id long, received_at timestamp_ntz, customer_id string, snapshot_date string, "
        upload_rows = [
            (
                upload_id,
                parse_timestamp(f"2024-02-{upload_id:02}"),
                customer_id,
                "2024-01-31",
                score,
            )
            for upload_id, customer_id, score in rows
        ]
        return create_df(spark, schema + "churn_probability string", *upload_rows)

    history = ScoreHistory(spark, str(tmp_path))
    initial_rows = [(1, day("2024-01-31"), 0.1), (2, day("2024-01-31"), 0.2)]
    history.create(
        create_df(
            spark,
            "customer_id long, snapshot_date date, churn_probability double",
            *initial_rows,
        )
    )
    uploads_df = create_uploads_df((5, "1.0", "0.9"), (6, "3", "0.5"), (7, "2", "high"))
    for batch_df in (uploads_df, uploads_df, create_uploads_df((4, "1", "0.3"))):
        history.merge(batch_df)
        assert collect_sorted_rows(history.read().drop("snapshot_date")) == [
            ("1", 0.9, "High", 5, "updated"),
            ("2", 0.2, "Low", None, "kept"),
            ("3", 0.5, "Medium", 6, "inserted"),
        ]
        assert collect_sorted_rows(
            history.quarantined(), "churn_probability", "reason"
        ) == [("high", "bad_probability")]
