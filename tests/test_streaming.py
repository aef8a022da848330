import pyarrow.parquet as pq
import pytest

from holdfast.cli import main
from holdfast.kpis.sales import sales_kpis
from holdfast.operators.cleaning import clean_transactions, get_rejected_lines
from holdfast.operators.lifetime import compute_lifetime_features
from holdfast.queries import inputs
from holdfast.streaming import jobs, sources
from tests.builders import day, create_df, parse_timestamp
from tests.comparison import assert_same_rows, collect_sorted_rows


def _stream_in_two_runs(spark, source_path: str, tmp_path, *job_factories):
    """Run the jobs twice, adding half the rows each time. Row order is random, so many second-half rows arrive late."""
    table = pq.read_table(source_path)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_index, batch in enumerate(
        (table[: len(table) // 2], table[len(table) // 2 :])
    ):
        pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        streaming_jobs = [
            factory(spark, str(input_dir), f"{tmp_path}/{factory.__name__}")
            for factory in job_factories
        ]
        jobs.process_available_data(*streaming_jobs)
    return [job.read() for job in streaming_jobs]


def _append_purchases(spark, input_dir: str, *purchases: tuple[int, str]) -> None:
    rows = [
        (
            "a",
            "X",
            None,
            1,
            parse_timestamp(ts),
            1,
            customer_id,
            None,
            parse_timestamp(ts),
        )
        for customer_id, ts in purchases
    ]
    create_df(spark, sources.INVOICE_LINES_SCHEMA, *rows).coalesce(1).write.mode(
        "append"
    ).parquet(input_dir)


def test_clean_and_rejected_lines_are_appended_exactly_once(
    spark, awkward_tables, tmp_path
):
    raw_df = inputs.read_source(spark, awkward_tables, "raw_lines")
    clean_df, rejected_df = _stream_in_two_runs(
        spark,
        f"{awkward_tables}/raw_lines.parquet",
        tmp_path,
        jobs.transactions_job,
        jobs.quarantine_job,
    )
    assert_same_rows(clean_df.collect(), clean_transactions(raw_df).collect())
    assert_same_rows(rejected_df.collect(), get_rejected_lines(raw_df).collect())


def test_distinct_counts_match_batch_after_restart(spark, awkward_tables, tmp_path):
    purchases_df = inputs.sales(spark, awkward_tables)
    daily_df, totals_df = _stream_in_two_runs(
        spark,
        f"{awkward_tables}/invoice_lines.parquet",
        tmp_path,
        jobs.daily_sales_job,
        jobs.customer_totals_job,
    )
    batch_kpis_df = sales_kpis(purchases_df, ["sale_date", "country"])
    assert_same_rows(
        daily_df.drop("line_count").collect(), batch_kpis_df.drop("arpu").collect()
    )
    lifetime_df = compute_lifetime_features(purchases_df, "2030-01-01", "2030-01-01")
    assert_same_rows(
        totals_df.collect(), lifetime_df.select(*totals_df.columns).collect()
    )


def test_late_score_for_older_date_is_counted_but_does_not_overwrite_latest(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    batches = [
        [(1, parse_timestamp("2024-03-01"), "7.0", "2024-02-29", "0.8")],
        [
            (2, parse_timestamp("2024-03-02"), "7", "2024-01-31", "0.1"),
            (3, parse_timestamp("2024-04-01"), "7", "2024-03-31", "1.5"),
        ],
    ]
    for batch in batches:
        create_df(spark, sources.SCORE_UPLOADS_SCHEMA, *batch).write.mode(
            "append"
        ).parquet(input_dir)
        main(["stream", input_dir, f"{tmp_path}/job", "--keep", "current-risk"])
    job = jobs.current_risk_job(spark, input_dir, f"{tmp_path}/job")
    assert collect_sorted_rows(job.read()) == [
        ("7", day("2024-02-29"), 0.8, "High", 1, 2)
    ]


def test_lapses_are_retracted_by_late_data_and_added_as_event_time_advances(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    _append_purchases(
        spark, input_dir, (1, "2024-01-01"), (1, "2024-04-01"), (2, "2024-01-03")
    )
    job = jobs.lapses_job(spark, input_dir, f"{tmp_path}/job")
    assert job.read().isEmpty()
    jobs.process_available_data(job)
    assert collect_sorted_rows(job.read()) == [
        (1, day("2024-01-01"), day("2024-03-31"), day("2024-04-01"))
    ]

    _append_purchases(spark, input_dir, (1, "2024-03-31 23:00"), (3, "2024-04-02"))
    jobs.process_available_data(job)
    assert collect_sorted_rows(job.read()) == [
        (2, day("2024-01-03"), day("2024-04-02"), None)
    ]
