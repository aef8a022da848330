import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import avg

from holdfast.cli import main
from holdfast.plans.batch import OUTPUTS, REPORT_FILE, BatchSettings, run_batch
from holdfast.plans.kpi_tables import publish_kpis
from holdfast.plans.report_model import DIMENSION_KEYS, FACT_DATES, check_report_model
from holdfast.sources.schema import SNAPSHOT_KEY, MissingColumnsError
from holdfast.sources.tables import read_table
from tests.builders import SAMPLE_EXPORT_CSV, generate_churn_export
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("export") / "export.csv"
    path.write_text(generate_churn_export())
    return str(path)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("batch")


@pytest.fixture(scope="module")
def batch(spark, export, folder):
    return run_batch(spark, export, str(folder))


@pytest.fixture
def copied_run(batch, folder, tmp_path) -> Path:
    return shutil.copytree(folder, tmp_path / "run")


def test_history_tables_share_keys_and_extracts_contain_latest_snapshot(batch, folder):
    keys = {
        name: collect_sorted_rows(table, *SNAPSHOT_KEY)
        for name, table in batch.tables.items()
        if name != "transactions"
    }
    assert (
        keys["features"]
        == keys["labeled"]
        == keys["segments"]
        == keys["scores"]
        == keys["actions"]
    )
    assert len(set(keys["features"])) == len(keys["features"])
    latest_date = max(snapshot for _, snapshot in keys["scores"])
    assert (
        keys["latest_scores"]
        == keys["latest_actions"]
        == [key for key in keys["scores"] if key[1] == latest_date]
    )
    assert len(keys["ops_targets"]) == 18 and set(keys["ops_targets"]) <= set(
        keys["latest_scores"]
    )
    assert "logistic" in (folder / REPORT_FILE).read_text()


def test_model_scores_churned_customers_higher(batch):
    mean_by_label = dict(
        batch.tables["scores"]
        .groupBy("churn_label")
        .agg(avg("churn_probability"))
        .collect()
    )
    assert mean_by_label[1] > mean_by_label[0] + 0.2


def test_resume_reuses_completed_stages_and_reruns_uncommitted_stage(
    spark, export, batch, folder, tmp_path
):
    def ignore_actions_success_marker(parent: str, _names: list[str]) -> list[str]:
        return ["_SUCCESS"] if Path(parent).name == "actions" else []

    run_dir = shutil.copytree(
        folder, tmp_path / "run", ignore=ignore_actions_success_marker
    )
    feature_files = sorted((run_dir / "features").iterdir())
    resumed = run_batch(spark, export, str(run_dir), resume=True)
    assert resumed.reused == OUTPUTS[:5]
    assert sorted((run_dir / "features").iterdir()) == feature_files
    assert collect_sorted_rows(
        resumed.inventory().drop("reused")
    ) == collect_sorted_rows(batch.inventory().drop("reused"))


def test_resume_ignores_stale_tables_from_previous_run(
    spark, export, batch, copied_run
):
    run_batch(spark, export, str(copied_run), stop_after="transactions")
    resumed = run_batch(
        spark, export, str(copied_run), resume=True, stop_after="features"
    )
    assert resumed.reused == ("transactions",)
    assert all(
        table.count() == batch.tables[name].count()
        for name, table in resumed.tables.items()
    )


def test_resume_recomputes_when_settings_change(spark, export, copied_run):
    settings = BatchSettings(window_days=30)
    assert (
        run_batch(
            spark,
            export,
            str(copied_run),
            settings,
            resume=True,
            stop_after="transactions",
        ).reused
        == ()
    )


def test_resume_recomputes_when_export_changes(spark, tmp_path):
    export = tmp_path / "export.csv"
    folder = f"{tmp_path}/run"
    for content in (SAMPLE_EXPORT_CSV, SAMPLE_EXPORT_CSV.replace("Lamp", "Vase")):
        export.write_text(content)
        result = run_batch(
            spark, str(export), folder, resume=True, stop_after="transactions"
        )
    assert (
        result.reused == ()
        and result.tables["transactions"].where("description = 'Vase'").count() == 2
    )


def test_batch_stops_on_first_failure(spark, tmp_path):
    (tmp_path / "export.csv").write_text(SAMPLE_EXPORT_CSV.replace("Quantity", "Units"))
    with pytest.raises(MissingColumnsError, match="quantity"):
        run_batch(spark, f"{tmp_path}/export.csv", f"{tmp_path}/run")
    assert not [path for path in (tmp_path / "run").iterdir() if path.is_dir()]


def test_kpi_tables_match_batch_and_skip_missing_columns(spark, batch, tmp_path):
    kpis = publish_kpis(
        spark,
        *(batch.tables[name] for name in ("transactions", "scores", "actions")),
        str(tmp_path),
    )
    assert "top_products" in kpis and "top_countries" not in kpis
    assert not [name for name, table in kpis.items() if table.isEmpty()]
    summary = kpis["executive_summary"].first()
    risk = kpis["risk_kpis"].first()
    assert summary.order_count == batch.tables["transactions"].count()
    assert (risk.scored_customers, risk.revenue_at_risk) == (
        120,
        summary.revenue_at_risk,
    )


def test_cli_commands_on_csv_tables_match_batch_output(
    spark, export, batch, tmp_path, caplog
):
    script = """
        clean {export} {out}/transactions.csv
        features {out}/transactions.csv {out}/features.csv --lookback-days 365
        labels {out}/transactions.csv {out}/features.csv {out}/labeled.csv --active-by
        segments {out}/transactions.csv {out}/segments.csv --start 2000-01-01
        train {out}/labeled.csv {out}/report.txt --model-folder {out}/model
        apply {out}/model {out}/labeled.csv {out}/scores.csv --segments {out}/segments.csv
        actions {out}/scores.csv {out}/actions.csv
        report-model {out}/transactions.csv {out}/scores.csv {out}/star
        targets {out}/scores.csv {out}/targets.csv
        customers {out}/transactions.csv {out}/scores.csv {out}/pages --customers {out}/targets.csv
    """
    for line in script.strip().splitlines():
        main([arg.format(export=export, out=tmp_path) for arg in line.split()])
    assert (
        f"row_count={batch.tables['features'].count()}, customer_count=120"
        in caplog.text
    )

    columns = (
        *SNAPSHOT_KEY,
        "churn_label",
        "total_orders",
        "segment",
        "rfm_score",
        "value_tier",
        "dynamic_threshold",
    )
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/actions.csv"), *columns
    ) == collect_sorted_rows(batch.tables["actions"], *columns)
    targets = collect_sorted_rows(batch.tables["ops_targets"], "customer_id")
    for page in ("profile", "story", "revenue_trend", "products"):
        assert (
            collect_sorted_rows(
                read_table(spark, f"{tmp_path}/pages/{page}")
                .select("customer_id")
                .distinct()
            )
            == targets
        )

    star_schema = {
        name: read_table(spark, f"{tmp_path}/star/{name}")
        for name in (*DIMENSION_KEYS, *FACT_DATES)
    }
    with pytest.raises(ValueError, match="dim_product holds the key"):
        check_report_model(
            star_schema
            | {
                "dim_product": star_schema["dim_product"].union(
                    star_schema["dim_product"]
                )
            }
        )
