import json
import shutil

import pytest

from shelfline import cli, schemas
from tests.building import edit
from tests.comparing import read_table_rows, collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its exit status and parsed JSON summary."""

    def run_command(command: str) -> tuple[int, dict]:
        status = cli.main(command.split())
        return status, json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_runs_end_to_end_from_raw_export_to_reports(
    spark, run, sample_dir, out
):
    raw_path = f"{sample_dir}/raw_catalog.parquet"
    rules_path = f"{sample_dir}/category_rules.parquet"
    _, cleaned = run(
        f"clean-catalog --raw {raw_path} --rules {rules_path} --output {out}/clean"
    )
    _, loaded = run(f"load-star-schema --catalog {out}/clean/csv --target {out}/star")
    _, published = run(
        f"publish-warehouse-files --star {out}/star --base {out}/warehouse"
    )
    assert (
        cleaned["audit"]["output_rows"]
        == loaded["fact_rows"]
        == published["flat_products"]
    )

    flat_path = f"{out}/warehouse/flat_products.tsv"
    run(
        f"refresh-reports --flat {flat_path} --output {out}/reports --names category_count oos_rate"
    )
    assert run(
        f"show-report --name category_count --reports {out}/reports --save-rows {out}/shown"
    ) == (0, {})
    assert (
        sum(row.total_products for row in spark.read.parquet(f"{out}/shown").collect())
        == loaded["fact_rows"]
    )


def test_warehouse_edits_propagate_to_reports(spark, make, run, tmp_path, out):
    make(
        schemas.CATALOG, {"source": "shop_a", "category": "Môi", "price": 50}
    ).write.parquet(f"{tmp_path}/catalog")
    edits = edit(1, "insert", source_id=1, category_id=1, brand_id=1, price=10), edit(
        2, "update", 2, price=90
    )
    make(schemas.ROW_EDIT, *edits).write.parquet(f"{tmp_path}/edits")
    run(f"load-star-schema --catalog {tmp_path}/catalog --target {out}/star")
    for job in ("insert-products", "insert-products", "update-products"):
        run(f"{job} --edits {tmp_path}/edits --warehouse {out}/star")
    run(f"publish-warehouse-files --star {out}/star --base {out}/files")
    run(
        f"run-report --name price_range --flat {out}/files/flat_products.tsv --output {out} --save-rows {out}/rows"
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/rows")) == [
        ("shop_a", "Môi", 50, 90, 70)
    ]


def test_job_refuses_to_overwrite_its_input(spark, odd_dir, tmp_path, capsys):
    star_dir = shutil.copytree(odd_dir, tmp_path / "kho hàng")
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "publish-warehouse-files",
                "--star",
                str(star_dir),
                "--base",
                f"file://{star_dir}/",
            ]
        )
    assert "is an input of this job" in capsys.readouterr().err
    assert len(read_table_rows(str(star_dir), "products")) == len(
        read_table_rows(odd_dir, "products")
    )


def test_missing_input_error_includes_path(run, out, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(f"load-star-schema --catalog {out}/nowhere --target {out}")
    assert f"no dataset at {out}/nowhere" in capsys.readouterr().err


def test_failed_backup_returns_nonzero_exit_status(run, sample_dir, out):
    datasets = f"shops={sample_dir}/sources.parquet gone={out}/gone"
    status, summary = run(f"backup-warehouse --datasets {datasets} --backup-root {out}")
    assert status == 1 and list(summary["failures"]) == ["gone"]


def test_predefined_query_prints_results(spark, sample_dir, capsys):
    assert (
        cli.main(
            ["query", "--name", "top_brands", "--data-dir", sample_dir, "--show", "2"]
        )
        == 0
    )
    assert "num_products" in capsys.readouterr().out
