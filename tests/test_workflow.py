"""End-to-end tests for the workflow and the CLI."""

import re

import pytest

from tests.samples import SOURCE_HEADER, make_csv_line, write_lines
from tests.support import assert_same_rows
from tillwatch.cli import main
from tillwatch.operators.preparation import filter_split, split_by_number
from tillwatch.plans import inputs
from tillwatch.sources.csv_files import read_feed_files
from tillwatch.storage import list_names, shared_folder
from tillwatch.workflow import run_workflow


@pytest.fixture
def source(tmp_path) -> str:
    """Create a folder with a synthetic CSV: large payments are fraud, small ones are not, and one line is malformed."""
    lines = [
        make_csv_line(
            trans_num=f"t{n}", amt=900 if n % 5 == 0 else 9, is_fraud=int(n % 5 == 0)
        )
        for n in range(100)
    ]
    write_lines(tmp_path / "source" / "a.csv", [SOURCE_HEADER, *lines, "-- cut --"])
    return str(tmp_path / "source")


def test_rerun_with_different_file_counts_is_idempotent(
    spark, sample_dir, pretrained, tmp_path, capsys
):
    tables = [
        "cleaned",
        "prepared",
        "alerts",
        "reports/newest_alerts",
        "reports/model_comparison",
        "reports/summary",
    ]

    def collect_tables():
        return [spark.read.parquet(str(tmp_path / name)).collect() for name in tables]

    with inputs.source_folders(spark, sample_dir) as sources:
        run_workflow(spark, sources, str(tmp_path), n_files=5, files_per_step=3)
        first_run = collect_tables()
        main(["run", "--sources", *sources, "--output", str(tmp_path), "--files", "2"])

    for actual, expected in zip(collect_tables(), first_run):
        assert expected
        assert_same_rows(actual, expected)
    assert len(list((tmp_path / "test_files").rglob("*.csv"))) == 2
    assert {path.name for path in (tmp_path / "models").iterdir()} == set(pretrained)

    capsys.readouterr()
    main(["alerts", "--table", str(tmp_path / "alerts")])
    assert first_run[3][0].trans_num in capsys.readouterr().out


def test_ingest_train_and_score_as_separate_commands(spark, source, tmp_path, capsys):
    table, model, scores = (
        str(tmp_path / name) for name in ("table", "model", "scores")
    )

    main(["ingest", "--sources", source, "--output", table])
    main(
        [
            "train",
            "--table",
            table,
            "--model",
            model,
            "--candidate",
            "forest_small",
            "--balanced",
        ]
    )
    main(["score", "--table", table, "--model", model, "--output", scores])

    confusion_df = spark.read.parquet(scores).groupBy("is_fraud", "prediction").count()
    assert_same_rows(confusion_df.collect(), [(0, 0, 80), (1, 1, 20)])

    capsys.readouterr()
    main(["evaluate", "--table", table, "--model", model])
    assert re.search(r"tp +\| 20 ", capsys.readouterr().out)


def test_export_command_writes_test_split(spark, source, tmp_path):
    table = str(tmp_path / "table")
    export_dir = str(tmp_path / "files")
    main(["ingest", "--sources", source, "--output", table])

    main(["export", "--table", table, "--output", export_dir, "--files", "3"])

    test_df = filter_split(split_by_number(spark.read.parquet(table)), "test").drop(
        "side"
    )
    assert_same_rows(read_feed_files(spark, export_dir).collect(), test_df.collect())
    assert len(list((tmp_path / "files").glob("*.csv"))) == 3


def test_rejects_output_path_containing_input(spark, source, tmp_path):
    with pytest.raises(SystemExit, match="would be replaced"):
        main(["ingest", "--sources", source, "--output", f"file://{tmp_path}/other/.."])

    main(["ingest", "--sources", source, "--output", source[:-1]])

    assert spark.read.parquet(source[:-1]).count() == 100


def test_audit_command_locates_malformed_lines(spark, source, tmp_path):
    main(["audit", "--source", source, "--output", str(tmp_path / "audit")])

    (line,) = spark.read.parquet(str(tmp_path / "audit" / "malformed_lines")).collect()
    assert line.file_id.endswith("/a.csv") and (line.line_no, line.reason) == (
        102,
        "too_few_fields",
    )


def test_job_command_runs_a_job_by_name(spark, sample_dir, capsys):
    main(["job", "split_class_balance", "--data", sample_dir])

    assert "fraud_pct" in capsys.readouterr().out


def test_jobs_overwrite_outputs_and_clean_up_temp_tables(spark, odd_dir, tmp_path):
    initial_names = list_names(spark, shared_folder(spark))

    for name in ("prepare_training_sets", "prepare_training_sets", "roc_auc"):
        main(["job", name, "--data", odd_dir, "--keep-in", str(tmp_path)])

    (table,) = tmp_path.glob("*/*")
    assert table.name == "prepared"
    assert (
        spark.read.parquet(str(table)).count()
        == inputs.load_cleaned_history(spark, odd_dir).count()
    )
    new_names = set(list_names(spark, shared_folder(spark))) - set(initial_names)
    assert not [
        name
        for name in new_names
        if list_names(spark, f"{shared_folder(spark)}/{name}")
    ]
