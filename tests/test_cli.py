from pathlib import Path

import pytest

from tallyhouse.catalog import ENTRY_POINTS
from tallyhouse.cli import main
from tallyhouse.plans.sales.queries import delayed_orders
from tallyhouse.sources.stored import StoredTable
from tests.awkward_tables import write_tables


def test_all_entry_points_are_listed_in_help_and_docs(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for listing in (capsys.readouterr().out, jobs_doc):
        assert [name for name in ENTRY_POINTS if name not in listing] == []


def test_query_accepts_parameters_as_cli_options(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "query",
                "top_customers",
                "--data",
                small_dir,
                "--n",
                "3",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


def test_sales_report_saves_three_outputs(spark, small_dir, tmp_path):
    main(
        [
            "sales-report",
            "--data",
            small_dir,
            "--threshold-days",
            "10",
            "--save",
            str(tmp_path),
        ]
    )
    output_names = sorted(path.name for path in tmp_path.iterdir())
    assert output_names == ["delayed_orders", "revenue_by_category", "top_customers"]
    n_delayed = spark.read.parquet(str(tmp_path / "delayed_orders")).count()
    assert n_delayed == delayed_orders(spark, small_dir, 10).count()


def test_rows_are_limited_only_when_preview_is_requested(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["sales-report", "--data", small_dir])
    assert "--save --preview is required" in capsys.readouterr().err
    main(["query", "delayed_orders", "--data", small_dir, "--preview", "2"])
    assert capsys.readouterr().out.count("DELAYED") == 2


def test_compaction_runs_as_standalone_job(spark, frame, tmp_path, capsys):
    table = StoredTable(
        spark, str(tmp_path), "key int, note string", ("key",), ("note",)
    )
    for rows in ([(1, "a"), (2, "a")], [(2, "b")]):
        table.merge(frame(table.schema, rows))
    assert main(["compact", "--data", table.path]) == 0
    assert len(capsys.readouterr().out.split()) == 2
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_exit_code_indicates_whether_daily_run_is_complete(spark, tmp_path, capsys):
    # Synthetic responses: one complete run and one that stopped after fetching the "today" side.
    fetches = [
        ("2024-01-08", "today"),
        ("2024-01-08", "yesterday"),
        ("2024-01-09", "today"),
    ]
    rows = [
        (n, 1, day, side, 1, day, 200, "{}") for n, (day, side) in enumerate(fetches)
    ]
    data_dir = write_tables(tmp_path / "data", {"rate_responses": rows})
    command = [
        "currency-report",
        "--data",
        data_dir,
        "--output-dir",
        str(tmp_path / "out"),
    ]

    assert (
        main(
            [
                *command,
                "--run-date",
                "2024-01-08",
                "--print-feed",
                "1",
                "--pegs",
                "EUR=2",
            ]
        )
        == 0
    )
    assert "EUR             2.0000" in capsys.readouterr().out
    assert main([*command, "--run-date", "2024-01-09"]) == 1
