"""End-to-end CLI tests covering the load, monitor and query workflow."""

from pathlib import Path

import pytest

from ordermart.catalog import discover_jobs
from ordermart.cli import main
from tests.helpers import assert_same_rows
from tests.marketplace import make_single_order_export, write_csv_files


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    csv_dir = write_csv_files(
        base_dir / "csv", make_single_order_export(raw_sellers=[])
    )
    (base_dir / "csv" / "shops.txt").write_text(
        "id,zip,city,state\ns,2000,porto azul,RJ\n"
    )
    main(
        [
            "load",
            csv_dir,
            str(base_dir / "root"),
            "--strict",
            "--files",
            "raw_sellers=shops.txt",
        ]
    )
    return str(base_dir / "root")


@pytest.mark.parametrize(
    ("command", "arguments", "shown"),
    [
        ("report", ["average-ticket"], "|2024|3|12.00|"),
        ("report", ["top-categories"], "|1|books|12.00|"),
        ("monitor", ["--strict"], "|timeliness|ontime_pct|100.0|"),
        ("inspect", ["reconciliation"], "|o|12.00|12.00|0.00|match|"),
        ("inspect", ["constraints"], "|foreign_key|raw_orders.customer_id|0|"),
        ("history", [], "|fact_payment|1|0|0|0|1|0|"),
        ("rejects", [], "|times_rejected|"),
        ("replay", [], "|outcome|"),
        ("unused", [], "/report_archive|0|"),
        ("sql", ["SELECT seller_city FROM raw_sellers"], "|portoazul|"),
        ("audit", [], "|unique|fact_payment(payment_id)|0|"),
        ("compact", [], "|fact_order_item|1|12.00|"),
        (
            "sql",
            ["SELECT state FROM fact_order_item JOIN dim_seller USING (seller_sk)"],
            "|RJ|",
        ),
    ],
)
def test_commands_on_loaded_warehouse(root, capsys, command, arguments, shown):
    main([command, root, *arguments])
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_strict_monitor_fails_on_missed_targets(spark, output_dir, messy_dir):
    with pytest.raises(SystemExit, match="targets missed: .*price>0"):
        main(["monitor", output_dir, "--data-dir", messy_dir, "--strict"])


def test_save_option_writes_result_to_parquet(spark, root, output_dir):
    main(["report", root, "seller-revenue", "--save", output_dir])
    assert_same_rows(spark.read.parquet(output_dir), [("s", 12)])


def test_commands_on_data_directory(spark, empty_dir, output_dir, capsys):
    main(["job", empty_dir, "on_time_rate", "--output-dir", output_dir])
    assert Path(output_dir, "reports", "timeliness_ontime").is_dir()
    main(["update", empty_dir, output_dir])
    main(["stream", empty_dir, output_dir, "validity"])
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("ontime_pct", "retained", "below_target")
    )


@pytest.mark.parametrize("command", [["monitor"], ["inspect", "profile"], ["audit"]])
def test_invalid_root_fails_instead_of_returning_empty_result(
    spark, output_dir, command
):
    with pytest.raises(
        SystemExit, match="FileNotFoundError: no (export|warehouse) has been"
    ):
        main([command[0], output_dir, *command[1:]])


def test_unknown_table_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["load", "in", "out", "--files", "shops=x.csv"])
    assert "raw_sellers" in capsys.readouterr().err


def test_job_rejects_unsupported_directory_option(spark, empty_dir, output_dir):
    with pytest.raises(SystemExit, match="takes no warehouse_dir"):
        main(["job", empty_dir, "on_time_rate", "--warehouse-dir", output_dir])


def test_help_and_readme_document_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "seller_revenue\n    The revenue of every seller" in capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
