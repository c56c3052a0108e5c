"""Tests for the command-line interface."""

import json
from os.path import relpath

from tillhouse.__main__ import main
from tillhouse.plans.index import all_jobs


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_job_output(spark, small_tables, tmp_path):
    main(["run", "country_sales", small_tables, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").columns == [
        "country_code",
        "number_of_sales",
    ]


def test_refresh_accepts_relative_paths_and_nested_json(spark, tmp_path, capsys):
    # Synthetic sale whose loyalty number (customer_id) has the wrong type.
    sale = {
        "id": "a",
        "store_id": "AVR01",
        "ts": "2025-01-01 10:00:00",
        "sale_items": [{"cost": 5}],
        "customer_id": "x",
    }
    for source, document in {"sales": sale, "stores": {"id": "AVR01"}}.items():
        (tmp_path / "in" / source).mkdir(parents=True)
        (tmp_path / "in" / source / "first.json").write_text(json.dumps(document))
    main(
        [
            "refresh",
            relpath(tmp_path / "in"),
            relpath(tmp_path / "out"),
            "--database",
            "from_command_line",
        ]
    )
    assert "AUS" in capsys.readouterr().out
    assert (
        spark.table("from_command_line.daily_sales_and_weather")
        .first()
        .total_daily_cost
        == 5
    )
