"""Tests for storage folders, the landing zone, CSV ingestion, exports and the catalog."""

import csv
import gzip
import io
import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tillhouse.plans.storage import sales_sample_table, table_file_detail
from tillhouse.retail.menus import publish_dinner_prices
from tillhouse.retail.warehouse import CsvExport, load_warehouse
from tillhouse.sources.catalog import Database
from tillhouse.sources.csv_lines import (
    Dialect,
    apply_types,
    infer_types,
    load_csv_folder,
    load_csv_once,
    get_loaded_files,
    parse_csv,
    read_lines,
    split_fields,
)
from tillhouse.sources.landing import land
from tillhouse.sources.storage import Folder
from tillhouse.sources.tables import (
    get_latest_export_path,
    export,
    overwrite_partitions,
)
from tillhouse.workspace import materialize, get_checkpoint_dir, make_unique_name

LINE_SCHEMA = "file_name string, line_no int, line string"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_marker_files_are_written_once(spark, tmp_path):
    folder = Folder(spark, tmp_path / "with space")
    folder.write_new_text("marker", "é")
    with pytest.raises(FileExistsError):
        folder.write_new_text("marker", "other")
    assert (folder.names(), folder.read_text("marker")) == (["marker"], "é")


def test_land_skips_existing_batches(spark, frame, tmp_path):
    df = frame([("a", 0), ("a", 0), ("b", 10), ("c", 2)], "value string, batch_no int")
    assert land(df.filter("batch_no = 0"), tmp_path, "batch_no") == [0]
    assert land(df, tmp_path, "batch_no") == [2, 10]
    assert_rows(
        spark.sql(f"SELECT value FROM json.`{tmp_path}`"),
        [("a",), ("a",), ("b",), ("c",)],
    )
    assert not list(tmp_path.glob("_staging*"))


@given(
    st.lists(
        st.lists(st.text("a é,;|'\"\\]^", max_size=6), min_size=2, max_size=4),
        min_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(frame, records):
    for dialect in (Dialect(), Dialect("|", "'")):
        buffer = io.StringIO()
        csv.writer(
            buffer, delimiter=dialect.delimiter, quotechar=dialect.quote
        ).writerows(records)
        lines_df = frame(
            [(line,) for line in buffer.getvalue().splitlines()], "line string"
        )
        assert_rows(
            lines_df.select(split_fields(col("line"), dialect)),
            [(record,) for record in records],
        )


def test_split_fields_handles_very_long_quoted_field(frame):
    lines_df = frame([('1,"' + 'a,""' * 50_000 + '"',)], "line string")
    assert_rows(
        lines_df.select(split_fields(col("line"), Dialect())),
        [(["1", 'a,"' * 50_000],)],
    )


def test_line_numbers_and_headers_are_preserved_across_file_splits(
    spark, tmp_path, set_options
):
    set_options(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.csv").write_text(
        "﻿n,twice\n" + "".join(f"{n},{2 * n}\n" for n in range(1, 500))
    )
    (tmp_path / "b.csv").write_text(
        "twice,n\r\n" + "".join(f"{2 * n},{n}\r\n" for n in range(1, 20))
    )
    records_df = parse_csv(read_lines(spark, str(tmp_path)), expected=["n"]).select(
        "line_no", "record.*"
    )
    assert_rows(
        records_df, [(n, str(n), str(2 * n)) for n in [*range(1, 500), *range(1, 20)]]
    )


def test_csv_load_renames_duplicate_headers_and_counts_skipped_lines(frame, database):
    lines = [
        ("f1", n, line)
        for n, line in enumerate(["pH,PH,pH", '1,"big" one,3', '"open,2,3', "few", ""])
    ]
    load_csv_once(database, "samples", frame(lines, LINE_SCHEMA))
    loaded_df = load_csv_once(
        database, "samples", frame([("f2", 0, "PH"), ("f2", 1, "5")], LINE_SCHEMA)
    )
    assert loaded_df.columns == ["pH", "PH_2", "pH_3"]
    assert_rows(loaded_df, [("1", '"big" one', "3"), (None, "5", None)])
    assert_rows(get_loaded_files(database, "samples"), [("f1", 1, 2), ("f2", 1, 0)])
    with pytest.raises(ValueError, match="max_columns"):
        parse_csv(frame(lines, LINE_SCHEMA), max_columns=2)


def test_incremental_load_does_not_reread_loaded_files(database, tmp_path):
    first_file = tmp_path / "it's first.csv.gz"
    first_file.write_bytes(gzip.compress(b"n\n1\n"))
    load_csv_folder(database, "numbers", str(tmp_path))
    # Corrupt the file so that any attempt to read it again fails.
    first_file.write_bytes(b"no longer gzip")
    (tmp_path / "second.csv").write_text("n\n2\n")
    for _ in range(2):
        assert_rows(
            load_csv_folder(database, "numbers", str(tmp_path)), [("1",), ("2",)]
        )


def test_schema_inference_matches_spark_on_well_formed_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "i,l,d,t,b,s\n007,1,1,2025-01-01 10:00:00,true,1\n,3000000000,2.5,,FALSE,x\n"
    )
    raw_df = parse_csv(read_lines(spark, str(tmp_path))).select("record.*")
    typed_df = apply_types(raw_df, infer_types(raw_df))
    expected_df = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
    assert typed_df.dtypes == expected_df.dtypes
    assert_rows(typed_df, collect_sorted_rows(expected_df))


def test_warehouse_load_is_idempotent_evolves_schema_and_keeps_files_on_reset(
    spark, frame, tmp_path
):
    name = make_unique_name("warehouse")

    def load(lines, reset=False):
        return load_warehouse(
            spark,
            name,
            tmp_path,
            {"facts": CsvExport(frame(lines, LINE_SCHEMA))},
            reset,
        ).read("facts")

    first_lines = [("f1", 0, "a"), ("f1", 1, "1")]
    second_lines = [("f2", 0, "b,a"), ("f2", 1, "x,2")]
    load(first_lines)
    load(first_lines + second_lines)
    before_reset_df = load(first_lines + second_lines)
    assert_rows(before_reset_df, [("f1", "1", None), ("f2", "2", "x")])
    assert_rows(load(first_lines, reset=True), [("f1", "1")])
    assert all(
        Path(urlparse(file).path).exists() for file in before_reset_df.inputFiles()
    )


def test_reset_rejects_database_with_managed_files(spark, tmp_path):
    name = make_unique_name("foreign")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    with pytest.raises(ValueError, match="could delete"):
        Database.open(spark, name, tmp_path, reset=True)


def test_database_path_supports_special_characters(spark, frame, tmp_path):
    root = tmp_path / "it's 100% é"
    database = Database.open(spark, make_unique_name("odd"), root)
    database.insert("a", frame([(1,)], "n int"))
    assert_rows(database.save("b", database.read("a")), [(1,)])
    assert [entry.name for entry in tmp_path.iterdir()] == [root.name]


def test_views_reflect_inserts_and_existing_objects_are_not_replaced(frame, database):
    database.save_if_absent("numbers", frame([(1,)], "n int"))
    database.save_if_absent("numbers", frame([(50,)], "n int"))
    database.create_view(
        "total", f"SELECT sum(n) AS n FROM {database.qualified('numbers')}"
    )
    database.create_view("total", "SELECT 0 AS n")
    database.insert("numbers", frame([(2,)], "n int"))
    assert_rows(database.read("total"), [(3,)])
    assert database.tables() == ["numbers", "total"]


def test_describe_returns_comments_and_table_properties(frame, database):
    database.save("notes", frame([(1, "a")], "n int, `odd name` string"))
    database.annotate(
        "notes", {"odd name": "it's \\ ${odd}"}, comment="Notes", quality="gold"
    )
    metadata_df = database.describe("notes")
    catalog, location = metadata_df.select("catalog_name", "location").first()
    assert (
        catalog == "spark_catalog"
        and database.spark.read.parquet(location).count() == 1
    )
    assert_rows(
        metadata_df.drop("catalog_name", "location"),
        [
            ("n", 0, "int", None, "Notes", "gold", 1),
            ("odd name", 1, "string", "it's \\ ${odd}", "Notes", "gold", 1),
        ],
    )


def test_export_replaces_previous_export_with_requested_file_count(spark, tmp_path):
    export(spark.range(100, 200), f"{tmp_path}/out", "json")
    exported_df = export(spark.range(60), f"{tmp_path}/out", "json", files=3)
    assert len(exported_df.inputFiles()) == 3
    assert_rows(exported_df, [(n,) for n in range(60)])


def test_export_preserves_unrelated_files_and_keeps_previous_export_on_failure(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileNotFoundError):
        get_latest_export_path(spark, str(tmp_path))
    first_df = export(spark.range(3), str(tmp_path), "parquet")
    export(first_df.filter("id > 0"), str(tmp_path), "parquet")
    with pytest.raises(Exception, match="broken source"):
        export(
            first_df.selectExpr("if(id = 2, raise_error('broken source'), id) AS id"),
            str(tmp_path),
            "parquet",
        )
    assert_rows(
        spark.read.parquet(get_latest_export_path(spark, str(tmp_path))), [(1,), (2,)]
    )
    assert (tmp_path / "notes.txt").read_text() == "not an export"


def test_overwrite_partitions_preserves_other_partitions(spark, frame, tmp_path):
    def write(rows):
        overwrite_partitions(
            frame(rows, "n int, store string"), f"{tmp_path}/out", "json", ["store"]
        )
        return spark.read.json(f"{tmp_path}/out", "n int, store string")

    original_files = write([(1, "007"), (2, "b")]).inputFiles()
    result_df = write([(3, "b")])
    assert_rows(result_df, [(1, "007"), (3, "b")])
    assert [
        Path(file).parent.name
        for file in set(original_files) & set(result_df.inputFiles())
    ] == ["store=007"]


def test_file_detail_matches_stored_files(spark, small_tables):
    detail_df = table_file_detail(spark, small_tables)
    files = [Path(urlparse(file).path) for file in detail_df.inputFiles()]
    expected = []
    for batch_no, row_count in collect_sorted_rows(
        run_sql("SELECT batch_no, count(*) FROM sale_feed GROUP BY 1", small_tables)
    ):
        sizes = [
            file.stat().st_size
            for file in files
            if file.parent.name == f"batch_no={batch_no}"
        ]
        expected.append((batch_no, row_count, len(sizes), sum(sizes), max(sizes)))
    assert_rows(detail_df, expected)


def test_sample_is_deterministic_and_uniform(spark, medium_tables):
    sample = collect_sorted_rows(sales_sample_table(spark, medium_tables))
    population = collect_sorted_rows(
        run_sql(
            "SELECT id, store_id, ts, state, batch_no FROM sale_feed", medium_tables
        )
    )
    assert sample == collect_sorted_rows(sales_sample_table(spark, medium_tables))
    assert Counter(sample) <= Counter(population)
    for key_func in (lambda row: "all", lambda row: row[1], lambda row: row[4]):
        sample_counts = Counter(map(key_func, sample))
        for group, size in Counter(map(key_func, population)).items():
            assert abs(sample_counts[group] - 0.05 * size) <= 1.1 * math.sqrt(size) + 3


def test_dinner_table_is_preserved_while_menu_and_prices_are_overwritten(
    frame, database
):
    schema = "recipe_id bigint, starter string, main string, dessert string"
    initial_rows = collect_sorted_rows(
        publish_dinner_prices(
            database, frame([(1, "a", "b ", "c"), (2, "a", None, "c")], schema), seed=42
        )
    )
    assert [row[:2] for row in initial_rows] == [(1, "a + b  + c"), (2, None)]
    assert_rows(
        publish_dinner_prices(
            database, frame([(1, "x", "y", "z"), (3, "x", "y", "z")], schema), seed=42
        ),
        initial_rows[:1],
    )
    assert_rows(database.read("menu").select("recipe_id"), [(1,), (3,)])
