"""Tests for JSON ingestion: nested schema inference, document completeness and row ordering."""

import json
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import WEATHER_RESPONSES
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tillhouse.plans.ingestion import (
    epoch_sales_day_table,
    json_nested_inference,
    weather_api_ingest,
)
from tillhouse.plans.quality import event_log_typed_by_example
from tillhouse.sources.json_inference import (
    describe_paths,
    infer_schema,
    read_with_inferred_schema,
)
from tillhouse.sources.tables import get_latest_export_path

SOURCES_SQL = """
    SELECT folder, line FROM landing_lines WHERE folder IN ('sales_json', 'store_docs')
    UNION ALL SELECT 'weather', body FROM weather_responses WHERE status = 200
"""
TYPE_CHECKS = {
    "struct": lambda value: isinstance(value, dict),
    "array": lambda value: isinstance(value, list),
    "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
    "double": lambda value: type(value) in (int, float),
    "boolean": lambda value: isinstance(value, bool),
}


def try_parse_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def infer_field_paths(objects, prefix=""):
    values_by_field = defaultdict(list)
    for obj in objects:
        for name, value in obj.items():
            values_by_field[name].append(value)
    return [
        row
        for name, values in values_by_field.items()
        for row in infer_value_paths(prefix + name, values)
    ]


def infer_value_paths(path, values):
    values = [value for value in values if value is not None]
    data_type = next(
        (
            name
            for name, is_type in TYPE_CHECKS.items()
            if values and all(map(is_type, values))
        ),
        "string",
    )
    if data_type == "struct":
        return [
            (path, "struct" if any(values) else "string", len(values)),
            *infer_field_paths(values, f"{path}."),
        ]
    child_paths = (
        infer_value_paths(f"{path}[]", [x for value in values for x in value])
        if data_type == "array"
        else []
    )
    return [(path, data_type, len(values)), *child_paths]


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_inferred_paths_match_reference_implementation(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    docs_by_source = defaultdict(list)
    for source, text in collect_sorted_rows(run_sql(SOURCES_SQL, data_dir)):
        docs_by_source[source].append(try_parse_object(text) or {})
    expected = [
        (source, *row)
        for source, documents in docs_by_source.items()
        for row in infer_field_paths(documents)
    ]
    assert_rows(json_nested_inference(spark, data_dir), expected)


def test_inferred_schema_preserves_deeply_nested_and_unusually_named_fields(
    frame, database
):
    nested = {"end": 1.0}
    for _ in range(5):
        nested = {"in": [nested]}
    documents = [
        {
            "deep": nested,
            "cases": [{"a": 1}, {"A": "x"}],
            "mixed": 1,
            "grid": [[1], [], None],
            "a.b`": {},
        },
        {
            "Mixed": None,
            "mixed": {"k": [True]},
            "grid": [[2.5, None]],
            "cases": [None, {"a_2": False}],
        },
    ]
    lines_df = frame([(json.dumps(document),) for document in documents], "line string")
    stored_df = database.save("documents", read_with_inferred_schema(lines_df))
    assert_rows(describe_paths(stored_df), infer_field_paths(documents))
    assert_rows(
        stored_df.selectExpr("mixed", "cases[1].A_3"),
        [("1", "x"), ('{"k":[true]}', None)],
    )
    with pytest.raises(ValueError, match="max_paths"):
        infer_schema(lines_df, max_paths=3)


def test_new_example_replaces_typed_event_table_schema(spark, small_tables, database):
    event_log_typed_by_example(spark, small_tables, database)
    example = '{"flow_progress": {"status": "", "metrics": {"num_output_rows": 0.5}}, "id": true}'
    typed_df = event_log_typed_by_example(spark, small_tables, database, example)
    assert typed_df.dtypes[3:] == [
        ("status", "string"),
        ("num_output_rows", "double"),
        ("id_2", "boolean"),
    ]
    assert (
        database.tables() == ["typed_events"]
        and not typed_df.dropna(subset=["status", "num_output_rows"]).isEmpty()
    )


def test_weather_ingest_lands_full_responses_and_records_failures(
    spark, awkward_tables, database
):
    weather_api_ingest(spark, awkward_tables, database)
    lines_df = spark.read.text(
        get_latest_export_path(spark, database.path("landing/weather"))
    )
    landed_docs = [json.loads(line) for (line,) in lines_df.collect()]
    expected_docs, expected_failures = [], []
    for response_id, url, status, body, batch_no in WEATHER_RESPONSES:
        if status == 200 and try_parse_object(body) is not None:
            expected_docs.append(
                try_parse_object(body)
                | {"response_id": response_id, "batch_no": batch_no}
            )
        else:
            expected_failures.append((response_id, url, status))
    assert (
        sorted(landed_docs, key=lambda document: document["response_id"])
        == expected_docs
    )
    assert_rows(database.read("failed_responses").drop("outcome"), expected_failures)


def test_epoch_sales_are_sorted_by_day_across_files(spark, medium_tables, set_options):
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = sorted(
        Path(urlparse(file).path)
        for file in epoch_sales_day_table(spark, medium_tables).inputFiles()
    )
    days = [
        day or ""
        for file in files
        for day in pq.read_table(file, columns=["ts_date"])[0].to_pylist()
    ]
    assert len(files) > 1 and all(earlier <= later for earlier, later in pairwise(days))
