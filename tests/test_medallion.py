"""Tests for the bronze-to-gold medallion refresh and the workflow that orchestrates it."""

import json

import pytest
from pyspark.sql.functions import raise_error

from tests.awkward_tables import SALE_FEED, STORE_LOCATIONS
from tests.comparison import assert_rows, assert_same_rows, run_sql
from tillhouse.operators.quality import extract_rule_results
from tillhouse.plans import analytics_sql, quality_sql, streams_sql
from tillhouse.plans.refresh import REPORT_TIME
from tillhouse.retail import marts, sales, silver, workflow
from tillhouse.retail.medallion import MedallionPipeline
from tillhouse.retail.workflow import (
    AlreadyRunningError,
    Feeds,
    exclusive_run,
    ingest,
    run_workflow,
)
from tillhouse.sources.storage import Folder
from tillhouse.sources.tables import load_table
from tillhouse.workspace import make_unique_name

TABLE_SQL = {
    "silver_sales": streams_sql.SILVER_SALES_STREAM,
    "silver_sales_items": streams_sql.SILVER_SALE_ITEMS_STREAM,
    "silver_products": streams_sql.SILVER_PRODUCTS_HISTORY_STREAM,
    "silver_weather": streams_sql.SILVER_WEATHER_STREAM,
    "country_sales": analytics_sql.COUNTRY_SALES,
    "daily_sales_and_weather": analytics_sql.DAILY_SALES_AND_WEATHER,
}


@pytest.fixture
def feeds(spark, awkward_tables):
    table_names = (
        "sale_feed",
        "store_locations",
        "product_changes",
        "weather_responses",
    )
    return Feeds(*[load_table(spark, awkward_tables, name) for name in table_names])


@pytest.fixture
def places(tmp_path):
    return f"{tmp_path}/landing", f"{tmp_path}/output", make_unique_name("retail")


def test_incremental_and_full_refresh_produce_same_tables(
    spark, feeds, places, awkward_tables, tmp_path
):
    def refresh_and_verify(pipeline):
        database = pipeline.refresh()
        for table, sql in TABLE_SQL.items():
            stored_df = database.read(table).drop("source_file", "_rescued_data")
            if table == "silver_sales":
                sql = f"SELECT * REPLACE (customer_id::VARCHAR AS customer_id) FROM ({sql})"
            assert_same_rows(stored_df.toArrow(), run_sql(sql, awkward_tables))
        counts = (
            extract_rule_results(pipeline.event_log())
            .groupBy("name")
            .sum("passed_records", "failed_records")
        )
        assert_rows(
            counts,
            zip(
                *run_sql(quality_sql.EXPECTATION_COUNTS, awkward_tables)
                .drop("dataset")
                .to_pydict()
                .values()
            ),
        )
        assert database.read("bronze_sales").count() == len(SALE_FEED) + 4
        return set(database.read("bronze_sales").inputFiles())

    ingest(feeds.up_to(1), places[0])
    initial_db = MedallionPipeline(spark, *places).refresh()
    layers = sorted(
        initial_db.properties(table)["quality"]
        for table in initial_db.tables()
        if not table.endswith("_changes")
    )
    assert layers == ["bronze"] * 4 + ["gold"] * 2 + ["silver"] * 8
    initial_files = set(initial_db.read("bronze_sales").inputFiles())

    ingest(feeds, places[0])
    # Simulate truncated uploads.
    sale_json = '{"id":"cut","ts":"2025-03-25 12:00:00","store_id":"AVR01","sale_items":[{"id":"mango"}]}'
    (tmp_path / "landing/sales/broken.json").write_text(
        "".join(f"{sale_json[:-n]}\n" for n in (1, 3, 6, 33))
    )
    incremental_files = refresh_and_verify(MedallionPipeline(spark, *places))
    assert initial_files < incremental_files
    assert incremental_files.isdisjoint(
        refresh_and_verify(MedallionPipeline(spark, *places, full_refresh=True))
    )


def test_ingest_is_retried_once_without_duplicating_rows(
    spark, feeds, places, awkward_tables, monkeypatch
):
    def fail_after_partial_ingest(all_feeds, landing_path):
        monkeypatch.undo()
        ingest(all_feeds.up_to(0), landing_path)
        raise OSError("simulated outage")

    monkeypatch.setattr(workflow, "ingest", fail_after_partial_ingest)
    report_df = run_workflow(feeds, *places, REPORT_TIME, store_id="NKO01")
    expected = run_sql(
        f"FROM ({analytics_sql.RECENT_SALES_COUNT}) WHERE store_id = 'NKO01'",
        awkward_tables,
    )
    assert_same_rows(report_df.toArrow(), expected)
    assert spark.table(f"{places[2]}.bronze_sales").count() == len(SALE_FEED)
    assert spark.table(f"{places[2]}.silver_stores").count() == len(STORE_LOCATIONS)


def test_stored_sales_are_upserted_without_staging_copy(feeds, tmp_path, monkeypatch):
    def spy_fold(*args):
        written_dirs.extend(
            path.relative_to(tmp_path).parts[1] for path in tmp_path.rglob("*.parquet")
        )
        return original_fold(*args)

    flow = silver.sales_flow(sales.clean_sales(feeds.sales), str(tmp_path))
    written_dirs, original_fold = [], flow.table.fold
    monkeypatch.setattr(flow.table, "fold", spy_fold)
    flow.take(flow.source, 0)
    assert set(written_dirs) == {"rejected"}
    assert (
        flow.read_rejected().count()
        == flow.source.filter(f"NOT ({sales.IS_VALID_SALE})").count()
    )
    assert_same_rows(
        flow.read().select("id", "ts").toArrow(),
        sales.get_latest_sales(feeds.sales, "ts").toArrow(),
    )


def test_downstream_tasks_do_not_run_when_retries_are_exhausted(
    spark, feeds, places, monkeypatch
):
    attempts = []

    def fail_ingest(*args):
        attempts.append(args)
        raise OSError("simulated outage")

    monkeypatch.setattr(workflow, "ingest", fail_ingest)
    with pytest.raises(OSError):
        run_workflow(feeds, *places, REPORT_TIME)
    assert len(attempts) == 2
    assert not spark.catalog.databaseExists(places[2])


def test_landing_files_are_gzip_compressed(spark, feeds, tmp_path):
    ingest(feeds, str(tmp_path))
    for source in ("sales", "products", "weather"):
        assert {path.suffix for path in tmp_path.glob(f"{source}/*/part-*")} == {".gz"}
    landed_df = spark.read.json(
        f"{tmp_path}/sales", feeds.sales.schema, recursiveFileLookup=True
    )
    assert_same_rows(landed_df.toArrow(), feeds.sales.toArrow())


def test_run_lock_blocks_concurrent_runs_and_does_not_expire(spark, feeds, places):
    Folder(spark, f"{places[1]}/runs").write_new_text(
        "1.started", "2020-01-01T00:00:00+00:00"
    )
    with pytest.raises(AlreadyRunningError):
        run_workflow(feeds, *places, REPORT_TIME)
    with exclusive_run(spark, places[1], take_over=True), pytest.raises(
        AlreadyRunningError
    ):
        run_workflow(feeds, *places, REPORT_TIME)
    with exclusive_run(spark, places[1]):
        pass


def make_single_sale_medallion(spark, folder, database, store_id, **fields):
    """Write a synthetic sale and its store to the landing zone and return a pipeline that reads them."""
    sale = {"id": "a", "ts": "2025-01-01 10:00:00", "store_id": store_id, **fields}
    for source, document in {
        "sales": sale,
        "stores": {"id": store_id, "floor": 2},
    }.items():
        (folder / "landing" / source).mkdir(parents=True)
        (folder / "landing" / source / "first.json").write_text(json.dumps(document))
    return MedallionPipeline(spark, f"{folder}/landing", f"{folder}/output", database)


def test_pipelines_sharing_database_name_build_gold_from_their_own_data(
    spark, tmp_path
):
    db_name = make_unique_name("retail")
    for store_id, country in (("AVR01", "AUS"), ("NKO01", "NZL")):
        database = make_single_sale_medallion(
            spark, tmp_path / store_id, db_name, store_id
        ).refresh_country_sales()
        assert_rows(database.read("country_sales"), [(country, 1)])
        assert_rows(database.read("silver_stores").select("id"), [(store_id,)])


def test_bronze_rescues_drifted_fields_and_failed_refresh_preserves_gold(
    spark, tmp_path, monkeypatch
):
    drifted_fields = {
        "customer_id": "77",
        "STATE": "COMPLETED",
        "voucher": "V1",
        "till": {"number": 4},
    }
    pipeline = make_single_sale_medallion(
        spark, tmp_path, make_unique_name("retail"), "AVR01", **drifted_fields
    )
    database = pipeline.refresh_sales()
    assert_rows(
        database.read("silver_sales").select("customer_id", "order_state"),
        [("77", "COMPLETED")],
    )
    rescued = [
        json.loads(database.read(f"bronze_{source}").first()._rescued_data)
        for source in ("sales", "stores")
    ]
    assert rescued == [
        {"STATE": "COMPLETED", "voucher": "V1", "till": '{"number":4}'},
        {"floor": "2"},
    ]

    failing_col = raise_error("simulated failure").cast("int").alias("number_of_sales")
    monkeypatch.setattr(
        marts, "country_sales", lambda sales_df, stores_df: sales_df.select(failing_col)
    )
    with pytest.raises(Exception, match="simulated failure"):
        pipeline.refresh_sales()
    assert_rows(database.read("country_sales"), [("AUS", 1)])
