"""Tests for secure views and lineage. All names and addresses are synthetic."""

import hashlib
import random

import pytest

from tests.comparison import assert_rows
from tillhouse.governance import access
from tillhouse.operators import graph
from tillhouse.retail.customers import CUSTOMER_SCHEMA
from tillhouse.sources.versioned import VersionedTable

GRANT_SCHEMA = (
    "grantee string, action_type string, object_type string, object_key string"
)
PERMISSION_SCHEMA = "analyst_email string, country_filter string, gdpr_filter bigint"


@pytest.fixture
def customers(frame, database):
    rows = [
        (index, None, "Ann", None, country, "", "1 Lane", None, None)
        for index, country in enumerate(["FR", "USA"])
    ]
    database.insert("customers", frame(rows, CUSTOMER_SCHEMA))
    return database.qualified("customers")


def test_group_view_filters_rows_by_current_user_membership(frame, database, customers):
    def get_visible_countries(user):
        return sorted(
            row.country for row in access.read_as(database, "by_group", user).collect()
        )

    database.insert(
        "grants", frame([("o'hara", "MEMBER", "GROUP", "ANALYST_FR")], GRANT_SCHEMA)
    )
    access.create_group_view(
        database, "by_group", customers, database.qualified("grants")
    )
    assert (get_visible_countries("o'hara"), get_visible_countries("stranger")) == (
        ["FR"],
        [],
    )
    assert database.read("by_group").isEmpty()
    database.insert(
        "grants", frame([("o'hara", "MEMBER", "GROUP", "ANALYST_USA")], GRANT_SCHEMA)
    )
    assert get_visible_countries("o'hara") == ["FR", "USA"]


@pytest.mark.parametrize(
    "salt, digest",
    [
        (None, hashlib.sha1),
        ("SELECT 'pepper'", lambda text: hashlib.sha256(b"pepper" + text)),
    ],
)
def test_masked_view_reflects_permission_updates(
    spark, frame, database, customers, salt, digest
):
    def read_masked_view(user):
        return access.read_as(database, "masked", user).select(
            "country", *access.PII_COLUMNS
        )

    permissions = VersionedTable(spark, database.path("permissions"))
    permissions.insert(frame([("kim", "FR", 1)], PERMISSION_SCHEMA), add_columns=True)
    permissions.shallow_clone(database, "permissions")
    access.create_masked_view(
        database, "masked", customers, database.qualified("permissions"), salt
    )
    assert_rows(
        read_masked_view("kim"),
        [("FR", digest(b"Ann").hexdigest(), None, digest(b"").hexdigest())],
    )
    assert_rows(read_masked_view("stranger"), [])

    permissions.update({"country_filter": "'USA'", "gdpr_filter": "0"})
    permissions.shallow_clone(database, "permissions")
    assert_rows(read_masked_view("kim"), [("USA", "Ann", None, "")])


def test_new_session_reads_view_as_current_user_and_sees_permission_updates(
    spark, frame, database, customers
):
    new_session = spark.newSession()
    user = new_session.sql("SELECT current_user()").first()[0]
    database.insert(
        "permissions", frame([(user, "FR", 0), ("kim", "FR", 0)], PERMISSION_SCHEMA)
    )
    access.create_masked_view(
        database,
        "masked",
        customers,
        access.parquet_source_sql(spark, database.path("permissions")),
    )
    assert_rows(
        new_session.table(database.qualified("masked")).select("country"), [("FR",)]
    )
    access.reassign_analyst(database, "permissions", user, "USA", is_masked=False)
    assert_rows(
        new_session.table(database.qualified("masked")).select("country"), [("USA",)]
    )
    assert_rows(access.read_as(database, "masked", "kim").select("country"), [("FR",)])


def breadth_first_search(edges, origins):
    for origin in origins:
        visited = {origin}
        frontier = {origin}
        hops = 0
        while frontier:
            frontier = {
                target for source, target in edges if source in frontier
            } - visited
            visited = visited | frontier
            hops = hops + 1
            yield from ((origin, node, hops) for node in frontier)


def check_reachable(frame, edges, origins):
    result_df = graph.reachable(
        frame(edges, "source int, target int"),
        frame([(x,) for x in origins], "origin int"),
    )
    assert_rows(result_df, breadth_first_search(edges, origins))


@pytest.mark.parametrize("small_bytes", [graph.SMALL_LINKS_BYTES, 0])
def test_reachable_finds_shortest_paths_in_cyclic_graph(
    frame, monkeypatch, small_bytes
):
    monkeypatch.setattr(graph, "SMALL_LINKS_BYTES", small_bytes)
    rng = random.Random(1)
    check_reachable(
        frame,
        [(rng.randrange(60), rng.randrange(60)) for _ in range(100)],
        range(0, 70, 3),
    )


def test_reachable_fully_traverses_long_chain(frame):
    check_reachable(
        frame,
        [*((node, node + 1) for node in range(130)), (130, 0), (20, 31), (90, 40)],
        [0, 77],
    )


def test_reachable_skips_path_doubling_when_too_expensive(frame, monkeypatch):
    monkeypatch.setattr(graph, "LONG_WALK_HOPS", 0)
    monkeypatch.setattr(graph, "ALWAYS_AFFORDABLE_LINKS", 0)
    monkeypatch.delattr(graph, "_doubled")
    hub_edges = [
        *((node, 0) for node in range(100, 200)),
        *((0, node) for node in range(200, 300)),
    ]
    check_reachable(
        frame, [*hub_edges, *((node, node + 1) for node in range(9))], [100]
    )
