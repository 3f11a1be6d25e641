"""Tests for warehouse builds and refreshes: output tables, quarantined rows and crash recovery."""

from decimal import Decimal

import pytest

from orderloom import schemas
from orderloom.errors import KeyViolationError
from orderloom.modeling import (
    feed,
    locations,
    normalized,
    products,
    refresh,
    star,
    surrogate,
)
from orderloom.modeling.keys import ForeignKey, PrimaryKey, UniqueKey, enforce_keys
from orderloom.modeling.normalized import Warehouse
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import copy_tables, read_table
from tests.helpers import (
    SimulatedCrash,
    line,
    make_message,
    collect_sorted_rows,
    table,
    watched_writes,
    write_tables,
)

WAREHOUSE_TABLES = (normalized.FACT, *normalized.DIMENSIONS)


def collect_tables(namespace):
    return {name: collect_sorted_rows(namespace.read(name)) for name in namespace}


def assert_sequential_ids(df, id_column):
    assert sorted(row[id_column] for row in df.collect()) == list(
        range(1, df.count() + 1)
    )


def test_location_dimensions_resolve_duplicate_city_names_differently(spark):
    texas = {
        "city": "Paris",
        "state": "Texas",
        "country": "United States",
        "continent": "America",
    }
    france = {
        "city": "Paris",
        "state": "Ile-de-France",
        "country": "France",
        "continent": "Europe",
    }
    sales_df = table(
        spark,
        [line(2, **france), line(1, **texas), line(3, **{**france, "city": "PARÍS"})],
    )
    assert ("Paris", "Texas", "United States", "Europe") in collect_sorted_rows(
        locations.aggregate_cities_by_max(sales_df)
    )
    assert tuple(texas.values()) in collect_sorted_rows(
        locations.get_first_location_per_city(sales_df)
    )
    assert collect_sorted_rows(locations.deduplicate_cities_by_collation(sales_df)) == [
        (*texas.values(), 2, 3)
    ]
    assert locations.build_location_dimension(sales_df).count() == 3


@pytest.mark.parametrize(
    ("dimension", "other_value"),
    [
        (products.named_products, {"product_name": "Table"}),
        (products.single_parent_sub_categories, {"category": "Garden"}),
        (locations.numbered_regions, {"continent": "Europe"}),
    ],
)
def test_strict_dimensions_reject_conflicts_but_allow_nulls(
    spark, dimension, other_value
):
    assert (
        dimension(
            table(spark, [line(1), line(2, **dict.fromkeys(other_value))]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(KeyViolationError):
        dimension(table(spark, [line(1), line(2, **other_value)]), strict=True)


def test_key_violations_prevent_publishing_draft(spark, target):
    keys = [
        PrimaryKey("child", "id"),
        UniqueKey("child", ("ref",)),
        ForeignKey("child", "ref", "parent", "id"),
    ]
    with pytest.raises(KeyViolationError) as exc_info, Namespace(
        spark, target
    ).draft() as draft:
        draft.replace("parent", spark.range(2))
        draft.replace(
            "child", spark.sql("VALUES (1, 1L), (2, NULL), (3, NULL) AS child(id, ref)")
        )
        enforce_keys(draft, keys)
        draft.replace(
            "child", spark.sql("VALUES (1, 5L), (NULL, 5L) AS child(id, ref)")
        )
        enforce_keys(draft, keys)
    assert all(str(key) in str(exc_info.value) for key in keys)
    assert not list(Namespace(spark, target))


def test_star_schema_loads_or_quarantines_every_staged_row(spark, target):
    lines = [
        *[line(1)] * 3,
        line(2),
        line(2, quantity=2),
        line(None),
        line(3, city=None),
        line(4, category="Garden"),
        line(5, product_name="Table"),
    ]
    warehouse = star.build_star(table(spark, lines), target)
    assert len(warehouse.read(star.FACT).columns) == 16
    assert collect_sorted_rows(
        star.described_lines(warehouse), "row_id", "product_name"
    ) == [(1, "Desk"), (5, "Desk")]
    assert collect_sorted_rows(
        warehouse.read(star.QUARANTINE), "row_id", "copies", "reason"
    ) == [
        (1, 2, "copy of a line in the fact"),
        *[(2, 1, "row_id is shared by different lines")] * 2,
        (3, 1, "city is missing"),
        (4, 1, "category is not the parent of sub_category"),
        (None, 1, "row_id is missing"),
    ]
    assert collect_sorted_rows(warehouse.read("star_product_conflicts")) == [
        ("P1", "Desk", 2)
    ]
    assert collect_sorted_rows(warehouse.read("star_sub_category_conflicts")) == [
        ("Desks", "Office", 2, 1)
    ]


def test_failed_build_leaves_published_star_schema_unchanged(
    spark, target, monkeypatch
):
    sales_df = table(spark, [line(1), line(2)])
    conflicting_df = table(spark, [line(3), line(4, product_name="Table")])
    published_tables = collect_tables(star.build_star(sales_df, target))
    with watched_writes(monkeypatch, stop_at=star.FACT), pytest.raises(SimulatedCrash):
        star.build_star(conflicting_df, target)
    with pytest.raises(KeyViolationError):
        star.build_star(conflicting_df, target, strict=True)
    assert (
        collect_tables(Namespace(spark, target))
        == collect_tables(star.build_star(sales_df, target))
        == published_tables
    )


def test_normalized_warehouse_assigns_id_to_or_quarantines_every_line(
    spark, messy_dir, target, monkeypatch
):
    sales_df = read_table(spark, messy_dir, "staged_sales")
    with watched_writes(monkeypatch, stop_at=normalized.FACT), pytest.raises(
        SimulatedCrash
    ):
        normalized.build_normalized(sales_df, target)
    warehouse = normalized.build_normalized(sales_df, target)
    fact_df = warehouse.read(normalized.FACT)
    quarantine_df = warehouse.read(normalized.QUARANTINE)

    assert all(
        warehouse.read(name).schema == schemas.TABLES[name] for name in WAREHOUSE_TABLES
    )
    assert_sequential_ids(fact_df, "transaction_id")
    assert fact_df.count() + quarantine_df.count() == sales_df.count()
    assert collect_sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("place is incomplete",),
        ("product is unknown",),
    ]


def test_surrogate_star_stores_profit_and_reports_overflows_and_conflicts(
    spark, target
):
    lines = [
        line(1, unit_price="65.01", discount_pct="0.5", unit_manufacturing_cost=30),
        line(2, quantity=9_999_999, unit_price="99999.99", continent="Europe"),
        line(3, discount_pct=None, product_id="P2", state=None),
    ]
    warehouse = surrogate.build_surrogate_star(
        table(spark, lines, schemas.RAW_SALES), target
    )
    assert len(warehouse.read(surrogate.FACT).columns) == 18
    assert_sequential_ids(warehouse.read(surrogate.FACT), "transaction_id")
    assert collect_sorted_rows(
        surrogate.described_lines(warehouse),
        "profit",
        "product_fk",
        "location_fk",
        "continent",
    ) == [
        (Decimal("-2.50"), 1, 1, "America"),
        (None, 1, 1, "America"),
        (None, 1, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(surrogate.PROFIT_OVERFLOWS), "row_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        warehouse.read(surrogate.REGION_CONFLICTS), "city", "continent_count"
    ) == [("Lima", 2)]


def test_stored_profit_supports_percent_discount(spark):
    profit_df = surrogate.with_stored_profit(
        table(spark, [line(1, discount_perc=10)]), "percent"
    )
    assert collect_sorted_rows(profit_df, "profit") == [(Decimal(25),)]


@pytest.fixture
def stored(spark, tmp_path, target):
    """Create a warehouse where each dimension's next unused ID is an orphaned foreign key in its child table."""
    tables = {
        "wh_transaction": [
            line(transaction_id=10, location_id=1),
            line(transaction_id=20, location_id=2),
        ],
        "wh_location": [line(location_id=1)],
        "wh_product": [
            line(sub_category_id=1),
            line(product_id="P2", sub_category_id=3),
        ],
        "wh_sub_category": [
            line(sub_category_id=1, category_id=1),
            line(sub_category_id=2, category_id=2),
        ],
        "wh_category": [line(category_id=1)],
    }
    return copy_tables(
        spark, write_tables(tmp_path / "stored", tables), WAREHOUSE_TABLES, target
    )


@pytest.fixture
def deliveries(spark):
    kite_attributes = {
        "product_id": "K1",
        "category": "Toys",
        "sub_category": "Kites",
        "city": "Oslo",
    }
    messages = [
        make_message(1, 100, unit_price=7),
        make_message(2, 101, **kite_attributes, unit_price=30),
        make_message(3, 101, hour=1, **kite_attributes, unit_price=35),
        make_message(4, 102, city=None),
        make_message(5, 103, product_id="U1", category=None),
        *[make_message(6, None)] * 2,
    ]
    return table(spark, messages, schemas.FEED)


def test_refresh_preserves_existing_rows_and_does_not_reuse_ids(
    stored, deliveries, target
):
    initial_tables = collect_tables(stored)
    refreshed = refresh.refresh_warehouse(deliveries, target)
    added_rows = {
        name: set(collect_sorted_rows(refreshed.read(name))) ^ set(initial_tables[name])
        for name in normalized.DIMENSIONS
    }
    assert added_rows == {
        "wh_location": {(3, "Oslo", "Lima", "Peru", "America")},
        "wh_category": {(3, "Toys")},
        "wh_sub_category": {(4, "Kites", 3)},
        "wh_product": {("K1", "Desk", 4, 35, 60)},
    }
    lines_df = Warehouse(refreshed.read).described_lines()
    assert collect_sorted_rows(lines_df, "transaction_id") == [
        (10,),
        (20,),
        (21,),
        (22,),
    ]
    assert collect_sorted_rows(lines_df, "city", "unit_price") == [
        ("Lima", 100),
        ("Lima", 100),
        ("Oslo", 35),
        (None, 100),
    ]
    assert collect_sorted_rows(
        refreshed.read(normalized.FEED_QUARANTINE), "feed_id", "reason"
    ) == [
        (4, "place is incomplete"),
        (5, "product is unknown"),
        (6, "row_id is missing"),
    ]


def test_refresh_is_atomic_and_idempotent(
    spark, stored, deliveries, target, monkeypatch
):
    with watched_writes(monkeypatch, stop_at=normalized.APPENDED_LINES), pytest.raises(
        SimulatedCrash
    ):
        refresh.refresh_warehouse(deliveries, target)
    assert collect_tables(Namespace(spark, target)) == collect_tables(stored)
    first_result = collect_tables(refresh.refresh_warehouse(deliveries, target))
    assert len(first_result[normalized.FACT]) == 4
    assert collect_tables(refresh.refresh_warehouse(deliveries, target)) == first_result


def test_refresh_quarantines_correction_to_already_appended_line(
    spark, stored, deliveries, target
):
    fact_rows = collect_sorted_rows(
        refresh.refresh_warehouse(deliveries, target).read(normalized.FACT)
    )
    refreshed = refresh.refresh_warehouse(
        table(spark, [make_message(7, 100, hour=2, quantity=9)], schemas.FEED), target
    )
    assert collect_sorted_rows(refreshed.read(normalized.FACT)) == fact_rows
    assert (7, "line is already stored") in collect_sorted_rows(
        refreshed.read(normalized.FEED_QUARANTINE), "feed_id", "reason"
    )


def test_append_locations_is_idempotent(stored, deliveries, target):
    assert collect_tables(
        refresh.append_locations(deliveries, target)
    ) == collect_tables(refresh.append_locations(deliveries, target))


def test_merge_feed_converges_regardless_of_delivery_order(spark, target, monkeypatch):
    staged_df = table(
        spark, [line(1), line(1, quantity=2), line(2), line(2), line(None)]
    )
    newer_df = table(
        spark,
        [
            make_message(2, 1, quantity=None),
            make_message(3, 3, quantity=3),
            make_message(4, None),
        ],
        schemas.FEED,
    )
    older_df = table(spark, [make_message(1, 1, quantity=9)], schemas.FEED)

    merged_df = feed.merge_feed(staged_df, newer_df, target).read(feed.MERGED)
    expected = [
        (1, None, "updated"),
        (2, 1, "kept"),
        (2, 1, "kept"),
        (3, 3, "inserted"),
        (None, 1, "kept"),
    ]
    assert (
        collect_sorted_rows(merged_df, "row_id", "quantity", "merge_action") == expected
    )

    with watched_writes(monkeypatch, stop_at=feed.QUARANTINE), pytest.raises(
        SimulatedCrash
    ):
        feed.merge_feed(merged_df, older_df, target)
    for feed_df in (newer_df, older_df):
        snapshot = feed.merge_feed(
            Namespace(spark, target).read(feed.MERGED), feed_df, target
        )
        assert collect_sorted_rows(
            snapshot.read(feed.MERGED).drop("merge_action")
        ) == collect_sorted_rows(merged_df.drop("merge_action"))
        assert collect_sorted_rows(snapshot.read(feed.QUARANTINE), "feed_id") == [(4,)]
