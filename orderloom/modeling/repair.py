"""Repair a fact table with duplicates from non-idempotent reloads and orphan keys from unvalidated inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.modeling.keys import enforce_keys, find_orphan_keys
from orderloom.modeling.normalized import FACT, KEYS, LOCATION, PRODUCT, Warehouse
from orderloom.operators.collation import find_min_matches
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.namespace import Draft, Namespace, Snapshot

QUARANTINE = "wh_repair_quarantine"
RELINKS = "wh_repair_relinks"

COLUMNS = schemas.TRANSACTION.names


def _classify_lines(warehouse: Warehouse) -> DataFrame:
    """Return all lines after repair, with ``former_product_id`` if relinked and a ``reason`` if rejected.

    Only orphan keys are joined to the lines, and there are usually few enough of them to broadcast.
    """
    fact = warehouse.fact
    known_product_ids = warehouse.products.select("product_id")
    orphan_product_matches = materialize(
        find_min_matches(
            find_orphan_keys(fact, known_product_ids, "product_id").select(
                "product_id"
            ),
            known_product_ids,
        )
    )
    orphan_locations = materialize(
        find_orphan_keys(fact, warehouse.locations, "location_id")
    )

    lines = lookup_join(
        fact,
        orphan_product_matches.withColumn("product_id", F.col("spelling")),
        "product_id",
        "left",
    )
    lines = lines.withColumn("product_id", F.coalesce("smallest", "product_id"))
    deduplicated_ids = (
        lines.groupBy(COLUMNS[1:])
        .agg(F.min("transaction_id").alias("first_id"))
        .select("first_id")
    )
    lines = lookup_join(lines, orphan_locations, "location_id", "left", profile=fact)
    reason = (
        F.when(F.isnull("first_id"), "doubled")
        .when(F.isnotnull("spelling") & F.isnull("smallest"), "unknown_product")
        .when(F.isnotnull("row_count"), "unknown_location")
    )
    former_product_id = F.expr("nvl2(smallest, spelling, NULL) AS former_product_id")
    lines = lines.join(deduplicated_ids, F.expr("transaction_id = first_id"), "left")
    return lines.select(*COLUMNS, former_product_id, reason.alias("reason"))


def write_repair(draft: Draft, warehouse: Warehouse) -> None:
    """Write the repaired fact table and its two dimensions, then enforce its keys. Transaction IDs are preserved."""
    lines = materialize(_classify_lines(warehouse))
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            FACT, lines.filter("reason IS NULL").select(COLUMNS), by_order_year=True
        ),
        lambda: draft.replace(
            QUARANTINE, lines.filter("reason IS NOT NULL").drop("former_product_id")
        ),
        lambda: draft.replace(
            RELINKS, lines.select("transaction_id", "former_product_id").dropna()
        ),
        lambda: draft.replace(PRODUCT, warehouse.products),
        lambda: draft.replace(LOCATION, warehouse.locations),
    )
    enforce_keys(draft, [key for key in KEYS if key.table == FACT])


def repair_warehouse(warehouse: Warehouse, target: str) -> Namespace:
    """Relink product IDs that differ only in case or accents, then quarantine duplicate and orphan rows.

    The quarantine and relink tables cover only the current run. Repairing the result leaves the fact table unchanged.
    """
    return Namespace(warehouse.fact.sparkSession, target).publish(
        write_repair, warehouse
    )


def repair_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the repaired fact rows and the quarantined rows, each with a ``relinked`` flag and an ``outcome``."""
    lines = (
        snapshot.read(FACT)
        .withColumn("reason", F.lit("kept"))
        .unionByName(snapshot.read(QUARANTINE))
    )
    with_relinks = lines.join(snapshot.read(RELINKS), "transaction_id", "left")
    return with_relinks.selectExpr(
        *COLUMNS, "former_product_id IS NOT NULL AS relinked", "reason AS outcome"
    )
