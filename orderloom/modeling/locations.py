"""Location dimensions. A city name does not uniquely identify a location, and each model resolves this differently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.nulls import all_not_null
from orderloom.modeling.keys import raise_on_conflicts
from orderloom.operators.collation import COLLATION
from orderloom.operators.numbering import get_max_id, with_ids
from orderloom.operators.survivors import get_first_rows, get_first_values
from orderloom.schemas import LOCATION_COLUMNS, REGION_COLUMNS


def build_location_dimension(sales: DataFrame) -> DataFrame:
    """Assign a ``location_id`` to each distinct location, including those with null attributes."""
    return with_ids(
        sales.select(*LOCATION_COLUMNS).distinct(), "location_id", LOCATION_COLUMNS
    )


def aggregate_cities_by_max(
    sales: DataFrame, attributes: Sequence[str] = LOCATION_COLUMNS[1:]
) -> DataFrame:
    """Return one row per city name with the maximum of each attribute. The combination may not be a real location."""
    # max() on strings needs a sort aggregate, so first deduplicate the locations with a hash aggregate.
    cities = (
        sales.filter("city IS NOT NULL")
        .select("city", *attributes)
        .distinct()
        .groupBy("city")
    )
    return cities.agg(*(F.max(column).alias(column) for column in attributes))


def aggregate_complete_locations(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each location without nulls, with its minimum ``row_id``, its ``line_count`` and any extra aggregates."""
    locations = sales.filter(all_not_null(*LOCATION_COLUMNS)).groupBy(*LOCATION_COLUMNS)
    return locations.agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("line_count"), *aggregates
    )


def get_first_location_per_city(sales: DataFrame) -> DataFrame:
    """Return the first complete location for each city name, ordered by ``row_id``."""
    return get_first_rows(
        aggregate_complete_locations(sales), ["city"], ["row_id", *LOCATION_COLUMNS[1:]]
    ).drop("row_id")


def deduplicate_cities_by_collation(
    sales: DataFrame, collation: str = COLLATION
) -> DataFrame:
    """Deduplicate cities whose names are equal under the collation, keeping the first spelling.

    Lines are pre-aggregated to one row per exact spelling, so the slow collated grouping processes few rows.
    """
    total_lines = F.sum("line_count")
    spellings = get_first_rows(
        aggregate_complete_locations(sales),
        ["city"],
        ["row_id", *LOCATION_COLUMNS[1:]],
        line_count=total_lines,
    )
    spellings = spellings.withColumn("collated", F.collate("city", collation))
    cities = get_first_rows(
        spellings,
        ["collated"],
        ["row_id", *LOCATION_COLUMNS],
        spelling_count=F.count("*"),
        line_count=total_lines,
    )
    return cities.drop("collated", "row_id")


def numbered_regions(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Assign a ``location_id`` to each complete (city, state, country), keeping its first continent.

    A ``continent_count`` above 1 indicates a conflict, which raises an error if ``strict`` is set.
    """
    regions = get_first_values(sales, REGION_COLUMNS, "continent").selectExpr(
        *LOCATION_COLUMNS, "value_count AS continent_count"
    )
    regions = with_ids(regions, "location_id", REGION_COLUMNS)
    if strict:
        raise_on_conflicts(regions, "continent_count")
    return regions


def find_new_locations(
    lines: DataFrame, locations: DataFrame, fact: DataFrame | None = None
) -> DataFrame:
    """Return the complete locations in ``lines`` that are missing from the dimension, with ids above all existing ones.

    Pass the fact table too if there is one, so that an orphaned ``location_id`` is not reused for a new location.
    """
    used_ids = [
        table.select("location_id") for table in (locations, fact) if table is not None
    ]
    incoming = (
        lines.filter(all_not_null(*LOCATION_COLUMNS))
        .select(*LOCATION_COLUMNS)
        .distinct()
    )
    return with_ids(
        incoming.join(locations, list(LOCATION_COLUMNS), "left_anti"),
        "location_id",
        LOCATION_COLUMNS,
        after=get_max_id(*used_ids),
    )
