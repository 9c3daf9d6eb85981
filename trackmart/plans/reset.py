"""Drop and recreate a warehouse's tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trackmart import schemas
from trackmart.plans import dated
from trackmart.plans.schedule import HOURLY
from trackmart.storage import Warehouse

# Star and staging table specs for each load. Table names are the same across loads, but some column types differ.
LAYOUTS = {
    "keyed": (schemas.STAR_TABLES, schemas.STAGING_TABLES),
    "staged": (
        (*schemas.STAR_TABLES[:-1], schemas.TIME_BY_SECOND),
        schemas.STAGING_TABLES,
    ),
    "dated": (dated.STAR_TABLES, dated.STAGING_TABLES),
}
LAYOUTS["hourly"] = tuple(
    tuple(HOURLY.split(spec) if spec.partition_by else spec for spec in specs)
    for specs in LAYOUTS["dated"]
)


def reset_warehouse(
    spark: SparkSession,
    namespace: str,
    location: str,
    layout: str = "keyed",
    with_staging: bool = False,
) -> Warehouse:
    """Drop all tables in a namespace along with their data, and create empty star tables for one of the `LAYOUTS`.

    Without a persistent metastore, tables created by earlier processes are emptied, and a warning lists their old files.
    """
    star_specs, staging_specs = LAYOUTS[layout]
    warehouse = Warehouse(spark, location, namespace)
    warehouse.reset((*star_specs, *staging_specs) if with_staging else star_specs)
    return warehouse
