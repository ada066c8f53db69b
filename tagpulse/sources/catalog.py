"""Schema-on-read SQL tables over collected datasets, declared idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.schemas import ARTICLES, STARS, STORIES
from tagpulse.sources.files import full_path

FEED_TABLES = {"articles": ARTICLES, "stories": STORIES, "stars": STARS}
#: Database of the declared tables, and the table property that marks them.
DATABASE, MARK = "tagpulse_feeds", "tagpulse.declared"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def register_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                   fmt: str = "json") -> str:
    """Declare a table over ``location`` with a fixed schema and return its full name, in this package's own database.

    Rerunning with the same arguments changes nothing. A declaration over another location or with another
    schema is replaced; tables that this function did not declare are never touched, and one that stands
    in the way is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    name = f"{DATABASE}.{name}"
    if spark.catalog.tableExists(name):
        info = _describe(spark, name)
        if MARK not in info.get("Table Properties", "") or info.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} exists and was not declared by this package")
        same_location = bool(info.get("Location")) and full_path(spark, info["Location"]) == full_path(spark, location)
        same_schema = spark.table(name).schema.simpleString() == schema.simpleString()
        if same_location and same_schema and info.get("Provider", "").lower() == fmt:
            spark.sql(f"REFRESH TABLE {name}")
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} TBLPROPERTIES ('{MARK}' = 'true') LOCATION '{location}'")
    return name


def register_feed_tables(spark: SparkSession, locations: dict[str, str], fmt: str = "json") -> DataFrame:
    """Declare the ``articles``, ``stories`` and ``stars`` tables and report each one's SQL row count."""
    counts = []
    for name, location in locations.items():
        table = register_table(spark, name, FEED_TABLES[name], location, fmt)
        counts.append(spark.table(table).select(F.lit(name).alias("table_name"),
                                                F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result
