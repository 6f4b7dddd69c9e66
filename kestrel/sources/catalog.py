"""Named external tables in the session catalog.

Identifiers are quoted with backticks and paths passed as escaped string
literals, so reserved words, names holding spaces, dots or backticks and paths
holding quotes are never misread in the generated SQL.  Whether such a name is
accepted is up to the catalog: Spark's built-in session catalog only takes
letters, digits and underscores for databases and tables, and says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified_name(table: str, database: str, catalog: str | None = None) -> str:
    parts = ([catalog] if catalog else []) + [database, table]
    return ".".join(quote_identifier(p) for p in parts)


def register_table(
    spark: SparkSession,
    path: str,
    table: str,
    database: str,
    catalog: str | None = None,
    file_format: str = "parquet",
    database_location: str | None = None,
) -> str:
    """Create the database and an external table over the files at ``path``,
    each only if absent; nothing is copied and a second call changes nothing.
    Returns the quoted qualified name."""
    db = ".".join(quote_identifier(p) for p in ([catalog] if catalog else []) + [database])
    location = f" LOCATION {quote_literal(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{location}")
    name = qualified_name(table, database, catalog)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {file_format} LOCATION {quote_literal(path)}")
    return name


def publish_table(
    spark: SparkSession,
    path: str,
    table: str,
    database: str,
    catalog: str | None = None,
    database_location: str | None = None,
    within: str | None = None,
) -> str:
    """``register_table``, and let a table that reads an older folder under
    ``within`` read ``path`` from now on.  A table that reads any other folder is
    left as it is and reported as an error."""
    name = register_table(spark, path, table, database, catalog, database_location=database_location)
    held, wanted = table_location(spark, name), _plain(path)
    if _plain(held) == wanted:
        return name
    if within is None or not _plain(held).startswith(_plain(within) + "/"):
        raise ValueError(f"{name} is already registered over another folder, {held}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_literal(path)}")
    spark.catalog.refreshTable(name)
    return name


def _plain(path: str) -> str:
    """A path without the scheme of local files, as catalogs write it in several ways."""
    return "/" + path.removeprefix("file:").strip("/") if path.startswith(("file:", "/")) else path.rstrip("/")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by (quoted) qualified name."""
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Unregister a table if present; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that the table with the qualified ``name`` reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return rows.first()["data_type"].rstrip("/")
