"""Catalog tables stored as external Parquet, driven by :class:`TableSpec`.

Parquet tables have no in-place update, so a merge writes the complete new
table to a fresh version folder and then points the table at it
(``ALTER TABLE ... SET LOCATION``).  Readers see the old version until the
switch, the merge can read the table it replaces, and a failed merge leaves
the table as it was.  Tables are external: dropping one never deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dimweave.spec import TableSpec


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def reset_namespace(spark: SparkSession, namespace: str, root: str) -> str:
    """Empty ``namespace`` of its tables, creating it under ``root`` if needed.

    Tables are external, so dropping them keeps their files; the namespace
    itself is kept, because dropping a namespace can delete its folder.  A
    managed table in the namespace is refused rather than dropped with its
    data.  Returns the namespace folder.
    """
    if spark.catalog.databaseExists(namespace):
        for t in spark.catalog.listTables(namespace):
            if t.isTemporary:
                continue
            if (t.tableType or "").upper() != "EXTERNAL":
                raise ValueError(f"{namespace}.{t.name} is a managed table; it is not dropped")
            spark.sql(f"DROP TABLE {_q(namespace + '.' + t.name)}")
    return create_namespace(spark, namespace, root)


def create_namespace(spark: SparkSession, namespace: str, root: str) -> str:
    """Create ``namespace`` under ``root`` unless it exists; returns its folder."""
    if spark.catalog.databaseExists(namespace):
        return namespace_location(spark, namespace)
    location = f"{root.rstrip('/')}/{namespace}-{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {_q(namespace)} LOCATION '{location}'")
    return location


@contextmanager
def selected_namespace(spark: SparkSession, namespace: str) -> Iterator[None]:
    """Let bare table names mean those of ``namespace``; the earlier choice returns afterwards."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def namespace_location(spark: SparkSession, namespace: str) -> str:
    return spark.catalog.getDatabase(namespace).locationUri


def create_table(spark: SparkSession, namespace: str, spec: TableSpec, name: str | None = None) -> str:
    """Drop and create ``namespace.name`` from the spec at a fresh folder."""
    table = f"{namespace}.{name or spec.name}"
    location = f"{namespace_location(spark, namespace).rstrip('/')}/{name or spec.name}/v-{uuid.uuid4().hex[:8]}"
    parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {_q(table)}")
    spark.sql(f"CREATE TABLE {_q(table)} ({spec.ddl()}) USING parquet{parts} LOCATION '{location}'")
    return table


def reset_tables(spark: SparkSession, namespace: str, specs) -> list[str]:
    """Drop and create every table of a model from its specs."""
    return [create_table(spark, namespace, s) for s in specs]


def _ordered(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    cols = spark.table(table).columns
    return df.select(*cols)


def append(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows, matching columns by name."""
    _ordered(spark, table, df).write.insertInto(table, overwrite=False)


def truncate_insert(spark: SparkSession, table: str, df: DataFrame, truncate: bool = True) -> None:
    """Optionally empty the table, then insert rows by position."""
    if truncate:
        replace_table(spark, table, df.toDF(*spark.table(table).columns))
    else:
        df.write.insertInto(table, overwrite=False)


def replace_table(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Write ``df`` as a new version of ``table`` and switch the table to it."""
    meta = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").collect()
    info = {r["col_name"]: r["data_type"] for r in meta}
    current = info["Location"].rstrip("/")
    base = current.rsplit("/", 1)[0]
    location = f"{base}/v-{uuid.uuid4().hex[:8]}"
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    writer = _ordered(spark, table, df).write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(location)
    if parts:
        # Partition entries keep their own folders, so a partitioned table is
        # re-declared over the new version and its partitions discovered.
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema.fields)
        spark.sql(f"DROP TABLE {_q(table)}")
        spark.sql(
            f"CREATE TABLE {_q(table)} ({ddl}) USING parquet PARTITIONED BY ({', '.join(parts)}) LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {_q(table)} RECOVER PARTITIONS")
    else:
        spark.sql(f"ALTER TABLE {_q(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def replace_slice(spark: SparkSession, table: str, column: str, value: str, df: DataFrame) -> None:
    """Write ``df`` as the slice ``column = value`` of a partitioned table, in place of an earlier one.

    The slice goes to a new folder and the partition is pointed at it once it is complete.
    """
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").collect()}
    folder = f"{info['Location'].rstrip('/')}/slices/{uuid.uuid4().hex}"
    columns = [c for c in spark.table(table).columns if c != column]
    df.select(*columns).write.mode("errorifexists").parquet(folder)
    literal = value.replace("\\", "\\\\").replace("'", "\\'")
    partition = f"PARTITION (`{column}` = '{literal}')"
    spark.sql(f"ALTER TABLE {_q(table)} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {_q(table)} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def switch_tables(spark: SparkSession, namespace: str, staged: dict[str, str]) -> None:
    """Let each ``{name: staged name}`` table take the place of the one called ``name``, whose files stay."""
    for name, new in staged.items():
        spark.sql(f"DROP TABLE IF EXISTS {_q(f'{namespace}.{name}')}")
        spark.sql(f"ALTER TABLE {_q(f'{namespace}.{new}')} RENAME TO {_q(f'{namespace}.{name}')}")


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``table_name, rows`` for each {label: table}, counted by Spark."""
    from functools import reduce

    from pyspark.sql import functions as F

    frames = [
        spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("table_name"), "rows")
        for label, t in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def describe_columns(spark: SparkSession, table: str, spec: TableSpec | None = None) -> DataFrame:
    """``column_name, data_type, is_nullable`` of a table.

    Parquet tables do not keep NOT NULL, so nullability comes from the
    table's spec when one is given (declared NOT NULL columns report 'NO').
    """
    declared = set(spec.not_null) if spec else set()
    rows = [
        (c.name, c.dataType, "NO" if c.name in declared or not c.nullable else "YES")
        for c in spark.catalog.listColumns(table)
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_nullable string")
