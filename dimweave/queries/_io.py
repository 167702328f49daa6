"""Reading the input tables of a tables folder, and storing results as catalog tables."""

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from dimweave.sinks import tables as T
from dimweave.sinks.files import write_parquet, write_partitioned
from dimweave.sinks.folders import write_small_partitions
from dimweave.spec import TableSpec
from dimweave.workspace import scratch_path

log = logging.getLogger(__name__)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the table of ``spec``, in a namespace of its own, and read it back."""
    namespace = f"{spec.name}_{uuid.uuid4().hex[:8]}"
    T.create_namespace(spark, namespace, scratch_path(spark, "tables"))
    table = T.create_table(spark, namespace, spec)
    T.replace_table(spark, table, rows)
    return spark.table(table)


def written(spark: SparkSession, name: str, rows: DataFrame, by: list[str] | None = None, small: bool = False) -> DataFrame:
    """Write ``rows`` as a Parquet dataset, in folders by the columns ``by``, and read it back.

    ``small`` says that there are very many folders of few rows. The time that building
    and writing took is logged.
    """
    path = scratch_path(spark, name)
    started = time.perf_counter()
    if by:
        (write_small_partitions if small else write_partitioned)(rows, path, by)
    else:
        write_parquet(rows, path)
    log.info("%s: built and written in %.3f s", name, time.perf_counter() - started)
    # With the schema given, folder names are not read as other types.
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
