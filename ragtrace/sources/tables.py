"""Reading and writing the tables the library maintains.

Facts are partitioned by the UTC day of ``timestamp_start`` and marts by their date
column, so readers of a day range prune whole folders and incremental merges rewrite
only the days they touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.functions.columns import utc_date

FACT_PARTITION = "start_day"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Scan a Parquet table; ``mergeSchema`` picks up columns that later writes added."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Scan the nested staging table (one row per staged turn, with load time and file)."""
    return spark.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to Spark SQL under ``name`` for the session."""
    df.createOrReplaceTempView(name)
    return df


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_fact_partition(df: DataFrame, ts_col: str = "timestamp_start") -> DataFrame:
    return df.withColumn(FACT_PARTITION, utc_date(ts_col))


def write_fact(df: DataFrame, path: str, ts_col: str = "timestamp_start", mode: str = "overwrite") -> None:
    """Write a fact partitioned by the UTC day of ``ts_col``.

    Rows are range-partitioned on (day, run, thread) before the write: each task then
    writes one file for a slice of one or two days, and a day that holds a large share of
    the rows is split over several tasks instead of landing on one.
    """
    out = with_fact_partition(df, ts_col)
    spread = [c for c in ("run_id", "thread_id") if c in df.columns]
    out = out.repartitionByRange(F.col(FACT_PARTITION), *[F.col(c) for c in spread]).sortWithinPartitions(FACT_PARTITION)
    out.write.mode(mode).partitionBy(FACT_PARTITION).parquet(path)


def read_fact(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read a fact back without its partition column."""
    df = read_table(spark, path)
    if columns is None:
        columns = [c for c in df.columns if c != FACT_PARTITION]
    return df.select(*columns)


def write_mart(df: DataFrame, path: str, date_col: str, cluster_by: tuple[str, ...] = (), mode: str = "overwrite") -> None:
    """Write a mart partitioned by its date and sorted by ``cluster_by`` within each day.

    A mart holds one row per group, so hashing rows to one task per date is enough.
    """
    out = df.repartition(F.col(date_col)).sortWithinPartitions(date_col, *cluster_by)
    out.write.mode(mode).partitionBy(date_col).parquet(path)


def read_mart(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    return read_table(spark, path).select(*columns)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def drop_partitions(spark: SparkSession, path: str, data_schema_of: DataFrame, part_col: str, values: list) -> None:
    """Empty the given partitions of a partitioned Parquet table with Spark SQL.

    A dynamic-overwrite write leaves a partition untouched when the new data has no row
    for it, so partitions that a merge empties are cleared with a static
    ``INSERT OVERWRITE ... PARTITION`` of no rows, which makes Spark remove their files.
    """
    if not values:
        return
    name = f"ragtrace_tmp_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in data_schema_of.schema.fields if f.name != part_col]
    part_type = data_schema_of.schema[part_col].dataType.simpleString()
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols) + f", `{part_col}` {part_type}"
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{part_col}`) "
        f"LOCATION '{path}' OPTIONS (partitionOverwriteMode 'static')"
    )
    try:
        for v in values:
            literal = "NULL" if v is None else f"{part_type.upper()} '{v}'"
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{part_col}` = {literal}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def overwrite_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path)
