"""The eight warehouse tables in a Spark catalog: create, reset and append.

Tables are managed Parquet tables in one database. Appends match columns
by the target's names and cast to its types; they never rely on position.
Columns declared ``NOT NULL`` are checked before anything is written,
because Parquet tables accept but do not enforce the constraint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (FloatType, IntegerType, StringType, StructField,
                               StructType)

#: Comment of the columns that must have a value, since the catalog forgets ``NOT NULL``.
REQUIRED = "never null"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _dimension() -> StructType:
    return StructType([StructField("id", IntegerType(), False),
                       StructField("name", StringType(), True)])


# Warehouse table schemas, in the order the tables are loaded.
WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "title": _dimension(),
    "genre": _dimension(),
    "star": _dimension(),
    "director": _dimension(),
    "movie": StructType([
        StructField("id", IntegerType(), True),
        StructField("title_id", IntegerType(), True),
        StructField("rating", FloatType(), True),
        StructField("one_line", StringType(), True),
        StructField("votes", IntegerType(), True),
        StructField("start_year", IntegerType(), True),
        StructField("end_year", IntegerType(), True),
    ]),
    "movie_to_star": StructType([StructField("star_id", IntegerType(), True),
                                 StructField("movie_id", IntegerType(), True)]),
    "movie_to_director": StructType([StructField("director_id", IntegerType(), True),
                                     StructField("movie_id", IntegerType(), True)]),
    "movie_to_genre": StructType([StructField("movie_id", IntegerType(), True),
                                  StructField("genre_id", IntegerType(), True)]),
}


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str,
                  schemas: dict[str, StructType] = WAREHOUSE_SCHEMAS) -> None:
    """Create the empty, typed warehouse tables (Parquet)."""
    for table, schema in schemas.items():
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString().upper()}"
            + ("" if f.nullable else f" NOT NULL COMMENT '{REQUIRED}'")
            for f in schema.fields)
        spark.sql(f"CREATE TABLE {qualified(database, table)} ({cols}) USING parquet")


def drop_tables(spark: SparkSession, database: str, tables=WAREHOUSE_SCHEMAS) -> None:
    """Drop the tables with their data; a missing table is not an error."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")


def table_rows(spark: SparkSession, database: str, tables=WAREHOUSE_SCHEMAS) -> dict[str, int]:
    """How many rows each table holds; 0 where there is none.

    A table outside the database's own storage is an error: dropping it would
    leave its files behind.
    """
    rows = {}
    for table in tables:
        name = qualified(database, table)
        if not spark.catalog.tableExists(name):
            rows[table] = 0
            continue
        kind = spark.catalog.getTable(name).tableType
        if kind != "MANAGED":
            raise ValueError(f"cannot replace {name}: it is {kind.lower()}, so its data would stay")
        rows[table] = spark.table(name).count()
    return rows


def describe_tables(spark: SparkSession, database: str, tables=WAREHOUSE_SCHEMAS) -> DataFrame:
    """(table_name, position, column_name, type, required) of every column, as the catalog has it."""
    rows = [(table, at, c.name, c.dataType, c.description == REQUIRED) for table in tables
            for at, c in enumerate(spark.catalog.listColumns(qualified(database, table)), 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, type string, required boolean")


def recreate_tables(spark: SparkSession, database: str,
                    schemas: dict[str, StructType] = WAREHOUSE_SCHEMAS) -> DataFrame:
    """Put empty tables in place of earlier ones, whatever columns these have.

    Returns the new columns as :func:`describe_tables` does, and in
    ``replaced_rows`` how many rows the table before held.
    """
    before = table_rows(spark, database, schemas)
    drop_tables(spark, database, schemas)
    create_tables(spark, database, schemas)
    replaced = F.create_map(*[F.lit(x) for t, n in before.items() for x in (t, n)])
    return describe_tables(spark, database, schemas).withColumn(
        "replaced_rows", replaced[F.col("table_name")].cast("long"))


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """``df`` as the target's columns, by name, cast to the target types.

    Fails naming the column when a source column is missing, or when a
    NOT NULL target column would receive NULL or an integer out of range.
    One aggregate over the source runs the checks.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks column(s) {missing} of {table}")
    checks = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if not f.nullable:
            checks.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"null:{f.name}"))
        if isinstance(f.dataType, IntegerType) and dict(df.dtypes)[f.name].startswith(("bigint", "decimal")):
            checks.append(F.sum(F.when((c < INT_MIN) | (c > INT_MAX), 1).otherwise(0))
                          .alias(f"range:{f.name}"))
    if checks:
        row = df.agg(*checks).first().asDict()
        bad = {k: v for k, v in row.items() if v}
        if bad:
            raise ValueError(f"cannot load {table}: rows violating {bad}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    target = spark.table(qualified(database, table)).schema
    declared = WAREHOUSE_SCHEMAS.get(table)
    if declared is not None and [f.name for f in declared.fields] == target.names:
        target = declared  # keeps the NOT NULL flags the catalog may not report
    conform(df, target, table).write.insertInto(qualified(database, table))


def replace_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Make ``df`` the content of the catalog table ``table`` and return the table.

    The rows are written to the new folder ``path`` first; then the table is
    pointed there, one catalog change, so readers see all old or all new rows
    and ``df`` may read the table itself. The folder of the old rows stays.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        if spark.table(table).dtypes != df.dtypes:
            raise ValueError(f"table {table} has other columns than its new rows")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def table_counts(spark: SparkSession, database: str, tables=WAREHOUSE_SCHEMAS) -> DataFrame:
    """One row per table: table_name and row_count."""
    rows = [(t, spark.table(qualified(database, t)).count()) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
