"""Reading the source tables under their fixed schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfwatch.operators.materialize import at_once
from shelfwatch.sources.schemas import SCHEMAS, TABLE_NAMES

FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A source table's columns or types differ from its fixed schema."""


@dataclass(frozen=True)
class Tables:
    """The bundle of source relations every plan reads from."""

    stores: DataFrame
    providers: DataFrame
    products: DataFrame
    product_items: DataFrame
    provider_products: DataFrame
    hub_products: DataFrame
    store_stock: DataFrame
    hub_stock: DataFrame
    sale_periods: DataFrame
    status_samples: DataFrame
    supply_lines: DataFrame
    weekly_stats: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **frames: DataFrame) -> "Tables":
        values = dict(self.items())
        values.update(frames)
        return Tables(**values)


def _strip_nullability(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([type(f)(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType), True)
    return dtype


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has exactly the expected columns and types."""
    want = {f.name: _strip_nullability(f.dataType) for f in expected.fields}
    got = {f.name: _strip_nullability(f.dataType) for f in actual.fields}
    problems = []
    for col, dtype in want.items():
        if col not in got:
            problems.append(f"missing column {col}")
        elif got[col] != dtype:
            problems.append(f"column {col} is {got[col].simpleString()}, expected {dtype.simpleString()}")
    problems += [f"unexpected column {col}" for col in got if col not in want]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def differing_files(spark: SparkSession, path: str) -> list[str]:
    """One data file for each different column layout in a Parquet folder; ``path`` itself if it is a file.

    Every file's footer is read, and nothing else of it. Most tables have one layout,
    however many files they have.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    if fs.getFileStatus(folder).isFile():
        return [path]
    parquet = jvm.org.apache.parquet.hadoop
    found, files = [], fs.listFiles(folder, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file)

    def layout(file) -> str:
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(file, conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as threads:
        examples = dict(zip(threads.map(layout, found), found))
    return [file.toString() for file in examples.values()]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table under its fixed schema, failing on any column difference in any of its files.

    Only the file footers are consulted for the check; the returned DataFrame is
    a plain lazy scan with the explicit schema, so filters and column pruning
    still reach the Parquet reader.
    """
    expected = SCHEMAS[name]
    for file in differing_files(spark, path) or [path]:
        check_schema(name, spark.read.parquet(file).schema, expected)
    return spark.read.schema(expected).parquet(path)


def load_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Read the twelve relations ``<source_dir>/<name>.parquet`` under fixed schemas."""
    base = source_dir.rstrip("/")
    frames = at_once(spark, [partial(read_table, spark, f"{base}/{name}.parquet", name) for name in TABLE_NAMES])
    return Tables(**dict(zip(TABLE_NAMES, frames)))


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table: its name and the number of rows read, repeated rows included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB): row counts of the twelve tables.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES
)
