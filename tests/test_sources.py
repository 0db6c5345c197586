"""Tables of several files are checked file by file."""

import pytest
from pyspark.sql import functions as F

from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.tables import SchemaMismatch, differing_files, read_table


@pytest.mark.parametrize("deviating", ["first", "last"])
@pytest.mark.parametrize(
    "change, message",
    [
        (lambda df: df.drop("name"), "missing column name"),
        (lambda df: df.withColumn("city", F.lit("x")), "unexpected column city"),
        (lambda df: df.withColumn("name", F.lit(1)), "column name is int"),
    ],
)
def test_one_deviating_file_is_rejected(spark, scratch_dir, deviating, change, message):
    stores = spark.createDataFrame([(1, "S", True, None)], SCHEMAS["stores"])
    path = f"{scratch_dir}/stores.parquet"
    frames = [stores, stores, stores, change(stores)]
    for df in frames[::-1] if deviating == "first" else frames:
        df.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=message):
        read_table(spark, path, "stores")


def test_equal_files_are_one_layout(spark, scratch_dir):
    stores = spark.createDataFrame([(i, "S", True, None) for i in range(9)], SCHEMAS["stores"])
    stores.repartition(5).write.parquet(f"{scratch_dir}/stores.parquet")
    assert len(differing_files(spark, f"{scratch_dir}/stores.parquet")) == 1
    assert read_table(spark, f"{scratch_dir}/stores.parquet", "stores").count() == 9
