"""Loading the study's stored source tables from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column added by ``load_table(..., with_order=True)``: (file path, row
#: position) of each row, so "first row in table order" is well defined
#: across files and splits.
ORDER_COL = "_table_order"

#: The twelve source tables of the study, in the order reports list them.
SOURCE_TABLES = (
    "vocabulary",
    "areas",
    "area_shapes",
    "household_income",
    "rent_prices",
    "sale_prices",
    "incidents",
    "population_rates",
    "household_occupancy",
    "place_registry",
    "business_census",
    "vehicle_ages",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    With ``with_order`` the row's place in table order (files in name order,
    then row position inside the file) is kept as a struct column
    ``ORDER_COL``; it comes from the Parquet scan's hidden metadata, so it
    costs no extra pass and holds across any number of splits.
    """
    df = spark.read.parquet(table_path(folder, name))
    if with_order:
        df = df.withColumn(
            ORDER_COL,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return df


class StudyTables:
    """Lazy access to the source tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.folder, name)

    def ordered(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name, with_order=True)
