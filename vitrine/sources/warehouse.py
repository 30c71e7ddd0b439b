"""The warehouse: a target that holds dim_customer, dim_product and fact_sales.

A target is any Spark data source given by format and options: ``jdbc`` with a connection URL for
a database, or a file format (Parquet by default) under a root folder. Loading replaces each table
whole -- customers, then products, then sales -- and reading may be split across workers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LOAD_ORDER = ("dim_customer", "dim_product", "fact_sales")


@dataclass(frozen=True)
class WarehouseTarget:
    """Where the warehouse tables live.

    ``format="jdbc"`` writes with ``options`` (url, user, password, driver, batchsize, ...) and
    ``dbtable`` set per table; ``truncate`` keeps the table definition when replacing. Any other
    format writes ``<root>/<table>``.
    """

    format: str = "parquet"
    root: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def _jdbc(self) -> bool:
        return self.format == "jdbc"

    def write(self, df: DataFrame, table: str) -> None:
        writer = df.write.mode("overwrite").format(self.format).options(**self.options)
        if self._jdbc():
            writer.option("dbtable", table).option("truncate", "true").save()
        else:
            writer.save(f"{self.root}/{table}")

    def read(self, spark: SparkSession, table: str, partition_column: str | None = None,
             bounds: tuple[int, int] | None = None, num_partitions: int | None = None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self._jdbc():
            reader = reader.option("dbtable", table)
            if partition_column and bounds and num_partitions:
                reader = (reader.option("partitionColumn", partition_column)
                          .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                          .option("numPartitions", str(num_partitions)))
            return reader.load()
        return reader.load(f"{self.root}/{table}")


def replace_tables(tables: Mapping[str, DataFrame], target: WarehouseTarget) -> None:
    """Replace the warehouse tables whole, in load order (customers, products, sales). Each table
    commits on its own, so a failure part-way leaves earlier tables replaced."""
    for name in LOAD_ORDER:
        if name in tables:
            target.write(tables[name], name)


def create_star_schema(spark: SparkSession, target: WarehouseTarget, replace: bool = False) -> None:
    """Create the three warehouse tables, empty, with the star schema's column types (sales with
    their generated ``sale_id``), so a database target holds the declared types before any load.
    Existing tables are left alone unless ``replace`` is set."""
    from pyspark.sql.types import LongType, StructField, StructType

    from vitrine.schema import DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA, FACT_SALES_SCHEMA

    schemas = {
        "dim_customer": DIM_CUSTOMER_SCHEMA,
        "dim_product": DIM_PRODUCT_SCHEMA,
        "fact_sales": StructType([StructField("sale_id", LongType(), False), *FACT_SALES_SCHEMA.fields]),
    }
    for name in LOAD_ORDER:
        empty = spark.createDataFrame([], schemas[name])
        writer = empty.write.format(target.format).options(**target.options).mode(
            "overwrite" if replace else "ignore")
        if target.format == "jdbc":
            writer.option("dbtable", name).save()
        else:
            writer.save(f"{target.root}/{name}")
