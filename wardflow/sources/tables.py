"""Named Parquet tables in a warehouse folder, registered in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.session import new_run_dir


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """A catalog database whose tables are Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "clinical"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(self.root)}'")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse for one run of a job, under the checkpoint root."""
        return cls(spark, new_run_dir(spark, job) + "/warehouse",
                   database=f"wardflow_{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _describe(self, table: str, comment: str | None, properties: dict[str, str] | None):
        if properties:
            pairs = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({pairs})")
        if comment:
            self.spark.sql(f"COMMENT ON TABLE {self.name(table)} IS '{_quote(comment)}'")

    def overwrite(self, df: DataFrame, table: str, comment: str | None = None,
                  properties: dict[str, str] | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's contents and return it as read back.

        The rows go to a new folder, and the table is switched to it once it is complete. A stop
        before leaves the table as it was, and readers that began earlier finish on the old folder.
        Only a change of columns, which the catalog cannot switch, replaces the table's entry.
        """
        if partition_by:
            (df.write.mode("overwrite").format("parquet").option("path", self.path(table))
             .partitionBy(*partition_by).saveAsTable(f"{self.database}.{table}"))
        else:
            folder = f"{self.path(table)}/{uuid.uuid4().hex}"
            df.write.parquet(folder)
            self._switch(table, folder)
        self._describe(table, comment, properties)
        return self.read(table)

    def _switch(self, table: str, folder: str) -> None:
        columns = self.spark.read.parquet(folder).schema.simpleString()
        if self.exists(table) and self.read(table).schema.simpleString() == columns:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{_quote(folder)}'")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.catalog.createTable(f"{self.database}.{table}", path=folder, source="parquet")

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str],
                           comment: str | None = None,
                           properties: dict[str, str] | None = None) -> None:
        """Replace only the partitions present in ``df``, creating the table on first use."""
        if not self.exists(table):
            self.overwrite(df, table, comment, properties, partition_by)
            return
        columns = self.spark.table(f"{self.database}.{table}").columns
        (df.select(*columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").insertInto(f"{self.database}.{table}"))

    def append(self, df: DataFrame, table: str, comment: str | None = None,
               properties: dict[str, str] | None = None) -> None:
        """Append rows, creating the table on first use."""
        created = not self.exists(table)
        (df.write.mode("append").format("parquet").option("path", self.path(table))
         .saveAsTable(f"{self.database}.{table}"))
        if created:
            self._describe(table, comment, properties)

    def create(self, table: str, schema: StructType, partition_by: str,
               comment: str | None = None, properties: dict[str, str] | None = None) -> None:
        """Create a partitioned table unless it exists; files already in its folder stay."""
        if self.exists(table):
            return
        (self.spark.createDataFrame([], schema).write.mode("append").format("parquet")
         .partitionBy(partition_by).option("path", self.path(table))
         .saveAsTable(f"{self.database}.{table}"))
        self._describe(table, comment, properties)

    def read_partitions(self, table: str) -> DataFrame:
        """Read a table whose partition folders were written straight to its path."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(f"{self.database}.{table}")

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {r["key"]: r["value"] for r in rows}
