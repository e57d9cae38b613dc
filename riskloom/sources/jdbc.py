"""Access to operational databases and OLAP stores through Spark's JDBC data source."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings. ``properties`` holds credentials and any extra JDBC options."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    ids_per_task: int = 250_000
    batch_rows: int = 10_000

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Run ``query`` in the database over a single connection; intended for small results."""
        return spark.read.format("jdbc").options(**self._options(), query=query).load()

    def schema(self, spark: SparkSession, table: str) -> StructType:
        return self.read_query(spark, f"SELECT * FROM {table}").schema

    def read_table(
        self, spark: SparkSession, table: str, created_from: date | None = None
    ) -> DataFrame:
        """Read ``table`` in parallel, partitioned by its integer ``id``. Filters are pushed down.

        With ``created_from``, only rows created on or after that date are read, and the partition
        bounds are computed from those rows.
        """
        columns = self._quoted_columns(spark, table)
        id_column = columns["id"]
        query = f"SELECT * FROM {table}"
        if created_from:
            query += (
                f" WHERE {columns['created_at']} >= {{ts '{created_from} 00:00:00'}}"
            )
        subquery = f"({query}) selected"
        bounds_query = (
            f"SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {subquery}"
        )
        min_id, max_id = self.read_query(spark, bounds_query).first()
        reader = spark.read.format("jdbc").options(**self._options(), dbtable=subquery)
        if min_id is not None:
            num_partitions = min(
                self.max_connections,
                math.ceil((max_id - min_id + 1) / self.ids_per_task),
            )
            reader = reader.options(
                partitionColumn=id_column,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=num_partitions,
            )
        return reader.load()

    def append(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` into ``table`` in batches.

        A task retried after committing inserts its rows again, so ``table`` should be a staging
        table or one that deduplicates by key.
        """
        df.write.format("jdbc").mode("append").options(
            **self._options(), dbtable=table, numPartitions=self.max_connections
        ).save()

    def _quoted_columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map each lowercase column name to its quoted identifier in the database's dialect."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column_names = self.schema(spark, table).names
        return {name.lower(): dialect.quoteIdentifier(name) for name in column_names}

    def _options(self) -> dict[str, object]:
        batch_options = {"fetchsize": self.batch_rows, "batchsize": self.batch_rows}
        return {
            "url": self.url,
            "preferTimestampNTZ": True,
            **batch_options,
            **self.properties,
        }
