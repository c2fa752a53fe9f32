"""Tables in a folder whose rows lie together by a key, so that joins and sums by it move nothing.

The files are plain Parquet, which anything can read. What Spark needs to know about their order is put into the session's
catalog when the table is opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_MODE = "spark.sql.sources.partitionOverwriteMode"


class KeyedTable:
    """A table at ``path``, split by ``partition_by``, bucketed and sorted by ``by``.

    Tables with the same key and number of ``buckets`` join on it without a shuffle. A path always needs the same arguments.
    """

    def __init__(self, spark: SparkSession, path: str, by: str = "unit_code", buckets: int = 8, partition_by: Sequence[str] = ()) -> None:
        self.spark, self.path, self.by, self.buckets, self.partition_by = spark, path, by, buckets, list(partition_by)
        self.name = f"keyed_{sha256(path.encode()).hexdigest()[:24]}"

    def exists(self) -> bool:
        try:
            return bool(self.spark.read.parquet(self.path).columns)
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.path).schema)
            split = f"PARTITIONED BY ({', '.join(self.partition_by)})" if self.partition_by else ""
            order = f"CLUSTERED BY ({self.by}) SORTED BY ({self.by}) INTO {self.buckets} BUCKETS"
            self.spark.sql(f"CREATE TABLE {self.name} ({kinds}) USING parquet {split} {order} LOCATION '{self.path}'")
            if self.partition_by:
                self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self.spark.table(self.name)

    def write(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``. In a table that exists, only the partitions that they belong to are replaced; other files stay."""
        dealt = rows.repartition(self.buckets, self.by)
        if self.exists():
            columns = self.read().columns
            before = self.spark.conf.get(_MODE)
            self.spark.conf.set(_MODE, "dynamic")
            try:
                dealt.select(columns).write.insertInto(self.name, overwrite=True)
            finally:
                self.spark.conf.set(_MODE, before)
        else:
            writer = dealt.write.bucketBy(self.buckets, self.by).sortBy(self.by).option("path", self.path)
            (writer.partitionBy(*self.partition_by) if self.partition_by else writer).saveAsTable(self.name)
        return self.read()

    def forget(self) -> None:
        """Take the table out of the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
