"""Table stores for staging and report tables.

A store maps a table name to a place: a Parquet folder under a root path, or
a table in a database reached over JDBC. Both replace a table with one
parallel write and read it back in parallel; neither routes rows through the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column that spreads a database table's rows evenly over parallel reads.
READ_PART = "read_part"


@dataclass(frozen=True)
class ParquetStore:
    """Tables as Parquet folders ``<root>/<table>``, compressed by Zstandard: digests take half the room of Snappy's."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(
        self, df: DataFrame, table: str, mode: str = "overwrite", partition_by: list[str] | None = None, keep_others: bool = False
    ) -> None:
        """Replace (or append to) a table, schema included, optionally partitioned by columns.

        With ``keep_others`` only the partitions that ``df`` has rows for are replaced.
        """
        writer = df.write.mode(mode).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        writer.parquet(self.path(table))

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with ``schema`` declared, a table written empty reads as no rows."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def exists(self, spark: SparkSession, table: str) -> bool:
        """True when the table folder exists (checked on the file system, not by a query)."""
        return self._path_exists(spark, self.path(table))

    def complete(self, spark: SparkSession, table: str) -> bool:
        """True when the last write of the table finished (Spark's success marker is present)."""
        return self._path_exists(spark, f"{self.path(table)}/_SUCCESS")

    @staticmethod
    def _path_exists(spark: SparkSession, path: str) -> bool:
        try:
            jvm = spark.sparkContext._jvm
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            return bool(fs.exists(hadoop_path))
        except AttributeError:
            try:
                spark.read.parquet(path).schema
            except AnalysisException:
                return False
            return True


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a database reached over JDBC.

    ``properties`` holds ``user``, ``password`` and ``driver``; the caller
    supplies them. ``max_connections`` caps the parallel writers (and readers)
    so a large cluster does not flood the database; ``batch_size`` bounds the
    rows per insert statement batch. With ``read_parts`` above 0, written tables
    get a column that numbers that many equal parts, and are read in parallel by
    it: a table needs no numeric key, and no frequent key makes a part large.
    """

    url: str
    properties: dict = field(default_factory=dict)
    max_connections: int = 8
    batch_size: int = 500
    read_parts: int = 0

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        truncate: bool = False,
        partition_by: list[str] | None = None,
    ) -> None:
        """Replace a table (drop and create, or truncate when asked) or append to it.

        ``partition_by`` is accepted for interface parity with the Parquet store
        and ignored: a database lays out its own tables.
        """
        if self.read_parts:
            df = df.withColumn(READ_PART, F.pmod(F.monotonically_increasing_id(), F.lit(self.read_parts)).cast("int"))
        writer = (
            df.write.mode(mode)
            .option("batchsize", self.batch_size)
            .option("numPartitions", self.max_connections)
            .option("truncate", truncate)
        )
        writer.jdbc(self.url, table, mode=mode, properties=dict(self.properties))

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        lower_bound: int | None = None,
        upper_bound: int | None = None,
        schema: T.StructType | None = None,
    ) -> DataFrame:
        """Read a table; with ``read_parts``, or a numeric ``partition_column`` and bounds, in parallel.

        Rows outside the bounds and NULL keys are still read, by the first and
        last partitions. ``schema`` is accepted for interface parity with the
        Parquet store; the database supplies the table's own schema.
        """
        props = dict(self.properties)
        if self.read_parts and partition_column is None:
            return self._read_ranges(spark, table, READ_PART, 0, self.read_parts).drop(READ_PART)
        if partition_column is None:
            return spark.read.jdbc(self.url, table, properties=props)
        return self._read_ranges(spark, table, partition_column, lower_bound, upper_bound)

    def _read_ranges(self, spark: SparkSession, table: str, column: str, lower: int, upper: int) -> DataFrame:
        return spark.read.jdbc(
            self.url,
            table,
            column=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self.max_connections,
            properties=dict(self.properties),
        )

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table).schema
        except Exception:
            return False
        return True

    def complete(self, spark: SparkSession, table: str) -> bool:
        """A database write is transactional per connection; an existing table counts as complete."""
        return self.exists(spark, table)


def load_batched(df: DataFrame, store: JdbcStore, table: str, batch_size: int = 500) -> None:
    """Load every row into a database table in inserts of at most ``batch_size`` rows.

    The table is emptied once (truncated when it exists, created otherwise)
    before the first insert and never between batches. Each writer sends its
    rows in JDBC batches of ``batch_size``; at most ``store.max_connections``
    writers run at once.
    """
    replace(store, batch_size=batch_size).write(df, table, mode="overwrite", truncate=True)
