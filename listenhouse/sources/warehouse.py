"""The warehouse: seven Parquet tables in one catalog database.

``Warehouse`` wraps a database name and offers what the load and audit jobs need:
drop and create the seven tables (optionally bucketed by their distribution keys),
append a query result with each value cast to its target column, and read a table
back. Appends never overwrite or merge, so a second load without a reset doubles
staging, exactly like repeated ``INSERT INTO ... SELECT``.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenhouse import schemas
from listenhouse.workspace import fresh_database_name, fresh_location


class Warehouse:
    """Tables of one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    @classmethod
    def create(cls, spark: SparkSession, database: str, location: str | None = None) -> "Warehouse":
        """Create ``database`` if absent (at ``location`` when given) and wrap it."""
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        return cls(spark, database)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty database with its files under the shared scratch folder."""
        name = fresh_database_name(label)
        return cls.create(spark, name, fresh_location(spark, name))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    # -- layout -----------------------------------------------------------------

    def drop_tables(self, tables: Iterable[str] = schemas.TABLES) -> None:
        """Drop each table if present; other tables of the database are untouched."""
        for t in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def create_table(
        self,
        table: str,
        schema: T.StructType,
        buckets: int | None = None,
        bucket_column: str | None = None,
        partition_columns: Iterable[str] = (),
    ) -> None:
        """Create an empty Parquet table; fails if it already exists."""
        clauses = ""
        parts = list(partition_columns)
        if parts:
            clauses += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in parts) + ")"
        if buckets and bucket_column:
            clauses += f" CLUSTERED BY (`{bucket_column}`) INTO {int(buckets)} BUCKETS"
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({schemas.ddl(schema)}) USING parquet{clauses}")

    def create_tables(self, buckets: int | None = None, tables: Iterable[str] = schemas.TABLES) -> None:
        """Create the warehouse tables; with ``buckets``, the four keyed ones are bucketed."""
        for t in tables:
            key = schemas.DISTRIBUTION_KEYS.get(t) if buckets else None
            self.create_table(t, schemas.TABLES[t], buckets if key else None, key)

    def reset(self, buckets: int | None = None) -> None:
        """Drop all seven tables, then create them empty."""
        self.drop_tables()
        self.create_tables(buckets)

    def bucket_spec(self, table: str) -> tuple[int, str] | None:
        """``(buckets, column)`` of a bucketed table, else ``None``."""
        info = {
            r["col_name"]: r["data_type"]
            for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        }
        if "Num Buckets" not in info:
            return None
        column = info["Bucket Columns"].strip("[]` ").split("`, `")[0]
        return int(info["Num Buckets"]), column

    # -- writes -----------------------------------------------------------------

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """``df``'s columns in the table's order, each cast to its column type."""
        target = self.table(table).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table``; positional, like ``INSERT INTO t SELECT``.

        For a bucketed table the rows are first hash-partitioned on the bucket
        column into exactly as many partitions as buckets. Spark's bucket id and its
        shuffle partition id use the same hash, so each task then holds one bucket and
        writes one file for it.
        """
        rows = self.conform(table, df)
        spec = self.bucket_spec(table)
        if spec:
            n, column = spec
            rows = rows.repartition(n, F.col(column))
        rows.write.insertInto(self.name(table))

    def append_all(self, frames: dict[str, DataFrame], concurrent: bool = True) -> None:
        """Append several independent results; their jobs run side by side by default.

        Spark schedules jobs submitted from separate threads concurrently, so small
        inserts fill idle executor slots instead of waiting for each other.
        """
        if not concurrent or len(frames) < 2:
            for t, df in frames.items():
                self.append(t, df)
            return
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            for f in [pool.submit(self.append, t, df) for t, df in frames.items()]:
                f.result()

    # -- reads ------------------------------------------------------------------

    def row_counts(self, tables: Iterable[str] = schemas.TABLES) -> DataFrame:
        """``(table_name, row_count)`` of the given tables, one scan each."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
