"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StructType

from tallyhall.plans.scratch import stage
from tallyhall.session import is_local_mode

URL_SETTING = "spark.tallyhall.databaseUrl"
DERBY_DECIMAL_DIGITS = 31
ROWS_PER_INSERT = 10_000
MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database that supports transactional DDL, such as PostgreSQL or Derby.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``.
    ``connections`` limits the number of concurrent write tasks.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.tallyhall.databaseUrl``.

        In local mode, defaults to an embedded in-memory Derby database, which opens no port.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:tallyhall;create=true")

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table and cast its columns to the types in ``schema``."""
        df = spark.read.jdbc(self.url, table, properties=dict(self.properties))
        return df.select(*[col(column.name).cast(column.dataType) for column in schema])

    def replace_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Atomically create or replace several tables.

        Rows are written to staging tables in parallel, and the tables are then renamed in a single transaction.
        """
        staging_tables = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in tables}
        try:
            for name, df in tables.items():
                self._fill(staging_tables[name], df)
            with self._transaction(spark) as connection:
                for name, staging_table in staging_tables.items():
                    _drop_table_if_exists(connection, name)
                    rename_sql = (
                        "RENAME TABLE {} TO {}"
                        if self._is_derby
                        else "ALTER TABLE {} RENAME TO {}"
                    )
                    connection.createStatement().executeUpdate(
                        rename_sql.format(staging_table, name)
                    )
        except Exception:
            with self._transaction(spark) as connection:
                for staging_table in staging_tables.values():
                    _drop_table_if_exists(connection, staging_table)
            raise

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _fill(self, table: str, df: DataFrame) -> None:
        """Write a new table and verify its row count.

        A task that fails just after committing is retried and inserts duplicate rows, so the table is
        overwritten if the count does not match.
        """
        spark = df.sparkSession
        staged_df = stage(self._with_storable_decimals(df))
        expected_count = staged_df.count()
        writer = staged_df.write.options(
            numPartitions=self.connections, batchsize=ROWS_PER_INSERT
        )
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            if self._count(spark, table) == expected_count:
                return
        raise RuntimeError(
            f"{table} never held exactly the {expected_count} rows that were sent. Nothing was published."
        )

    def _count(self, spark: SparkSession, table: str) -> int:
        with self._transaction(spark) as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _with_storable_decimals(self, df: DataFrame) -> DataFrame:
        """Cap decimal precision for Derby. By default, Spark would reduce the scale and lose the cents."""
        decimal_casts = {
            column.name: col(column.name).cast(
                DecimalType(DERBY_DECIMAL_DIGITS, column.dataType.scale)
            )
            for column in df.schema
            if isinstance(column.dataType, DecimalType)
            and column.dataType.precision > DERBY_DECIMAL_DIGITS
        }
        return df.withColumns(decimal_casts) if self._is_derby else df

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _drop_table_if_exists(connection, table: str) -> None:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    table_exists = result_set.next()
    result_set.close()
    if table_exists:
        connection.createStatement().executeUpdate(f"DROP TABLE {table}")
