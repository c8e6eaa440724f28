"""Discover the tables to monitor and their declared keys."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.frames import Tables, get_spark_session
from plumbline.functions.values import quoted, sql_text
from plumbline.relations import ForeignKey, Relation

log = logging.getLogger(__name__)

Patterns = str | Iterable[str]


def is_excluded(name: str, patterns: Patterns) -> bool:
    """Return whether any pattern, from a list or comma-separated string, matches the whole name.

    ``*`` matches any sequence of characters and ``?`` matches one. All other characters are
    literal, and matching is case-sensitive.
    """
    if isinstance(patterns, str):
        patterns = [pattern.strip() for pattern in patterns.split(",")]
    regexes = (re.escape(p).replace(r"\*", ".*").replace(r"\?", ".") for p in patterns)
    return any(re.fullmatch(regex, name, re.DOTALL) for regex in regexes)


class Warehouse(ABC):
    """A set of tables, usually one schema of a catalog. Listing it reads no table data."""

    # Tables with this prefix belong to the monitor and are excluded from monitoring.
    own_prefix = "dq_"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def relations(self) -> list[Relation]:
        """List the schema's tables and views."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table in the schema or one referenced by a foreign key. Raise if unreadable."""

    def monitored(self, exclude: Patterns = ()) -> list[Relation]:
        """List the base tables sorted by name, omitting excluded tables and the monitor's own."""
        return [
            relation
            for relation in sorted(self.relations(), key=lambda relation: relation.name)
            if not relation.is_view
            and not (self.own_prefix and relation.name.startswith(self.own_prefix))
            and not is_excluded(relation.name, exclude)
        ]

    def tables(self, exclude: Patterns = ()) -> dict[str, DataFrame]:
        """The monitored tables. One that is unreadable raises: skipped, it would look dropped."""
        return {
            relation.name: self.read(relation.name)
            for relation in self.monitored(exclude)
        }

    def tables_and_targets(self, exclude: Patterns = ()) -> dict[str, DataFrame]:
        """Read the tables a suite needs: the monitored tables and their foreign key targets.

        Unreadable tables are logged and skipped, so only the rules that use them report errors.
        """
        relations = self.monitored(exclude)
        targets = {
            key.target_table for relation in relations for key in relation.foreign_keys
        }
        tables = {}
        for name in sorted(targets.union(relation.name for relation in relations)):
            try:
                tables[name] = self.read(name)
            except (PySparkException, Py4JJavaError):
                log.exception("%s cannot be opened", name)
        return tables


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def parse_relations(catalog_df: DataFrame) -> list[Relation]:
    """Parse a catalog table into relations, ignoring incomplete foreign keys.

    The table has one row per relation: ``table_name``, ``table_schema``, ``table_type``,
    ``primary_key`` and ``foreign_keys``, an array of structs with ``column_name``,
    ``target_table`` and ``target_column``.
    """
    return [
        Relation(
            name=row.table_name,
            primary_key=row.primary_key or None,
            foreign_keys=tuple(
                ForeignKey(key.column_name, key.target_table, key.target_column)
                for key in row.foreign_keys or ()
                if key and all(key)
            ),
            is_view=row.table_type != "BASE TABLE",
        )
        for row in catalog_df.collect()
    ]


class ParquetWarehouse(Warehouse):
    """A schema stored as a directory of ``<name>.parquet`` tables, one of which is the catalog."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, catalog: str = "dq_catalog"
    ):
        super().__init__(spark)
        self.folder = folder
        self.schema = schema
        self.catalog = catalog

    def relations(self) -> list[Relation]:
        return parse_relations(
            self.read(self.catalog).filter(F.col("table_schema") == self.schema)
        )

    def read(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, name)


class CatalogWarehouse(Warehouse):
    """A database in the Spark session's catalog. Keys are declared as table properties::

    ALTER TABLE shop.orders SET TBLPROPERTIES (
        'plumbline.primary_key' = 'id', 'plumbline.references.customer_id' = 'customers.id')
    """

    _PRIMARY_KEY, _REFERENCES = "plumbline.primary_key", "plumbline.references."

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark)
        self.schema = schema

    def relations(self) -> list[Relation]:
        return [
            replace(self._keys(table.name), is_view=table.tableType == "VIEW")
            for table in self.spark.catalog.listTables(self.schema)
            if not table.isTemporary
        ]

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def declare(self, relation: Relation) -> None:
        """Store the relation's primary and foreign keys as table properties."""
        properties = {self._PRIMARY_KEY: relation.primary_key or ""} | {
            self._REFERENCES + key.column: f"{key.target_table}.{key.target_column}"
            for key in relation.foreign_keys
        }
        properties_sql = ", ".join(
            " = ".join(map(sql_text, entry)) for entry in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(relation.name)} SET TBLPROPERTIES ({properties_sql})"
        )

    def _keys(self, name: str) -> Relation:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect()
        )
        foreign_keys = []
        for key, target in sorted(properties.items()):
            if key.startswith(self._REFERENCES):
                if "." not in target:
                    raise ValueError(
                        f"{key} of {name} must be a table and a column, as in 'a.id'"
                    )
                column = key.removeprefix(self._REFERENCES)
                foreign_keys.append(ForeignKey(column, *target.split(".", 1)))
        return Relation(
            name, properties.get(self._PRIMARY_KEY) or None, tuple(foreign_keys)
        )

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{quoted(name)}"


class DataFrameWarehouse(Warehouse):
    """A warehouse backed by a mapping of names to DataFrames, with optional key declarations.

    ``read_other`` reads foreign key targets that are not in ``tables``.
    """

    def __init__(
        self,
        tables: Tables,
        keys: Iterable[Relation] = (),
        read_other: Callable[[str], DataFrame] | None = None,
    ):
        super().__init__(get_spark_session(tables))
        self._tables = dict(tables)
        self._keys = {relation.name: relation for relation in keys}
        self._read_other = read_other

    def relations(self) -> list[Relation]:
        return [self._keys.get(name, Relation(name)) for name in self._tables]

    def read(self, name: str) -> DataFrame:
        if name not in self._tables and self._read_other:
            return self._read_other(name)
        return self._tables[name]
