"""Storage for the monitor's own tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.folders import Folder
from plumbline.functions.values import quoted
from plumbline.schemas import RICH_PROFILE
from plumbline.sources.history import ProfileHistory
from plumbline.sources.tables import SnapshotTable
from plumbline.sources.warehouse import Warehouse


class Store:
    """Names the tables that several jobs share. Put it on storage that all executors reach.

    With ``views_in``, a database of Spark's catalog, the history, its baseline and every published
    table also get a view there, such as ``dq_baseline`` or ``dq_findings``. These give SQL and
    dashboards names that do not change. The store remembers the database, so every later job keeps
    the views current.
    """

    def __init__(self, spark: SparkSession, folder: str, views_in: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.history = ProfileHistory(
            spark, self.path("history"), on_write=self._expose_history
        )
        self.rich_history = ProfileHistory(
            spark, self.path("rich_history"), RICH_PROFILE
        )
        self.findings_csv = self.path("findings_csv")
        self.suite = self.path("suite")
        if views_in:
            self.keep_views_in(views_in)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return its new contents."""
        table = SnapshotTable(self.spark, self.path(name), df.schema)
        table.replace(df)
        self.expose(name, table.as_sql())
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read the latest published snapshot of the named table."""
        table = SnapshotTable(self.spark, self.path(name), StructType())
        return self.spark.read.parquet(table.current_folder())

    def keep_views_in(self, database: str) -> None:
        if not self.spark.catalog.databaseExists(database):
            raise LookupError(f"there is no database {database} to keep views in")
        Folder(self.spark, self.path(f"views_in/{database}")).create()
        self._expose_history()

    def view_databases(self) -> list[str]:
        """Return the registered view databases that exist in this session's catalog."""
        registered_databases = Folder(self.spark, self.path("views_in")).find("*")
        return list(filter(self.spark.catalog.databaseExists, registered_databases))

    def expose(self, name: str, query: str) -> None:
        """Create or replace the named view in every view database."""
        for database in self.view_databases():
            view = f"{database}.{quoted(Warehouse.own_prefix + name)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _expose_history(self) -> None:
        if self.view_databases():
            runs = self.history.runs()
            self.expose("profile_history", self.history.as_sql(runs))
            self.expose("baseline", self.history.as_sql(runs[-2:-1]))
