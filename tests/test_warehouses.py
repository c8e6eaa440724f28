import uuid
from contextlib import closing

import pytest
from pyspark.errors import AnalysisException
from plumbline.relations import ForeignKey, Relation
from plumbline.sources.warehouse import CatalogWarehouse, ParquetWarehouse, is_excluded
from tests.building import table


@pytest.mark.parametrize(
    ("name", "excluded"),
    [
        ("staging_a", True),
        ("stagingXa", False),
        ("Staging_a", False),
        ("old_staging_a", False),
        ("tmp1", True),
        ("tmp12", False),
        ("a[1].b", True),
        ("a1.b", False),
    ],
)
def test_exclusion_patterns(name, excluded):
    assert is_excluded(name, " staging_*, tmp? ,a[1].b") is excluded


def test_parquet_warehouse_reads_only_monitored_tables(spark, tmp_path):
    complete_fk = ("id", "kept", "id")
    incomplete_fk = ("id", "kept", None)
    catalog_df = table(
        "table_name string, table_schema string, table_type string, primary_key string, "
        "foreign_keys array<struct<column_name:string,target_table:string,target_column:string>>",
        [
            ("kept", "s", "BASE TABLE", "id", [complete_fk, incomplete_fk, None]),
            ("unreadable", "s", "BASE TABLE", None, None),
            ("a_view", "s", "VIEW", None, []),
            ("dq_catalog", "s", "BASE TABLE", None, []),
            ("elsewhere", "other", "BASE TABLE", None, []),
        ],
    )
    catalog_df.write.parquet(f"{tmp_path}/dq_catalog.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/kept.parquet")

    warehouse = ParquetWarehouse(spark, str(tmp_path), "s")
    assert warehouse.monitored("un*") == [
        Relation("kept", "id", (ForeignKey(*complete_fk),))
    ]
    assert list(warehouse.tables("un*")) == ["kept"]
    with pytest.raises(AnalysisException):
        warehouse.tables()


def test_catalog_warehouse_excludes_views_and_internal_tables(spark):
    spark.sql("CREATE DATABASE monitored")
    for name in ("sales", "dq_history"):
        spark.range(3).write.saveAsTable(f"monitored.{name}")
    spark.sql("CREATE VIEW monitored.recent AS SELECT * FROM monitored.sales")
    spark.range(1).createOrReplaceTempView("scratch")
    tables = CatalogWarehouse(spark, "monitored").tables()
    assert {name: df.count() for name, df in tables.items()} == {"sales": 3}


@pytest.fixture
def database_url(spark) -> str:
    """Return the URL of an in-memory Derby database in Spark's JVM (no server or port needed)."""
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.lang.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    statements = [
        "CREATE TABLE hr.people (id INT PRIMARY KEY)",
        "CREATE TABLE pairs (a VARCHAR(9), b VARCHAR(9), PRIMARY KEY (a, b))",
        """CREATE TABLE "odd orders" (
            "select" BIGINT PRIMARY KEY, owner INT REFERENCES hr.people, a VARCHAR(9), b VARCHAR(9),
            FOREIGN KEY (a, b) REFERENCES pairs)""",
        "CREATE VIEW recent AS SELECT * FROM pairs",
        "INSERT INTO hr.people VALUES 7",
        "CREATE TABLE hr.visits (rare INT, flag INT, seen DATE)",
        *(
            f"INSERT INTO hr.visits VALUES (NULL, {n % 2}, '2025-03-1{n}')"
            for n in range(9)
        ),
        "INSERT INTO hr.visits VALUES (1, 0, NULL), (1000, 0, NULL)",
        """INSERT INTO "odd orders" ("select", owner, a)
            VALUES (1, 7, ''), (50, 7, 'x'), (3000000000, NULL, NULL)""",
    ]
    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return url
