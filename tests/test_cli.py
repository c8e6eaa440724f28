import json

import pytest

from plumbline.cli import main


@pytest.fixture
def run(store):
    return lambda command: main([*command.split(), "--store", store.folder])


def test_end_to_end_workflow(spark, run, capsys):
    def overwrite_sales(select_expr: str) -> None:
        spark.range(100).selectExpr(select_expr).write.mode("overwrite").saveAsTable(
            "cli.sales"
        )

    spark.sql("CREATE DATABASE cli")
    overwrite_sales("id")
    assert run("profile --schema cli --at 2025-03-01") == 0
    assert run("bootstrap --schema cli --at 2025-03-01") == 0
    assert "Wrote 2 rules" in capsys.readouterr().out
    assert (run("check"), run("validate --schema cli")) == (0, 0)
    assert (run("freshness --at 2025-03-03"), run("freshness --at 2025-03-04")) == (
        0,
        1,
    )

    overwrite_sales("string(id div 2) AS id")
    assert run("profile --schema cli --at 2025-03-02 --resumable") == 0
    assert (run("check"), run("validate --schema cli")) == (1, 1)
    assert "This bigint column is now string" in capsys.readouterr().out

    assert run("report --schema cli --at 2025-03-02 --sample 0.5 --scan-values") == 0
    assert run("findings --min-severity HIGH --views-in cli") == 0
    assert spark.sql("SELECT category FROM cli.dq_findings").collect() == [
        ("schema_change",)
    ]
    assert run("build --schema cli --at 2025-03-03") == 1


def test_catalog_foreign_keys_are_written_to_suite_file(spark, run, store, tmp_path):
    spark.sql("CREATE DATABASE keyed")
    spark.range(3).write.saveAsTable("keyed.people")
    orders_df = spark.range(100).selectExpr(
        "id % 5 AS buyer", "DATE '2025-02-28' AS placed"
    )
    orders_df.write.saveAsTable("keyed.orders")
    fk_property = "'plumbline.references.buyer' = 'people.id'"
    spark.sql(f"ALTER TABLE keyed.orders SET TBLPROPERTIES ({fk_property})")
    assert run("build --schema keyed --at 2025-02-28") == 0

    suite_path = tmp_path / "checks" / "suite.jsonl"
    bootstrap_command = f"bootstrap --schema keyed --scan-values --max-hours 12 --output {suite_path} --at"
    assert run(f"{bootstrap_command} 2025-03-01") == 0
    suite_text = suite_path.read_text()
    (orphan_rule,) = (
        json.loads(line) for line in suite_text.splitlines() if "orphans" in line
    )
    assert (orphan_rule["column_name"], orphan_rule["target_table"]) == (
        "buyer",
        "people",
    )
    findings = spark.read.csv(store.findings_csv, header=True).collect()
    assert sorted(row.category for row in findings) == ["fk_mismatch", "freshness"]
    assert (
        run(f"{bootstrap_command} 2025-03-02") == 0
        and suite_path.read_text() == suite_text
    )

    assert run(f"validate --schema keyed --suite {suite_path} --store-failures") == 1
    assert sorted(
        row.failing_value for row in store.read("rule_failures").collect()
    ) == ["3", "4"]
    suite_path.write_text(
        "".join(line for line in suite_text.splitlines(True) if "orphans" not in line)
    )
    assert run(f"validate --schema keyed --suite {suite_path}") == 0
    assert run("profile --schema keyed --exclude * --at 2025-03-03") == 1


def test_generate_fails_without_saved_profile(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("generate")
    assert "no saved profile" in capsys.readouterr().err
