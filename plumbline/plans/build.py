"""Build all monitoring tables and run all checks as a single resumable job."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from plumbline.frames import Tables, create_local_df
from plumbline.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from plumbline.functions.times import naive_utc
from plumbline.operators.findings import LOW
from plumbline.operators.suite import FAIL, PASS
from plumbline.plans.findings import load_findings
from plumbline.plans.monitoring import check_stored_run
from plumbline.plans.outcome import Outcome
from plumbline.plans.profiling import run_profile
from plumbline.plans.validation import run_suite
from plumbline.sources.store import Store
from plumbline.sources.tables import SnapshotTable
from plumbline.sources.warehouse import Patterns, Warehouse

BUILT = "built"

_STEPS = (
    StructType()
    .add("step", StringType())
    .add("row_count", LongType())
    .add("status", StringType())
)


def build_and_test(
    store: Store,
    runs: Mapping[datetime, Warehouse],
    findings_csv: str,
    suite: DataFrame,
    tables: Tables,
    exclude: Patterns = (),
    min_severity: str = LOW,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Outcome:
    """Load the findings and store the profile ``runs``, then check for drift and run the suite.

    Returns one row per step with its output row count or failure count. A failed check does not
    stop later steps. The build is identified by the latest timestamp in ``runs`` and checks that
    run, even if the store has later ones. Each step is checkpointed on completion, so a rerun
    resumes after the last completed step. If the store has no view database yet, its views are
    registered in the current database.
    """
    spark = store.spark
    built_at = max(map(naive_utc, runs))
    if not store.view_databases():
        store.keep_views_in(spark.catalog.currentDatabase())
    checkpoint_table = SnapshotTable(
        spark, store.path(f"builds/{built_at:%Y%m%dT%H%M%S%f}"), _STEPS
    )
    completed_steps = {
        row.step: tuple(row) for row in checkpoint_table.read().collect()
    }

    def run_step(
        name: str, step_fn: Callable[[], DataFrame], is_check: bool = False
    ) -> None:
        if name not in completed_steps:
            row_count = step_fn().count()
            check_status = FAIL if row_count else PASS
            completed_steps[name] = (
                name,
                row_count,
                check_status if is_check else BUILT,
            )
            checkpoint_table.replace(
                create_local_df(spark, completed_steps.values(), _STEPS)
            )

    def store_runs() -> DataFrame:
        for profiled_at, warehouse in runs.items():
            run_profile(warehouse, store, profiled_at, exclude)
        return store.history.read(runs)

    def find_non_passing_rules() -> DataFrame:
        return run_suite(suite, tables, store).rows.filter(F.col("status") != PASS)

    run_step("findings", lambda: load_findings(findings_csv, store, min_severity))
    run_step("history", store_runs)
    run_step("baseline", lambda: store.history.run_and_baseline(built_at)[1].rows)
    run_step(
        "drift", lambda: check_stored_run(store, built_at, limits).rows, is_check=True
    )
    run_step("suite", find_non_passing_rules, is_check=True)
    return Outcome(
        checkpoint_table.read(),
        passed=all(status != FAIL for *_, status in completed_steps.values()),
    )
