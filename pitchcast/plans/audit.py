"""Run declared data quality checks and the standard suites."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.checks import (
    Check,
    Tables,
    count_checked_rows,
    find_failing_rows,
)
from pitchcast.plans.suites import STANDARD_CHECKS
from pitchcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps the data folder table names used by the standard checks to their names in a built warehouse.
_WAREHOUSE_TABLE_NAMES = {
    "fixtures": "match",
    "shots": "shot",
    "teams": "team",
    "players": "player",
}


class AuditResult(NamedTuple):
    """One result row per check, with its `checked` and `failures` counts, and whether all checks `passed`."""

    results: DataFrame
    passed: bool


def audit_warehouse(warehouse: Warehouse) -> AuditResult:
    """Run the standard checks on the tables that have been built."""
    table_names = {
        check.table: _WAREHOUSE_TABLE_NAMES.get(check.table, check.table)
        for check in STANDARD_CHECKS
    }
    tables = {
        name: warehouse.read(table)
        for name, table in table_names.items()
        if table in warehouse
    }
    if "fixtures" not in tables:
        raise ValueError(
            "There is nothing to check before the staging tables are built"
        )
    return run_audit(
        warehouse, tables, [check for check in STANDARD_CHECKS if check.table in tables]
    )


def run_audit(
    warehouse: Warehouse, tables: Tables, checks: Sequence[Check]
) -> AuditResult:
    """Run every check, even if some fail.

    Writes the summary to `check_result`, failing rows to `check_failure`, and the status to the `checks_passed` mark.
    """
    with warehouse.transaction():
        failing_rows = warehouse.replace(
            "check_failure", find_failing_rows(checks, tables)
        )
        failure_counts = failing_rows.groupBy("check").agg(
            F.expr("sum(failures) AS failures")
        )
        summary = (
            count_checked_rows(checks, tables)
            .join(failure_counts, "check", "left")
            .fillna(0, ["failures"])
        )
        results = warehouse.replace("check_result", summary)
        num_failed = results.filter("failures > 0").count()
        warehouse.mark("checks_passed", not num_failed)
    logger.log(
        logging.WARNING if num_failed else logging.INFO,
        "%d of %d checks failed",
        num_failed,
        len(checks),
    )
    return AuditResult(results, passed=not num_failed)
