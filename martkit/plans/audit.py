"""Helpers for loads and audits to record data quality failures or raise on them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martkit.operators.quality import (
    DataQualityError,
    find_key_violations,
    raise_on_failed_checks,
)
from martkit.sources.scratch import materialize
from martkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_key_violations(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    strict: bool = False,
) -> int:
    """Write duplicate or null keys to ``<table>_key_breaches`` and return their count.

    If ``strict``, raise ``DataQualityError`` when there are any violations.
    """
    violations = find_key_violations(df, keys)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in violations.dtypes)
    report = warehouse.table(f"{table}_key_breaches", schema)
    report.replace(violations)
    count = report.read().count()
    if count and strict:
        raise DataQualityError(
            f"{table} would have {count} bad keys; see {report.location.path}"
        )
    if count:
        log.warning(
            "%s has %d repeated or null keys; see %s",
            table,
            count,
            report.location.path,
        )
    return count


def enforce_checks(report: DataFrame, strict: bool) -> DataFrame:
    """Return the check report. If ``strict``, raise when any check has failed."""
    return raise_on_failed_checks(materialize(report)) if strict else report
