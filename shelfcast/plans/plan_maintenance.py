"""Jobs that apply uploads and update logs to a stored supply plan table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators import loading, plan_updates
from shelfcast.sources.tables import Table

log = logging.getLogger(__name__)


def validate_and_append_uploads(table: Table, uploads: DataFrame) -> DataFrame:
    """Append all uploads to a keyed table, or none if any violates the key constraint.

    Returns the ``upload_id``, key and ``reason`` of each violation. An empty result means that the
    load was accepted.
    """
    cleaned = loading.clean_values(uploads)
    try:
        table.append(cleaned.drop("upload_id"), clean=False)
    except loading.KeyViolation as exc:
        log.warning("%s", exc)
        rejected = cleaned
    else:
        rejected = cleaned.limit(0)
    return loading.find_key_violations(rejected, table.read(), table.key(), "upload_id")


def merge_uploads(table: Table, uploads: DataFrame, quarantine_path: str) -> None:
    """Upsert the latest upload per key, and overwrite ``quarantine_path`` with null-key uploads."""
    cleaned = loading.clean_values(uploads)
    key = table.key()
    cleaned.filter(~loading.has_non_null_key(key)).write.mode("overwrite").parquet(
        quarantine_path
    )
    table.upsert(
        loading.latest_per_key(
            cleaned.filter(loading.has_non_null_key(key)), key, "upload_id"
        )
    )


def apply_update_log(
    table: Table,
    updates: DataFrame,
    report_path: str,
    updatable_cols: Sequence[str] = plan_updates.UPDATABLE_COLUMNS,
) -> None:
    """Apply an update log in one pass, and overwrite ``report_path`` with the invalid updates."""
    plan_updates.invalid_calls(updates, updatable_cols).write.mode("overwrite").parquet(
        report_path
    )
    table.update_by_key(plan_updates.resolve_latest_values(updates, updatable_cols))
