"""Delete user data from stored tables to fulfill right-to-erasure requests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackmart.session import run_concurrently
from trackmart.storage import Table, materialize, temporary_steps
from trackmart.storage.rewrites import delete_rows

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Erasure result for one table. `left` lists directories from earlier runs that this run may not delete."""

    erased_rows: int
    left: list[str]


@temporary_steps()
def erase_users(
    requests: DataFrame, tables: Sequence[Table]
) -> dict[str, ErasureResult]:
    """Delete every row whose `user_id` is in `requests` from the tables, and return the results by table name.

    Only files containing a matching row are rewritten, so the operation is idempotent and safe to retry after an
    interruption. Superseded files and old versions are purged if these `Table` objects wrote them. Any others are no
    longer visible to readers, but the erasure is not complete until the directories listed in `left` are deleted too.
    """
    user_ids = materialize(requests.select("user_id").dropna().distinct())

    def erase_from_table(table: Table) -> tuple[str, ErasureResult]:
        result = ErasureResult(delete_rows(table, user_ids), table.purge())
        _log.info("erased %d rows from %s", result.erased_rows, table.spec.name)
        if result.left:
            _log.warning("to complete the erasure, delete: %s", ", ".join(result.left))
        return table.spec.name, result

    return dict(
        run_concurrently(
            requests.sparkSession,
            *(partial(erase_from_table, table) for table in tables),
        )
    )
