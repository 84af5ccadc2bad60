"""Idempotent batch loading. Batches are identified by a content fingerprint, regardless of path or name.

Each load step is committed together with a marker containing the batch's fingerprint. A restarted load skips the
steps that already have a marker, and reloading the same rows is a no-op.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from staymart.sources.warehouse import Draft, Snapshot, Warehouse

_BATCH_MARKER_PREFIX = "batch:"


def compute_fingerprint(rows: DataFrame) -> str:
    """Return a hash of the rows, including duplicates, that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in rows.columns)
    totals = rows.agg(
        count("*"), expr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))")
    ).first()
    return hashlib.sha256(repr(tuple(totals)).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Batch:
    """A batch's fingerprint and optional producer-assigned name. A name cannot be reused for different content."""

    content: str
    name: str | None = None

    def mark(self, step: str) -> str:
        return f"{_BATCH_MARKER_PREFIX}{self.content}:{step}"

    def run_once(
        self, warehouse: Warehouse, step: str, run_step: Callable[[Draft], None]
    ) -> Snapshot:
        """Run and commit a load step for this batch, unless it has already been committed."""
        draft = warehouse.begin()
        if (
            self.name
            and draft.marks.setdefault(
                f"{_BATCH_MARKER_PREFIX}named:{self.name}", self.content
            )
            != self.content
        ):
            raise ValueError(
                f"The batch {self.name!r} was loaded before with other content."
            )
        if self.mark(step) not in draft.marks:
            with draft:
                run_step(draft)
                draft.marks[self.mark(step)] = draft.version + 1
        return draft


def clear_batch_markers(draft: Draft) -> None:
    """Remove all batch markers so that batches can be reloaded when their target tables are rebuilt."""
    draft.marks = {
        key: value
        for key, value in draft.marks.items()
        if not key.startswith(_BATCH_MARKER_PREFIX)
    }
