"""Detect increments that would overflow a 64-bit view counter.

Whether an increment overflows depends on which earlier ones were rejected, so edits are replayed in order.
Replay is only needed for the rare addresses whose counts could reach the limit.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.operators.version_checks import (
    ACCEPTED_RESULTS,
    apply_write,
    map_sorted_groups,
)
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def has_overflow_risk(docs: DataFrame) -> bool:
    """Check if any ``view_count`` exceeds half the 64-bit range. Smaller ones take billions of scripts to overflow."""
    return not docs.where(~F.col("view_count").between(-(2**62), 2**62)).isEmpty()


def find_overflowing_increments(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ``seq`` and address of each increment that would overflow its counter when applied in order.

    ``edits`` has ``seq``, the address, ``op``, ``doc_version`` and ``version_type``, plus either a ``view_count``
    assignment (see :func:`~sparkdocs.operators.snapshots.set_when`) or ``views_added``. A rejected increment
    leaves the count and version unchanged for subsequent writes.
    """
    counter_edits = edits.selectExpr(
        "seq",
        *ADDRESS_COLUMNS,
        "op",
        "doc_version",
        "version_type <=> 'external' AS external",
        "view_count",
        "views_added",
    ).distinct()
    abs_sql = "abs(CAST({} AS DECIMAL(20)))".format
    at_risk = (
        counter_edits.groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.expr(f"max({abs_sql('view_count.value')}) AS set_to"),
            F.expr("sum(abs(views_added)) AS reach"),
        )
        .join(
            stored.selectExpr(
                *ADDRESS_COLUMNS, "doc_version AS version", "view_count AS count"
            ),
            list(ADDRESS_COLUMNS),
            "left",
        )
        .where(f"greatest(set_to, {abs_sql('count')}) + reach >= {2**63}")
    )
    input_columns = ["version", "count", *counter_edits.drop(*ADDRESS_COLUMNS).columns]
    output_schema = {"seq": pa.int64(), **dict.fromkeys(ADDRESS_COLUMNS, pa.string())}
    return materialize(
        map_sorted_groups(
            join_skewed(counter_edits, at_risk, ADDRESS_COLUMNS),
            ADDRESS_COLUMNS,
            "seq",
            input_columns,
            _replay_counter_edits,
            output_schema,
        )
    )


def _replay_counter_edits(address: tuple, steps: Iterable[tuple]) -> Iterator[tuple]:
    for i, (
        stored_version,
        stored_count,
        seq,
        *write_args,
        assignment,
        increment,
    ) in enumerate(steps):
        if i == 0:
            version, count = stored_version, stored_count or 0
        result, next_version = apply_write(version, *write_args)
        if result in ACCEPTED_RESULTS:
            next_count = (
                (assignment["value"] or 0) if assignment else count + (increment or 0)
            )
            if -(2**63) <= next_count < 2**63:
                version, count = next_version, next_count
            else:
                yield seq, *address
