"""Resolve version checks for writes whose outcome depends on earlier writes to the same document.

Resolution is sequential per document address and cannot be expressed with a built-in aggregate or
window, so a narrow projection is processed in Python as sorted Arrow batches. To avoid skew, the
writes to a hot address are split into blocks, and each block is reduced to a :class:`VersionTransition`
that maps its input version to its output version. Chaining these transitions gives each block its
start version, so all blocks can be replayed in parallel. Addresses with a single write, as in an
initial load, have no such dependency and are resolved with a column expression.
"""

import bisect
import itertools
import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkdocs.functions.columns import ColumnOrName, content_key
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ordered import BLOCK_COLUMN, assign_blocks, split_by_group_size
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED_RESULTS = ("created", "updated", "deleted")

MAX_VERSION = 2**63 - 1
_WRITE_COLUMNS = ("op", "given", "external")


def resolve_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return ``seq``, ``result`` and ``version_after`` for each write, applied per address in ``seq`` order.

    ``writes`` must be deduplicated and contain ``seq``, the address columns, ``op`` (index, create, update,
    delete or invalid), ``doc_version`` and ``version_type``. See :func:`apply_write` for the rules.
    """
    projected = writes.selectExpr(
        "seq",
        *ADDRESS_COLUMNS,
        "op",
        "doc_version AS given",
        "version_type <=> 'external' AS external",
    )

    def with_start_version(df: DataFrame) -> DataFrame:
        joined = join_skewed(
            df,
            stored.selectExpr(*ADDRESS_COLUMNS, "doc_version AS start"),
            ADDRESS_COLUMNS,
            "left",
        )
        return joined.select(
            content_key(*ADDRESS_COLUMNS).alias("address"),
            "start",
            "seq",
            *_WRITE_COLUMNS,
        )

    small_groups, large_groups = split_by_group_size(
        materialize(projected), ADDRESS_COLUMNS
    )
    flagged = with_start_version(small_groups).withColumn(
        "alone", F.count("*").over(Window.partitionBy("address")) == 1
    )
    blocks = flagged.where("NOT alone").drop("alone").withColumn(BLOCK_COLUMN, F.lit(0))
    if large_groups is not None:
        blocks = blocks.unionByName(
            _with_block_start_versions(
                assign_blocks(with_start_version(large_groups), ["address"], ["seq"])
            )
        )
    output_types = {
        "seq": pa.int64(),
        "result": pa.string(),
        "version_after": pa.int64(),
    }
    replayed = map_sorted_groups(
        blocks,
        ["address", BLOCK_COLUMN],
        "seq",
        ["start", "seq", *_WRITE_COLUMNS],
        _replay_writes,
        output_types,
    )
    return replayed.unionByName(_apply_to_start_version(flagged.where("alone")))


def apply_write(
    version: int | None, op: str, requested_version: int | None, external: bool
) -> tuple[str, int | None]:
    """Return the result of one write and the resulting version. A version of None means no document exists."""
    if op == "invalid":
        return "invalid", version
    if op == "create" and version is not None:
        return "exists", version
    if op in ("update", "delete") and version is None:
        return "missing", None
    current = version or 0
    if requested_version is not None and (
        requested_version <= current if external else requested_version != current
    ):
        return "conflict", version
    if op == "delete":
        return "deleted", None
    next_version = (
        requested_version if external and requested_version is not None else current + 1
    )
    if next_version > MAX_VERSION:
        return "overflow", version
    return "created" if version is None else "updated", next_version


class VersionTransition:
    """A piecewise function from the version before a sequence of writes to the version after it.

    It is built in reverse write order. Writes without a version check increment every version, which
    ``shift`` tracks. A version-checked write maps one range of versions to a single outcome. The function
    is stored as a list of ranges, where the range beginning at ``starts[i]`` maps to ``outcomes[i]``. The
    list stays short: equal adjacent ranges merge, and deletes and external versions overwrite whole ranges.
    """

    SHIFTED = "shifted"

    def __init__(
        self, shift=0, if_absent=None, starts=(-math.inf,), outcomes=(SHIFTED,)
    ):
        self.shift = shift
        self.if_absent = if_absent
        self.starts = list(starts)
        self.outcomes = list(outcomes)

    def __call__(self, version: int | None) -> int | None:
        if version is None:
            return self.if_absent
        outcome = self.outcomes[
            bisect.bisect_right(self.starts, version + self.shift) - 1
        ]
        return (
            min(version + self.shift, MAX_VERSION)
            if outcome == self.SHIFTED
            else outcome
        )

    def prepend(self, op: str, requested_version: int | None, external: bool) -> None:
        """Extend the transition with a write that precedes all writes added so far."""
        if_absent = self(apply_write(None, op, requested_version, external)[1])
        if op in ("index", "update", "delete"):
            if requested_version is not None:
                lower, upper = (
                    (-math.inf, requested_version - 1)
                    if external
                    else (requested_version, requested_version)
                )
                # Versions saturate at MAX_VERSION, so any value shifted past it is treated as MAX_VERSION.
                stop = math.inf if upper == MAX_VERSION else upper + 1
                self._assign(
                    lower,
                    stop,
                    self(apply_write(upper, op, requested_version, external)[1]),
                )
            elif op == "delete":
                self.starts, self.outcomes = [-math.inf], [self.if_absent]
            else:
                self.shift += 1
        self.if_absent = if_absent

    def _assign(self, start: float, stop: float, outcome: int | None) -> None:
        start = start + self.shift
        stop = stop + self.shift
        left = bisect.bisect_left(self.starts, start)
        right = bisect.bisect_right(self.starts, stop)
        next_outcome = self.outcomes[right - 1]
        self.starts[left:right] = [start] if next_outcome == outcome else [start, stop]
        self.outcomes[left:right] = (
            [outcome] if next_outcome == outcome else [outcome, next_outcome]
        )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    columns: Sequence[str],
    func: Callable,
    output_types: dict,
) -> DataFrame:
    """Stream each group's ``columns`` through ``func`` in sorted order, holding one Arrow batch at a time."""
    schema = pa.schema(output_types)
    num_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        groups = itertools.groupby(records, lambda record: record[:num_keys])
        results = (
            result
            for key, group in groups
            for result in func(key, (record[num_keys:] for record in group))
        )
        while chunk := list(itertools.islice(results, 10_000)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    sorted_df = (
        df.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, *columns)
    )
    return sorted_df.mapInArrow(process_partition, from_arrow_schema(schema))


def _apply_to_start_version(writes: DataFrame) -> DataFrame:
    """Apply each write to its ``start`` version, using the SQL equivalent of :func:`apply_write`."""
    result_sql = f"""CASE
        WHEN op = 'invalid' THEN 'invalid'
        WHEN op = 'create' AND start IS NOT NULL THEN 'exists'
        WHEN op IN ('update', 'delete') AND start IS NULL THEN 'missing'
        WHEN IF(external, given <= coalesce(start, 0), given != coalesce(start, 0)) THEN 'conflict'
        WHEN op = 'delete' THEN 'deleted'
        WHEN following IS NULL THEN 'overflow'
        ELSE IF(start IS NULL, 'created', 'updated') END"""
    version_sql = "CASE WHEN result IN ('created', 'updated') THEN following WHEN result != 'deleted' THEN start END"
    return (
        writes.withColumn(
            "following",
            F.expr(
                "coalesce(IF(external, given, NULL), try_add(coalesce(start, 0), 1))"
            ),
        )
        .withColumn("result", F.expr(result_sql))
        .select("seq", "result", F.expr(version_sql).alias("version_after"))
    )


def _with_block_start_versions(blocks: DataFrame) -> DataFrame:
    """Replace the per-address ``start`` version with each block's own start version."""
    block_types = {
        "address": pa.binary(),
        BLOCK_COLUMN: pa.int32(),
        "start": pa.int64(),
    }
    transitions = map_sorted_groups(
        blocks,
        list(block_types),
        F.desc("seq"),
        _WRITE_COLUMNS,
        _summarise_block,
        block_types | {"effect": pa.string()},
    )
    start_versions = map_sorted_groups(
        transitions,
        ["address"],
        BLOCK_COLUMN,
        [BLOCK_COLUMN, "start", "effect"],
        _chain_block_transitions,
        block_types,
    )
    return blocks.drop("start").join(start_versions, ["address", BLOCK_COLUMN])


def _summarise_block(key: tuple, last_first: Iterable[tuple]) -> Iterator[tuple]:
    transition = VersionTransition()
    for write in last_first:
        transition.prepend(*write)
    yield *key, json.dumps(vars(transition))


def _chain_block_transitions(key: tuple, effects: Iterable[tuple]) -> Iterator[tuple]:
    for i, (block_id, start_version, transition_json) in enumerate(effects):
        if i == 0:
            version = start_version
        yield *key, block_id, version
        version = VersionTransition(**json.loads(transition_json))(version)


def _replay_writes(_: tuple, writes: Iterable[tuple]) -> Iterator[tuple]:
    for i, (start_version, seq, *write) in enumerate(writes):
        if i == 0:
            version = start_version
        result, version = apply_write(version, *write)
        yield seq, result, version
