"""Upsample and downsample documents so that each source contributes its target share of words.

All documents in a source have the same, usually fractional, expected number of copies. The fractions are
rounded by size-weighted pivotal sampling (Deville and Tillé, 1998): mass (expected words) is
transferred between two documents in a random direction until one has an integer copy count. This
preserves both expectations and the total mass. Each node of a reduction tree passes its one undecided
document to its parent, so a source of any size is rounded in parallel.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import WORD_PATTERN
from sparkdocs.llm.corpus import Columns, map_batches, store
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.ordered import add_row_numbers

_SAMPLING_UNIT_SCHEMA = "rank long, node long, lot long, size long, mass double"


class MixConfig(NamedTuple):
    """Configuration for a data mix.

    ``weight`` computes a source's weight from its name and 1-based rank, ordered by code point with nulls
    last. ``share`` is the ratio of output words to input words. Each source is capped at ``max_repeats``
    times its word count; the excess is redistributed to the others by weight. ``fan_in`` is the
    approximate number of documents per node of the reduction tree.
    """

    weight: Callable[[Column, Column], Column]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    fan_in: int = 1_024


def round_robin_weights(*weights: float) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through ``weights`` in source rank order."""
    return lambda _, rank: F.get(
        F.lit(list(map(float, weights))), ((rank - 1) % len(weights)).cast("int")
    )


def weights_by_name(weights: dict[str, float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that looks up sources by name. Unlisted sources get no weight."""
    return lambda source, _: F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )[source]


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for each row, with sizes in words.

    A source's total ``taken`` is within half a document of its ``target``, since the last undecided
    document is rounded to the nearest copy. The result depends only on the rows and the config.

    Null is treated as a regular source, and ids may be null. Texts that are null or have no words get no
    copies. Duplicate rows each count, and their copies are split as evenly as possible. Empty input
    returns no rows.
    """
    sizes_df = _compute_doc_sizes(docs_df, config)
    plan_df = _distribute_copies(
        sizes_df.select("key"), _allocate_copies(sizes_df, config)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "key.source",
    )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs_df``, each replicated by its copy count from :func:`plan_mix`."""
    allocations_df = (
        _allocate_copies(_compute_doc_sizes(docs_df, config), config)
        .where("total > 0")
        .select("key", "repeats", "total")
    )
    sampled_df = _distribute_copies(
        docs_df.select(_row_key(config), F.struct("*").alias("row")), allocations_df
    ).where("copies > 0")
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def _row_key(config: MixConfig) -> Column:
    row_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    return F.struct("source", "doc_id", row_hash.alias("lot")).alias("key")


def _compute_doc_sizes(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    if config.fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return store(
        ensure_parallelism(docs_df).select(
            _row_key(config),
            F.struct("source").alias("group"),
            word_count.alias("size"),
        )
    )


def _allocate_copies(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each distinct row with its occurrence count (``repeats``) and combined copy count (``total``)."""
    sources_df = _compute_source_targets(sizes_df, config)
    distinct_df = sizes_df.groupBy("key", "group", "size").agg(
        F.count("*").alias("repeats")
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("repeats") * (F.col("target") / F.col("source_size"))
    ).otherwise(0.0)
    expected_df = store(
        join_skewed(distinct_df, sources_df, ["group"]).withColumns(
            {"lot": F.col("key.lot"), "due": expected_copies}
        )
    )
    max_leaves = sources_df.agg(F.max("n_leaves")).first()[0] or 1
    rounded_up_df = (
        _select_rounded_up_docs(expected_df, max_leaves, config.fan_in)
        .distinct()
        .withColumn("extra", F.lit(1))
    )
    total_copies = F.floor("due") + F.coalesce("extra", F.lit(0))
    return store(
        expected_df.join(rounded_up_df, ["rank", "lot"], "left").withColumn(
            "total", total_copies
        )
    )


def _distribute_copies(df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    """Add a ``copies`` column. Row numbers are only needed for duplicates whose copies do not divide evenly."""
    joined_df = join_skewed(df, allocations_df, ["key"])
    divides_evenly = F.expr("total % repeats = 0")
    even_df = joined_df.where(divides_evenly).withColumn(
        "copies", F.expr("total DIV repeats")
    )
    if allocations_df.where(~divides_evenly).isEmpty():
        return even_df
    tiebreakers = {
        "spelling": F.xxhash64(F.struct(*df.columns).cast("string")),
        "serial": F.monotonically_increasing_id(),
    }
    numbered_df = add_row_numbers(
        store(joined_df.where(~divides_evenly).withColumns(tiebreakers)),
        ["key"],
        list(tiebreakers),
        "nth",
        store,
    )
    return even_df.union(
        numbered_df.withColumn(
            "copies", F.expr("(total + repeats - nth) DIV repeats")
        ).select(even_df.columns)
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the words per unit weight until no more sources are capped."""
    n_leaves = F.ceil(F.count("*") / config.fan_in)
    sources_df = sizes_df.groupBy("group").agg(
        F.sum("size").alias("source_size"), n_leaves.alias("n_leaves")
    )
    sources_df = store(
        add_row_numbers(sources_df, [], [F.asc_nulls_last("group.source")], "rank")
    )
    weight = F.greatest(config.weight(F.col("group.source"), F.col("rank")), F.lit(0.0))
    max_words = F.col("source_size") * config.max_repeats
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > max_words
        n_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (config.share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _select_rounded_up_docs(df: DataFrame, max_leaves: int, fan_in: int) -> DataFrame:
    """Return ``(rank, lot)`` for the documents whose fractional copy count is rounded up."""
    node = F.pmod("lot", "n_leaves")
    mass = F.col("size") * (F.col("due") % 1)
    undecided_df = df.where("due > floor(due)").select(
        "rank", node.alias("node"), "lot", "size", mass.alias("mass")
    )
    level_dfs = []
    while True:
        draw = (
            F.shiftrightunsigned(F.xxhash64("lot", F.lit(len(level_dfs))), 11) / 2**53
        )
        partitioned_df = undecided_df.repartition("rank", "node").sortWithinPartitions(
            "rank", "node", "lot"
        )
        level_df = store(
            map_batches(
                partitioned_df.withColumn("draw", draw),
                _run_pivotal_sampling,
                _SAMPLING_UNIT_SCHEMA,
            )
        )
        if fan_in ** len(level_dfs) >= max_leaves:
            return reduce(
                DataFrame.union, level_dfs, level_df.where("2 * mass >= size")
            ).select("rank", "lot")
        level_dfs.append(level_df.where("mass >= size"))
        undecided_df = level_df.where("mass > 0 AND mass < size").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )


class _SamplingUnit(NamedTuple):
    """A document of ``size`` words. ``mass`` is ``size`` times the probability of an extra copy."""

    rank: int
    node: int
    lot: int
    size: int
    mass: float


def _run_pivotal_sampling(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Apply pivotal steps to each node's documents in order, leaving at most one undecided per node."""
    pending = None
    for batch in batches:
        results = []
        for *fields, draw in zip(*batch.to_pydict().values()):
            unit = _SamplingUnit(*fields)
            if pending and (pending.rank, pending.node) == (unit.rank, unit.node):
                pending, unit = _apply_pivotal_step(pending, unit, draw)
            if pending:
                results.append(pending)
            pending = unit
        if results:
            yield dict(zip(_SamplingUnit._fields, map(list, zip(*results))))
    if pending:
        yield {name: [value] for name, value in pending._asdict().items()}


def _apply_pivotal_step(
    left: _SamplingUnit, right: _SamplingUnit, draw: float
) -> tuple[_SamplingUnit, _SamplingUnit]:
    """Randomly transfer mass between two documents, preserving both expectations. Return the decided one first."""
    total_mass = left.mass + right.mass
    min_mass = max(0.0, total_mass - right.size)
    max_mass = min(left.size, total_mass)
    recipient, donor = (
        (left, right)
        if draw * (max_mass - min_mass) < left.mass - min_mass
        else (right, left)
    )
    if total_mass >= recipient.size:
        return recipient._replace(mass=float(recipient.size)), donor._replace(
            mass=total_mass - recipient.size
        )
    return donor._replace(mass=0.0), recipient._replace(mass=total_mass)
