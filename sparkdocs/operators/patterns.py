"""Match a table of prefixes or wildcard patterns, of any size, in one scan of the store.

Each pattern is indexed by an *anchor*: the prefix, suffix or short infix that a matching value must
contain, whichever has the most bytes. Each value is exploded into its prefixes, suffixes and infixes,
but only for the anchor widths in use. An equi-join on the anchor then yields the value's candidate
patterns, and only those are evaluated. Only the widths are collected to the driver, never the patterns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import evaluate_once, content_key
from sparkdocs.functions.predicates import glob_to_regex
from sparkdocs.functions.text import distinct_terms
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import join_wanted
from sparkdocs.plans.scratch import materialize

FIELDS = ("author", "title", "text", "doc_id")

# Match targets: a field, and whether to match its analysed terms instead of its whole value.
_TARGETS = [(field, analysed) for field in FIELDS for analysed in (False, True)]

# Anchor positions in increasing order of preference, and the maximum width in bytes for each.
# Every infix width costs one step per byte of the value, so infixes are kept short.
_INSIDE, _END, _START = range(3)
_MAX_ANCHOR_WIDTHS = {_INSIDE: 4, _END: 128, _START: 128}

# Searching a value for up to this many infixes is cheaper than generating all of its n-grams.
_INFIX_COUNT_THRESHOLD = 16


def match_prefixes(docs: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return ``saved_id`` and ``doc_no`` where ``field_name`` (or a term, if ``analyze_wildcard``) starts with ``q``."""
    pattern = F.col("pattern")
    return _match(
        docs, saved_searches, F.array(pattern, F.lit("")), pattern, F.startswith
    )


def match_wildcards(docs: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return ``saved_id`` and ``doc_no`` where ``field_name`` (or a term, if ``analyze_wildcard``) matches ``q``.

    ``*`` matches any sequence and ``?`` one character. A wildcard-only pattern is evaluated against every value.
    """
    return _match(
        docs,
        saved_searches,
        F.split("pattern", "[*?]"),
        glob_to_regex(F.col("pattern"), "?"),
        F.regexp_like,
    )


def _match(
    docs: DataFrame,
    saved_searches: DataFrame,
    literals: Column,
    match_pattern: Column,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Find matches using ``predicate(value, match_pattern)``. ``literals`` is the ``pattern`` split on its wildcards."""
    target = 2 * (
        F.array_position(F.lit(list(FIELDS)), F.col("field_name")) - 1
    ) + F.expr("IF(analyze_wildcard, 1, 0)")
    requests = materialize(
        saved_searches.where(F.col("field_name").isin(*FIELDS) & F.isnotnull("q"))
        .withColumn(
            "pattern",
            F.expr("IF(analyze_wildcard OR lowercase_terms IS NOT FALSE, lower(q), q)"),
        )
        .withColumn("target", target.cast("int"))
        .select(
            "saved_id",
            "target",
            match_pattern.alias("test"),
            _select_widest_anchor(literals).alias("best"),
        )
        .select("*", "best.*", content_key("target", "test").alias("condition"))
        .drop("best")
    )
    spec_columns = ["target", "side", "width"]
    pattern_counts = requests.groupBy(*spec_columns).agg(
        F.count_distinct("condition").alias("alike")
    )
    # Index small groups of infix patterns by the empty prefix, which joins to every value.
    use_direct_search = (F.col("side") == _INSIDE) & (
        F.col("alike") <= _INFIX_COUNT_THRESHOLD
    )
    anchor_overrides = {
        name: F.when(use_direct_search, override).otherwise(F.col(name))
        for name, override in [("side", _START), ("width", 0)]
    }
    indexed_patterns = (
        requests.drop("saved_id")
        .distinct()
        .join(F.broadcast(pattern_counts), spec_columns)
        .withColumns(anchor_overrides)
    )
    indexed_patterns = materialize(
        indexed_patterns.withColumn(
            "anchor", _hash_anchor(F.col("side"), F.expr("substring(piece, 1, width)"))
        )
    )
    conditions = indexed_patterns.select(
        "anchor", "condition", F.col("target").alias("tested"), "test", "piece"
    )
    candidates = join_wanted(
        _explode_doc_anchors(
            docs, indexed_patterns.select(*spec_columns).distinct().collect()
        ),
        conditions,
        ["anchor"],
    )
    contains_anchor = F.contains(F.col("value").cast("binary"), F.col("piece"))
    verified = candidates.where(
        F.expr("target = tested")
        & contains_anchor
        & predicate(F.col("value"), F.col("test"))
    )
    matches = verified.select("condition", "doc_no").distinct()
    return join_skewed(
        matches, requests.select("condition", "saved_id"), ["condition"]
    ).select("saved_id", "doc_no")


def _hash_anchor(side: Column, substring: Column) -> Column:
    return F.xxhash64("target", side, substring)


def _select_widest_anchor(literals: Column) -> Column:
    """Return the widest anchor as a struct of ``width``, ``side`` and ``piece``."""
    segments = literals.cast("array<binary>")
    longest = F.array_max(
        F.transform(
            segments, lambda segment: F.struct(F.length(segment), segment.alias("run"))
        )
    )["run"]
    substrings = {
        _INSIDE: F.substring(longest, 1, _MAX_ANCHOR_WIDTHS[_INSIDE]),
        _END: F.substr(F.element_at(segments, -1), F.lit(-_MAX_ANCHOR_WIDTHS[_END])),
        _START: F.substring(segments[0], 1, _MAX_ANCHOR_WIDTHS[_START]),
    }
    anchors = [
        F.struct(F.length(substring), F.lit(side), substring)
        for side, substring in substrings.items()
    ]
    return F.greatest(
        *[anchor.cast("struct<width:int,side:int,piece:binary>") for anchor in anchors]
    )


def _explode_doc_anchors(
    docs: DataFrame, anchor_specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Return ``doc_no``, ``target`` and ``value``, with one row per ``anchor`` of each (target, side, width) spec."""

    def get_target_values(target: int) -> Column:
        field, analysed = _TARGETS[target]
        if all(spec[0] != target for spec in anchor_specs):
            return F.array().cast("array<string>")
        return distinct_terms(field) if analysed else F.array_compact(F.array(field))

    def get_target_specs(target: int) -> Column:
        target_specs = [
            F.struct(*map(F.lit, spec[1:]))
            for spec in anchor_specs
            if spec[0] == target
        ]
        return F.array(*target_specs).cast("array<struct<side:int,width:int>>")

    def build_infix_anchors(value: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(value) - width + 1)
        return F.array_distinct(
            F.transform(
                starts,
                lambda start: _hash_anchor(side, F.substring(value, start, width)),
            )
        )

    targets = range(len(_TARGETS))
    side = F.col("side")
    width = F.col("width")
    exploded_targets = F.posexplode(F.array(*map(get_target_values, targets))).alias(
        "target", "values"
    )
    values = (
        ensure_parallelism(docs)
        .select("doc_no", exploded_targets)
        .select("doc_no", "target", F.explode("values").alias("value"))
    )
    values_with_specs = values.select(
        "*", F.inline(F.array(*map(get_target_specs, targets))[F.col("target")])
    )
    values_with_specs = values_with_specs.where(width <= F.octet_length("value"))
    value = F.col("value").cast("binary")
    edge_anchor = _hash_anchor(
        side, F.substring(value, F.when(side == _END, -width).otherwise(1), width)
    )
    if all(spec[1] != _INSIDE for spec in anchor_specs):
        return values_with_specs.withColumn("anchor", edge_anchor)
    # Exploding a precomputed column stays in whole-stage codegen, which avoids copying the value for each anchor.
    anchors = F.when(
        side == _INSIDE, evaluate_once(value, build_infix_anchors)
    ).otherwise(F.array(edge_anchor))
    return (
        values_with_specs.withColumn("anchors", anchors)
        .withColumn("anchor", F.explode_outer("anchors"))
        .drop("anchors")
    )
