"""Detect secrets and related credential components in text, using only built-in Spark functions.

High-confidence patterns are always reported. Low-confidence ones, such as a user name, a host or a
random-looking string, are reported only if a complementary match is nearby in the same scope:
an identifier or endpoint needs a secret, and a secret needs an identifier or endpoint.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.llm.corpus import store
from sparkdocs.plans.balance import ensure_parallelism

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"

# Cheap necessary conditions for a match, which let most texts skip most regexes.
_PREFILTERS = {
    "has_sign": "contains(text, '=') OR contains(text, ':')",
    "has_key_prefix": "contains(text, 'AKIA') OR contains(text, 'ASIA')",
    "has_long_run": "text RLIKE '[A-Za-z0-9+/]{24}'",
}


class DetectionRule(NamedTuple):
    """A regex whose leftmost non-overlapping matches are extracted, then filtered by ``accepts``."""

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[Column], Column] = lambda _: F.lit(True)


def _has_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6


def _looks_random(match: Column) -> Column:
    return match.rlike("[0-9+/]") & match.rlike("[a-z]") & match.rlike("[A-Z]")


DETECTION_RULES = (
    DetectionRule("assign", _ASSIGNMENT_PATTERN, "has_sign", _has_long_value),
    DetectionRule("access", "AKIA[A-Z0-9]{16,}", "has_key_prefix"),
    DetectionRule("hex", "[0-9a-f]{24,}", "has_long_run"),
    DetectionRule(
        "identifier",
        rf"(?i)(?:user(?:_?name|\x20?id)?|login|(?:client|account|app)_?id){_ASSIGNMENT_OPERATOR}[\w.@-]+",
        "has_sign",
    ),
    DetectionRule("identifier", "ASIA[A-Z0-9]{16,}", "has_key_prefix"),
    DetectionRule(
        "secret", _ASSIGNMENT_PATTERN, "has_sign", lambda match: ~_has_long_value(match)
    ),
    DetectionRule(
        "secret",
        rf"""(?i)(?<![a-z])(?:pwd|pass|passphrase|pin){_ASSIGNMENT_OPERATOR}[^\s"';,]+""",
        "has_sign",
    ),
    DetectionRule("secret", r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)", "has_sign"),
    DetectionRule(
        "secret",
        "(?<![A-Za-z0-9+/.])[A-Za-z0-9+/]{32,}={0,2}",
        "has_long_run",
        _looks_random,
    ),
    DetectionRule(
        "endpoint", r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]*://[^\s/"'<>]+""", "has_sign"
    ),
    DetectionRule(
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.-]++(?::\d+)?(?!://)",
        "has_sign",
    ),
)

# All kinds in tie-break order, the kinds that are always reported, and the kinds that are secrets.
CREDENTIAL_KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")
_SECRET_KINDS = ("assign", "hex", "secret")

# A scope ends at a blank line or before a section header in a config file.
_SCOPE_END = DetectionRule(
    "scope_end", r"\n(?=[\x20\t\r]*\n|\[[^\]\n]+\])", " OR ".join(_PREFILTERS)
)


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row. A span is ``(kind, start, end)`` in code points, end exclusive.

    Spans are sorted by start, then in :data:`CREDENTIAL_KINDS` order; spans of different kinds may overlap.
    Low-confidence matches need a complementary match within ``reach`` code points. Null and empty texts
    have no spans, long texts are scanned in full, and rows with null or duplicate ids are scanned
    independently. An empty input returns no rows.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    scanned = store(_scan(ensure_parallelism(docs)))
    matches = store(_locate_matches(scanned))
    is_high_confidence = F.col("kind").isin(*HIGH_CONFIDENCE_KINDS)
    reported = matches.where(is_high_confidence).unionByName(
        _filter_by_proximity(matches.where(~is_high_confidence), matches, reach)
    )
    kind_order = F.array_position(F.lit(list(CREDENTIAL_KINDS)), F.col("kind")).alias(
        "order"
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", kind_order, "end", "kind"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    docs_with_spans = scanned.select("row", "doc_id").join(
        reported.groupBy("row").agg(spans.alias("spans")), "row", "left"
    )
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Extract each row's ``matches`` as lengths and preceding gaps, since Spark does not return match offsets."""
    rules = [*DETECTION_RULES, _SCOPE_END]
    prefilter_cols = [
        F.expr(condition).alias(name) for name, condition in _PREFILTERS.items()
    ]
    flagged = docs.select("doc_id", F.col("text").cast("string")).select(
        "*", *prefilter_cols
    )
    match_cols = [
        F.when(F.expr(rule.hint), F.regexp_extract_all("text", F.lit(rule.pattern), 0))
        for rule in rules
    ]
    matched = flagged.select(
        "doc_id",
        "text",
        *(
            column.alias(f"found_{rule_idx}")
            for rule_idx, column in enumerate(match_cols)
        ),
    )
    matches = F.concat(
        *(
            _measure_matches(rule, rule_idx, F.col(f"found_{rule_idx}"))
            for rule_idx, rule in enumerate(rules)
        )
    )
    return matched.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )


def _measure_matches(rule: DetectionRule, rule_idx: int, matches: Column) -> Column:
    def build_match_struct(match: Column, gap: Column) -> Column:
        kind = F.when(rule.accepts(match), rule.kind).alias("kind")
        return F.struct(
            F.lit(rule_idx).alias("part"),
            kind,
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
        )

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
    ).otherwise(F.array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return ``(row, scope, kind, start, end)`` for every accepted match."""
    matches = scanned.select("row", F.posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "part").orderBy("pos")
    )
    with_offsets = (
        matches.repartition("row")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
    )
    is_scope_end = F.col("kind") == _SCOPE_END.kind
    with_scope = with_offsets.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy("row").orderBy("start")),
    )
    return with_scope.where(~is_scope_end).select(
        "row", "scope", "kind", "start", "end"
    )


def _filter_by_proximity(
    candidates: DataFrame, matches: DataFrame, reach: int
) -> DataFrame:
    """Keep the candidates within ``reach`` of a complementary match, using a binned interval join.

    Matches padded by ``reach`` are longer than a bin, so their union covers a prefix and a suffix of each bin.
    Two bounds describe that coverage, so a candidate joins one row per bin regardless of the number of matches.
    """

    def explode_bins(start_col: str, end_col: str) -> Column:
        return F.explode(
            F.sequence(
                F.floor(F.col(start_col) / reach), F.floor(F.col(end_col) / reach)
            )
        )

    is_secret = F.col("kind").isin(*_SECRET_KINDS)
    covers_bin_start = F.col("low") <= F.col("bin") * reach
    bin_coverage = (
        matches.withColumns(
            {
                "low": F.col("start") - reach,
                "high": F.col("end") + reach,
                "by_secret": is_secret,
            }
        )
        .withColumn("bin", explode_bins("low", "high"))
        .groupBy("row", "scope", "bin", "by_secret")
        .agg(
            F.max(F.when(covers_bin_start, F.col("high"))).alias("covered_until"),
            F.min(F.when(~covers_bin_start, F.col("low"))).alias("covered_from"),
        )
    )
    return (
        candidates.withColumn("by_secret", ~is_secret)
        .withColumn("bin", explode_bins("start", "end"))
        .join(bin_coverage, ["row", "scope", "bin", "by_secret"])
        .where(
            (F.col("start") <= F.col("covered_until"))
            | (F.col("end") >= F.col("covered_from"))
        )
        .select(*candidates.columns)
        .distinct()
    )
