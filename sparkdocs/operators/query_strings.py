"""Match a table of query strings such as ``+title:spark -"hello world" stream*`` in one scan of the store.

Each query is indexed by blocking keys called *anchors*: one word from a required clause, or else one from each
optional clause. Documents are keyed by their terms and by term prefixes of the lengths used in prefix queries.
An equi-join on the anchor generates candidate document-query pairs, and clauses are evaluated only on those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import content_key, null_as_false
from sparkdocs.functions.options import is_and_operator
from sparkdocs.functions.text import TERM_CHARACTER, terms
from sparkdocs.operators.filters import TEXT_FIELDS, FilterResult
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import join_wanted, filter_after_join
from sparkdocs.plans.scratch import materialize

# Matches one clause. Capture groups: sign, field, word, wildcard and phrase.
_CLAUSE_PATTERN = rf'([+-]?)(?:({"|".join(TEXT_FIELDS)}):)?(?:({TERM_CHARACTER}+)(\*?)|"([^"]*)")(?: +|\z)'

# The maximum length of an anchor, in characters.
_ANCHOR_WIDTH = 64

_INVALID_QUERY_REASON = "the query is not a list of words, word prefixes and phrases"


def match_query_strings(docs: DataFrame, saved_queries: DataFrame) -> FilterResult:
    """Return the documents that match each ``q``, and the queries that fail to parse.

    A clause is a word, prefix or phrase, matched against one text field or all of them. Clauses with
    ``+`` must match and those with ``-`` must not. Unsigned clauses are required if ``default_op`` is AND;
    otherwise at least one of them must match, unless another clause is required.
    """
    parsed = saved_queries.select("saved_id", _parse_clauses().alias("clauses"))
    requests = materialize(parsed.withColumn("query", content_key("clauses")))
    queries = materialize(
        _explode_query_anchors(requests.select("query", "clauses").distinct())
    )
    prefix_lengths = (
        queries.where(~F.col("anchor").endswith(" "))
        .agg(F.collect_set(F.length("anchor")))
        .first()[0]
    )

    def clause_matches(index: Column) -> Column:
        return null_as_false(
            F.col("spaced")[F.col("fields")[index]].contains(F.col("spellings")[index])
        )

    def evaluate_clause(sign: Column, index: Column) -> Column:
        """Return 1 for a positive match, 2 if the clause excludes the document, and null otherwise."""
        return F.when(clause_matches(index), F.when(sign == "-", 2).otherwise(1)).when(
            sign == "+", 2
        )

    candidates = join_wanted(
        _explode_doc_anchors(docs, prefix_lengths), queries, ["anchor"]
    )
    matches = filter_after_join(
        candidates,
        F.array_max(F.transform("signs", evaluate_clause)) == 1,
        ["query", "doc_no"],
    ).distinct()
    return FilterResult(
        join_skewed(matches, requests.select("query", "saved_id"), ["query"]).select(
            "saved_id", "doc_no"
        ),
        requests.where("clauses IS NULL").select(
            "saved_id", F.lit(_INVALID_QUERY_REASON).alias("reason")
        ),
    )


def _pad_terms_with_spaces(analyzed: Column) -> Column:
    """Join terms with a space before and after each, so that phrase matching is a substring search."""
    return F.concat(F.lit(" "), F.array_join(analyzed, " "), F.lit(" "))


def _parse_clauses() -> Column:
    """Parse ``q`` into clauses with ``sign``, ``field`` and ``spelling``, or return null on invalid syntax."""

    def parse_clause(clause: Column) -> Column:
        sign, field, word, wildcard, phrase = (
            F.regexp_extract(clause, _CLAUSE_PATTERN, group) for group in range(1, 6)
        )
        # Lowercasing can turn one word into several terms, so words are also matched as phrases.
        clause_terms = terms(F.concat(word, phrase))
        padded = F.when(F.size(clause_terms) > 0, _pad_terms_with_spaces(clause_terms))
        return F.struct(
            F.when((sign == "") & is_and_operator("default_op"), "+")
            .otherwise(sign)
            .alias("sign"),
            field.alias("field"),
            F.when(wildcard == "*", F.rtrim(padded))
            .otherwise(padded)
            .alias("spelling"),
        )

    clauses = F.regexp_extract_all("q", F.lit(_CLAUSE_PATTERN), 0)
    return F.when(
        (F.size(clauses) > 0) & (F.array_join(clauses, "") == F.ltrim("q")),
        F.transform(clauses, parse_clause),
    )


def _explode_query_anchors(queries: DataFrame) -> DataFrame:
    """Return one row per query and ``anchor``. Longer words are assumed to be more selective."""

    def get_longest_word(clause: Column) -> Column:
        words = F.regexp_extract_all(clause.spelling, F.lit("[^ ]+ ?"), 0)
        return F.array_max(
            F.transform(
                words, lambda word: F.struct(F.length(word), word.alias("word"))
            )
        )

    def get_candidates(sign: str) -> Column:
        return F.transform(
            F.filter("clauses", lambda clause: clause.sign == sign), get_longest_word
        )

    anchor_words = F.when(
        F.size(get_candidates("+")) > 0, F.array(F.array_max(get_candidates("+")))
    ).otherwise(get_candidates(""))
    clause_columns = [
        F.col("clauses")[name].alias(f"{name}s")
        for name in ("sign", "field", "spelling")
    ]
    anchors = F.transform(
        F.array_compact(anchor_words),
        lambda entry: F.substring(entry.word, 1, _ANCHOR_WIDTH),
    )
    return queries.select(
        "query", *clause_columns, F.explode(F.array_distinct(anchors)).alias("anchor")
    )


def _explode_doc_anchors(docs: DataFrame, prefix_lengths: list[int]) -> DataFrame:
    """Return one row per ``doc_no`` and ``anchor``.

    ``spaced`` maps each field name to its space-padded terms; the empty key covers all fields.
    """
    analyzed_docs = ensure_parallelism(docs).select(
        "doc_no", *[terms(field).alias(field) for field in TEXT_FIELDS]
    )
    padded_fields = [_pad_terms_with_spaces(F.col(field)) for field in TEXT_FIELDS]
    text_by_field = F.map_from_arrays(
        F.lit([*TEXT_FIELDS, ""]), F.array(*padded_fields, F.concat(*padded_fields))
    )

    def build_prefixes(term: Column) -> Column:
        return F.array(
            *[
                F.substring(F.concat(term, F.lit(" ")), 1, length)
                for length in {*prefix_lengths, _ANCHOR_WIDTH}
            ]
        )

    anchors = F.array_distinct(
        F.flatten(F.transform(F.concat(*TEXT_FIELDS), build_prefixes))
    )
    doc_anchors = analyzed_docs.select(
        "doc_no", text_by_field.alias("spaced"), anchors.alias("anchor")
    )
    return doc_anchors.withColumn("anchor", F.explode_outer("anchor"))
