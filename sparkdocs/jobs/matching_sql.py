"""DuckDB reference queries for the matching and percolation jobs."""

from sparkdocs.jobs.shared_sql import (
    DOC_KEY,
    PARENTS,
    SEARCH_MATCHES,
    STORE_AFTER_WRITES,
    with_terms,
    matches_terms,
    saved,
    terms,
)


def _tokenize_by_analyzer(value: str) -> str:
    return rf"""CASE analyzer WHEN 'whitespace' THEN regexp_extract_all(coalesce({value}, ''), '[^ \t\n\v\f\r]+')
        WHEN 'keyword' THEN if({value} <> '', [{value}], []) ELSE {terms(value)} END"""


def _pattern_matches(kind: str, condition: str) -> str:
    return f"""
        SELECT saved_id, doc_no FROM (
            SELECT saved_id, doc_no, analyze_wildcard,
                   if(analyze_wildcard OR lowercase_terms IS NOT FALSE, lower(q), q) AS pattern,
                   CASE field_name WHEN 'author' THEN author WHEN 'title' THEN title WHEN 'text' THEN text
                        WHEN 'doc_id' THEN doc_id END AS whole
            FROM {saved(kind)}, stored_docs), unnest(if(analyze_wildcard, {terms("whole")}, [whole])) AS t(value)
        WHERE {condition} GROUP BY ALL"""


def _like_pattern(pattern: str) -> str:
    return rf"replace(regexp_replace({pattern}, '[%_\\]', '\\\0', 'g'), '*', '%')"


def percolate_matches(docs: str, text_column: str = "text") -> str:
    """Build a subquery that joins each row of ``docs`` to the registered queries that match it."""
    return f"""(
        SELECT d.*, query_id, query_name, tag, registered_at
        FROM {with_terms(docs, text_column)} d JOIN {with_terms("registered_queries", "q")} s USING (index_name)
        WHERE {matches_terms()})"""


MATCH_FIELDS = f"""
    SELECT saved_id, doc_no, CAST(len(list_intersect(asked, held)) AS INTEGER) AS matched_terms FROM (
        SELECT saved_id, doc_no, default_op, coalesce(field_name, '_all') AS field, {_tokenize_by_analyzer("q")} AS asked,
               if(field IN ('_all', 'author'), {_tokenize_by_analyzer("author")}, [])
               || if(field IN ('_all', 'title'), {_tokenize_by_analyzer("title")}, [])
               || if(field IN ('_all', 'text'), {_tokenize_by_analyzer("text")}, []) AS held
        FROM {saved("match")}, stored_docs)
    WHERE list_has_any(held, asked) AND (upper(default_op) IS DISTINCT FROM 'AND' OR list_has_all(held, asked))"""

PREFIX_MATCH = _pattern_matches("prefix", "starts_with(value, pattern)")

WILDCARD_MATCH = _pattern_matches(
    "wildcard", rf"value LIKE replace({_like_pattern('pattern')}, '?', '_') ESCAPE '\'"
)

PARENTS_BY_CHILD_MATCH = f"""
    SELECT search_id, parent_doc_no, count(*) AS child_count, min(doc_no) AS first_child_no
    FROM {SEARCH_MATCHES} JOIN {PARENTS} USING (doc_no)
    WHERE q IS NOT NULL AND parent_doc_no IS NOT NULL GROUP BY ALL"""

PERCOLATE_DOCS = (
    f"SELECT doc_no, query_id, query_name FROM {percolate_matches('stored_docs')}"
)

PERCOLATE_ON_WRITE = rf"""
    SELECT seq, query_id, query_name FROM {percolate_matches("doc_changes", "doc.text")}
    WHERE op IN ('index', 'create')
      AND if(percolate LIKE 'tag:%', tag = percolate[5:], query_name LIKE {_like_pattern("percolate")} ESCAPE '\')"""

PERCOLATE_TRANSITIONS = f"""
    WITH old AS (SELECT query_id, {DOC_KEY} FROM {percolate_matches("stored_docs")}),
    new AS (SELECT query_id, {DOC_KEY} FROM {percolate_matches(STORE_AFTER_WRITES)})
    SELECT *, 'entered' AS transition FROM (FROM new EXCEPT FROM old)
    UNION ALL SELECT *, 'left' FROM (FROM old EXCEPT FROM new)"""
