"""SQL fragments shared by the DuckDB reference queries.

The reference queries are written to be easy to verify and are not optimized for performance.
"""

DOC_KEY = "index_name, doc_type, doc_id"


def terms(text_expr: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\p{{L}}\p{{N}}]+')"


def split_comma_list(comma_list: str) -> str:
    return f"list_transform(string_split({comma_list}, ','), lambda entry: trim(entry, ' '))"


def in_name_list(name: str, comma_list: str) -> str:
    return f"(coalesce(trim({comma_list}, ' '), '') IN ('', '_all') OR list_contains({split_comma_list(comma_list)}, {name}))"


def in_scope(search_alias: str = "s", doc_alias: str = "d") -> str:
    return f"{in_name_list(f'{doc_alias}.index_name', f'{search_alias}.indices')} AND {in_name_list(f'{doc_alias}.doc_type', f'{search_alias}.doc_types')}"


def non_negative_or_default(column: str, default: str) -> str:
    return f"(CASE WHEN {column} >= 0 AND NOT isnan({column}) THEN {column} ELSE {default} END)"


def with_terms(table: str, text_column: str = "text") -> str:
    """Build a subquery that deduplicates ``table`` and tokenizes ``text_column`` into a ``words`` column."""
    return f"(SELECT *, {terms(text_column)} AS words FROM (SELECT DISTINCT * FROM {table}))"


def saved(kind: str) -> str:
    return f"(SELECT * FROM saved_searches WHERE kind = '{kind}')"


def requests_of_kind(kind: str) -> str:
    return f"(SELECT DISTINCT * FROM query_requests WHERE kind = '{kind}')"


def selected_indices(kind: str) -> str:
    """Build a subquery resolving requests of ``kind`` to ``(request_id, index_name)``, excluding failed requests."""
    return rf"""(
        WITH named AS (
            SELECT request_id, index_name, contains(entry, '*') AS is_pattern, index_state = 'closed' AS closed,
                   ignore_indices IS NOT DISTINCT FROM 'missing' AS lenient
            FROM (SELECT *, unnest(if(coalesce(trim(indices, ' '), '') IN ('', '_all'), ['*'], {split_comma_list("indices")}))
                            AS entry FROM {requests_of_kind(kind)})
            LEFT JOIN (SELECT *, unnest(list_append(aliases, index_name)) AS name FROM index_catalog)
                ON regexp_full_match(name, '(?s)' || replace(regexp_escape(entry), '\*', '.*')))
        SELECT DISTINCT request_id, index_name FROM named WHERE NOT closed AND request_id NOT IN (
            SELECT request_id FROM named WHERE NOT is_pattern AND coalesce(closed, NOT lenient)))"""


def matches_terms(search_alias: str = "s", doc_alias: str = "d") -> str:
    """Build a predicate that checks whether a tokenized document matches a tokenized search."""
    return f"""(list_has_any({doc_alias}.words, {search_alias}.words) AND
        (upper({search_alias}.default_op) IS DISTINCT FROM 'AND' OR list_has_all({doc_alias}.words, {search_alias}.words)))"""


def weights(docs: str = "stored_docs", doc_key: str = "doc_no") -> str:
    """Build the ``postings``, ``corpus`` and ``weights`` CTEs, which compute BM25 weights per document and term."""
    return f"""
    postings AS (
        SELECT {doc_key}, term, dl, count(*) AS tf
        FROM (SELECT {doc_key}, len(words) AS dl, unnest(words) AS term FROM {with_terms(docs)}) GROUP BY ALL),
    corpus AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT {doc_key}, dl FROM postings)),
    weights AS (
        SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
               idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
        FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM postings), corpus)"""


def text_hits(searches: str, search_key: str, doc_key: str = "doc_no") -> str:
    """Build a subquery that scores each search's matching documents from the ``weights`` CTE, ignoring scope."""
    return f"""(
        SELECT {search_key}, {doc_key}, sum(weight) AS score
        FROM (SELECT {search_key}, unnest(list_distinct(words)) AS term,
                     if(upper(default_op) = 'AND', len(list_distinct(words)), 1) AS required
              FROM {with_terms(searches, "q")})
        JOIN weights USING (term) GROUP BY {search_key}, {doc_key}, required HAVING count(*) >= required)"""


def rank_by_score(partition_by: str, tiebreaker: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY round(score, 6) DESC, {tiebreaker}) AS INTEGER)"


CHANGES = "(SELECT DISTINCT * FROM doc_changes)"
SEARCHES = "(SELECT DISTINCT * FROM search_requests)"

# The store after applying the latest index or delete operation for each document key.
STORE_AFTER_WRITES = f"""(
    WITH last AS (
        SELECT * FROM {CHANGES} WHERE op IN ('index', 'delete') AND doc_id <> ''
        QUALIFY seq = max(seq) OVER (PARTITION BY {DOC_KEY}))
    SELECT {DOC_KEY}, author, title, text, tags, view_count, attrs FROM stored_docs ANTI JOIN last USING ({DOC_KEY})
    UNION ALL
    SELECT {DOC_KEY}, doc.* FROM last WHERE op = 'index')"""

# Each logged search joined to its matching stored documents; a null q matches every document in scope.
SEARCH_MATCHES = f"""(
    SELECT s.search_id, s.q, d.* FROM {with_terms("search_requests", "q")} s, {with_terms("stored_docs")} d
    WHERE (s.q IS NULL OR {matches_terms()}) AND {in_scope()})"""

# Each stored document with its parent's doc_no, or null if it has no parent.
PARENTS = """(
    SELECT c.doc_no, min(p.doc_no) AS parent_doc_no
    FROM stored_docs c LEFT JOIN stored_docs p ON p.index_name = c.index_name AND p.doc_id = c.parent_id
    GROUP BY ALL)"""
