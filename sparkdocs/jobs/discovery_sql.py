"""DuckDB reference queries for the completion and similar-document jobs."""

from sparkdocs.jobs.shared_sql import (
    with_terms,
    rank_by_score,
    in_name_list,
    non_negative_or_default,
    terms,
    weights,
)


def _top_terms_sql(limit: int, condition: str) -> str:
    """Build a subquery for each document's top TF-IDF terms among the ``weights`` rows matching ``condition``."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY doc_no) AS chosen FROM (
            SELECT doc_no, term, tf * ln(doc_count / df) AS heft
            FROM weights, (SELECT count(*) AS doc_count FROM stored_docs) WHERE {condition}
            QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY round(heft, 6) DESC, term) <= {limit}))"""


def _related_pairs_sql(condition: str) -> str:
    return f"""
        SELECT c.doc_no, p.doc_no AS related_doc_no, sum(heft) AS score
        FROM {_top_terms_sql(10, condition)} c JOIN postings p ON p.term = c.term AND p.doc_no <> c.doc_no
        GROUP BY c.doc_no, p.doc_no, chosen HAVING 10 * count(*) >= 3 * chosen"""


RELATED_DOCS = f"""
    WITH {weights()},
    hits AS (
        SELECT h.* FROM ({_related_pairs_sql("df BETWEEN 2 AND 100")}) h
        JOIN stored_docs a ON a.doc_no = h.doc_no JOIN stored_docs b ON b.doc_no = h.related_doc_no
        WHERE a.index_name = b.index_name AND a.doc_type = b.doc_type)
    SELECT doc_no, {rank_by_score("doc_no", "related_doc_no")} AS hit_rank, related_doc_no, score
    FROM hits QUALIFY hit_rank <= 10"""

# All candidate pairs for the approximate search.
RELATED_PAIRS_WITHOUT_LIMIT = f"WITH {weights()} {_related_pairs_sql('df >= 2')}"

# Edges of the similarity graph, whose connected components are the document clusters.
SIMILAR_PAIRS = f"""
    WITH {weights()}, keys AS {_top_terms_sql(5, "df BETWEEN 2 AND 100")}
    SELECT a.doc_no, b.doc_no AS other_no FROM keys a JOIN keys b ON a.term = b.term AND a.doc_no <> b.doc_no
    GROUP BY ALL HAVING count(*) >= 2"""

_MORE_LIKE_THIS_HITS = f"""
    WITH postings AS (
        SELECT *, count(*) OVER (PARTITION BY fields, term) AS df FROM (
            SELECT doc_no, fields, term, count(*) AS tf FROM (
                SELECT doc_no, fields, unnest(if(fields = 'text', [], {terms("title")})
                                              || if(fields = 'title', [], {terms("text")})) AS term
                FROM stored_docs, (VALUES ('title'), ('text'), ('both')) v(fields)) GROUP BY ALL)),
    examples AS (
        SELECT r.*, d.doc_no AS example_no, d.doc_type AS example_type,
               if(like_fields IN ('title', 'text'), like_fields, 'both') AS fields
        FROM (SELECT DISTINCT * FROM like_requests) r JOIN stored_docs d USING (index_name, doc_id)
        WHERE r.doc_type IN ('_all', d.doc_type)
        QUALIFY row_number() OVER (PARTITION BY like_id ORDER BY d.doc_type) = 1),
    chosen AS (
        SELECT like_id, e.fields, term, tf * ln(n / df) AS weight
        FROM examples e JOIN postings p ON p.doc_no = example_no AND p.fields = e.fields,
             (SELECT count(*) AS n FROM stored_docs)
        WHERE NOT coalesce(list_contains(list_transform(stop_words, lambda word: lower(word)), term), false)
          AND tf >= coalesce(min_term_freq, 0)
          AND df BETWEEN coalesce(min_doc_freq, 0) AND {non_negative_or_default("max_doc_freq", "df")}
          AND length(term) BETWEEN coalesce(min_word_len, 0) AND {non_negative_or_default("max_word_len", "length(term)")}
        QUALIFY row_number() OVER (PARTITION BY like_id ORDER BY round(weight, 6) DESC, term)
                <= {non_negative_or_default("max_query_terms", "1e18")}),
    shared AS (
        SELECT like_id, doc_no, sum(weight) AS weight, count(*) / any_value(asked) AS share
        FROM (SELECT *, count(*) OVER (PARTITION BY like_id) AS asked FROM chosen) JOIN postings USING (fields, term)
        GROUP BY ALL),
    hits AS (
        SELECT like_id, doc_no, weight * {non_negative_or_default("boost_terms", "1")} AS score, search_from, search_size
        FROM shared JOIN examples e USING (like_id) JOIN stored_docs d USING (doc_no)
        WHERE doc_no <> example_no AND share >= {non_negative_or_default("percent_terms_to_match", "0.3")}
          AND if(search_indices IS NULL, d.index_name = e.index_name, {in_name_list("d.index_name", "search_indices")})
          AND if(search_types IS NULL, d.doc_type = example_type, {in_name_list("d.doc_type", "search_types")}))"""

MORE_LIKE_THIS = f"""{_MORE_LIKE_THIS_HITS}
    SELECT like_id, {rank_by_score("like_id", "doc_no")} AS hit_rank, doc_no, score FROM hits
    QUALIFY hit_rank - {non_negative_or_default("search_from", "0")} BETWEEN 1 AND {non_negative_or_default("search_size", "10")}"""

MORE_LIKE_THIS_COUNTS = f"""{_MORE_LIKE_THIS_HITS}
    SELECT like_id, if(count(example_no) > 0, count(doc_no), NULL) AS total
    FROM (SELECT DISTINCT like_id FROM like_requests) LEFT JOIN examples USING (like_id) LEFT JOIN hits USING (like_id)
    GROUP BY like_id"""

SCROLL_SIMILAR_DOCS = f"""{_MORE_LIKE_THIS_HITS}
    SELECT like_id, hit_rank, (hit_rank - 1) // if(search_size > 0, search_size, 10) + 1 AS page_no, doc_no, score
    FROM (SELECT hits.*, {rank_by_score("like_id", "doc_no")}::BIGINT AS hit_rank
          FROM hits JOIN stored_docs USING (doc_no) WHERE view_count >= 10)"""

COMPLETE_PREFIXES = f"""
    WITH typed AS (
        SELECT search_id, indices, left(words[-1], unnest(range(1, length(words[-1]) + 1))) AS prefix
        FROM {with_terms("search_requests", "q")}),
    held AS (
        SELECT index_name, completion, count(*) AS holders
        FROM (SELECT index_name, unnest(list_distinct(words)) AS completion FROM {with_terms("stored_docs")})
        GROUP BY ALL),
    counted AS (
        SELECT search_id, prefix, completion, CAST(sum(holders) AS BIGINT) AS doc_freq
        FROM typed JOIN held ON left(prefix, 1) = left(completion, 1)
        WHERE starts_with(completion, prefix) AND {in_name_list("index_name", "indices")} GROUP BY ALL)
    SELECT search_id, prefix,
           CAST(row_number() OVER (PARTITION BY search_id, prefix ORDER BY doc_freq DESC, completion) AS INTEGER)
               AS completion_rank,
           completion, doc_freq
    FROM counted QUALIFY completion_rank <= 5"""
