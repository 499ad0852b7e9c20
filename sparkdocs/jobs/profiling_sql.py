"""DuckDB reference queries for the store profiling jobs."""

from sparkdocs.jobs.shared_sql import terms

INDEX_OVERVIEW = """
    SELECT index_name, index_state, coalesce(array_to_string(list_sort(list_distinct(aliases)), ','), '') AS aliases,
           count(doc_no) AS doc_count, count(DISTINCT doc_type) AS type_count, max(ts) AS newest_ts
    FROM index_catalog FULL JOIN stored_docs USING (index_name) GROUP BY ALL"""

ALIAS_OVERVIEW = """
    SELECT alias, string_agg(DISTINCT index_name, ',' ORDER BY index_name) AS indices, count(doc_no) AS doc_count,
           count(DISTINCT (doc_type, doc_id)) FILTER (holders > 1) AS clash_count
    FROM (SELECT *, count(doc_no) OVER (PARTITION BY alias, doc_type, doc_id) AS holders
          FROM (SELECT DISTINCT index_name, unnest(aliases) AS alias FROM index_catalog)
          LEFT JOIN stored_docs USING (index_name))
    WHERE alias IS NOT NULL GROUP BY alias"""

ANALYZE_POSTINGS = f"""
    SELECT doc_no, term, count(*) AS tf, CAST(sum(count(*)) OVER (PARTITION BY doc_no) AS BIGINT) AS dl
    FROM (SELECT doc_no, unnest({terms("text")}) AS term FROM stored_docs)
    WHERE term NOT IN ('the', 'of', 'and', 'to', 'in') AND length(term) BETWEEN 2 AND 14 GROUP BY doc_no, term"""

FREQUENT_TERMS = f"""
    SELECT term, count(DISTINCT doc_no) AS doc_freq_estimate, (SELECT count(*) FROM stored_docs) AS doc_count
    FROM (SELECT doc_no, unnest({terms("text")}) AS term FROM stored_docs)
    GROUP BY term HAVING 50 * count(DISTINCT doc_no) >= (SELECT count(*) FROM stored_docs)"""
