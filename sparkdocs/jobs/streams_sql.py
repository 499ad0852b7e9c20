"""DuckDB reference queries for the final results of the streaming jobs, computed over the full logs."""

from sparkdocs.jobs.matching_sql import percolate_matches
from sparkdocs.jobs.shared_sql import (
    DOC_KEY,
    CHANGES,
    SEARCH_MATCHES,
    SEARCHES,
    STORE_AFTER_WRITES,
    terms,
)
from sparkdocs.jobs.writing_sql import expiry_time_sql

CREATE_ONCE_STREAM = f"""
    SELECT {DOC_KEY}, seq, doc.title, doc.text FROM {CHANGES} ANTI JOIN stored_docs USING ({DOC_KEY})
    WHERE op = 'create' AND doc_id <> '' QUALIFY seq = min(seq) OVER (PARTITION BY {DOC_KEY})"""

CREATE_WITHIN_DELAY_STREAM = f"""
    SELECT {DOC_KEY}, seq, received_at, doc.title, doc.text FROM {CHANGES} WHERE op = 'create' AND doc_id <> ''
    QUALIFY coalesce(lag(received_at) OVER (PARTITION BY {DOC_KEY} ORDER BY received_at, seq)
                     <= received_at - INTERVAL 72 HOURS, true)"""

VERSION_STREAM = f"""
    WITH writes AS (
        SELECT {DOC_KEY}, doc_version, seq, op = 'delete' AS deleted, if(op = 'index', doc.text, NULL) AS text
        FROM {CHANGES}
        WHERE op IN ('index', 'delete') AND doc_id <> '' AND version_type = 'external' AND doc_version IS NOT NULL)
    FROM (FROM writes UNION ALL
          SELECT {DOC_KEY}, doc_version, NULL, false, text FROM stored_docs SEMI JOIN writes USING ({DOC_KEY}))
    QUALIFY row_number() OVER (PARTITION BY {DOC_KEY} ORDER BY doc_version DESC, seq NULLS FIRST) = 1"""

EXPIRE_STREAM = f"""
    SELECT {DOC_KEY}, seq, {expiry_time_sql("coalesce(ts, sent_at)")} AS expires_at,
           coalesce(expires_at <= max(sent_at) OVER (), false) AS expired
    FROM {CHANGES} WHERE op = 'index' AND doc_id <> '' QUALIFY seq = max(seq) OVER (PARTITION BY {DOC_KEY})"""

PERCOLATE_STREAM = f"""
    SELECT seq, query_id, sent_at, query_name FROM {percolate_matches("doc_changes", "doc.text")}
    WHERE op IN ('index', 'create') AND coalesce(registered_at <= sent_at, true)"""

TERM_DICTIONARY_STREAM = f"""
    SELECT index_name, term, count(DISTINCT (doc_type, doc_id)) AS doc_freq, count(*) AS total_freq
    FROM (SELECT {DOC_KEY}, unnest({terms("text")}) AS term FROM {STORE_AFTER_WRITES}) GROUP BY ALL"""

SEARCH_STATS_STREAM = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, coalesce(stats_tag, '') AS stats_tag, count(*) AS search_count,
           count(*) FILTER (search_id NOT IN (SELECT search_id FROM {SEARCH_MATCHES})) AS no_hit_count
    FROM {SEARCHES} GROUP BY ALL"""
