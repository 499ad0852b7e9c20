"""DuckDB SQL equivalents of the jobs that apply write log operations."""

from sparkdocs.jobs.matching_sql import percolate_matches
from sparkdocs.jobs.shared_sql import (
    DOC_KEY,
    CHANGES,
    with_terms,
    matches_terms,
    in_scope,
    requests_of_kind,
    saved,
    selected_indices,
)


def expiry_time_sql(start: str) -> str:
    """Build SQL for ``start`` plus ``ttl_ms``, clamped to a minimum of 0001-01-01 and null after year 9999."""
    micros = f"(epoch_us({start}) + 1000 * CAST(ttl_ms AS HUGEINT))"
    return f"""CASE WHEN {micros} < epoch_us(TIMESTAMP '10000-01-01')
        THEN make_timestamp(CAST(greatest({micros}, epoch_us(TIMESTAMP '0001-01-01')) AS BIGINT)) END"""


def _latest_field_value(field: str) -> str:
    return f"""coalesce(arg_max([c.doc.{field}], seq) FILTER (list_contains(set_fields, '{field}')),
                        [any_value(d.{field})])[1] AS {field}"""


UPSERT_DOCS = f"""
    WITH last AS (
        SELECT *, count(*) OVER (PARTITION BY {DOC_KEY}) AS writes FROM {CHANGES} WHERE op = 'index' AND doc_id <> ''
        QUALIFY seq = max(seq) OVER (PARTITION BY {DOC_KEY}))
    SELECT {DOC_KEY}, parent_id, doc_version, author, title, text, view_count
    FROM stored_docs ANTI JOIN last USING ({DOC_KEY})
    UNION ALL
    SELECT {DOC_KEY}, last.parent_id, coalesce(d.doc_version, 0) + writes,
           doc.author, doc.title, doc.text, doc.view_count
    FROM last LEFT JOIN stored_docs d USING ({DOC_KEY})"""

CREATE_DOCS = f"""
    WITH first AS (
        SELECT {DOC_KEY}, seq, doc, count(*) OVER (PARTITION BY {DOC_KEY}) AS creates
        FROM {CHANGES} WHERE op = 'create' AND doc_id <> '' QUALIFY seq = min(seq) OVER (PARTITION BY {DOC_KEY}))
    SELECT {DOC_KEY}, doc_version, title, text, NULL AS created_seq, coalesce(creates, 0) AS refused_count
    FROM stored_docs LEFT JOIN first USING ({DOC_KEY})
    UNION ALL
    SELECT {DOC_KEY}, 1, doc.title, doc.text, seq, creates - 1 FROM first ANTI JOIN stored_docs USING ({DOC_KEY})"""

UPDATE_PARTIAL = f"""
    SELECT doc_no, d.doc_version + count(seq) AS doc_version, {_latest_field_value("author")}, {_latest_field_value("title")},
           {_latest_field_value("text")}, {_latest_field_value("view_count")}, {_latest_field_value("attrs")}
    FROM stored_docs d LEFT JOIN (FROM {CHANGES} WHERE op = 'update' AND script IS NULL) c USING ({DOC_KEY})
    GROUP BY doc_no, d.doc_version"""

UPDATE_SCRIPT = f"""
    WITH scripts AS (
        SELECT {DOC_KEY}, count(*) AS scripts_run,
               list([strpos('+-', regexp_extract(script, '[+=-]')), regexp_extract(script, '[0-9]+')::BIGINT]
                    ORDER BY seq) AS steps
        FROM {CHANGES} WHERE op = 'update' AND regexp_full_match(script, 'view_count *[+-]?= *[0-9]{{1,9}}')
        GROUP BY ALL)
    SELECT doc_no, coalesce(scripts_run, 0) AS scripts_run, doc_version + coalesce(scripts_run, 0) AS doc_version,
           if(steps IS NULL, view_count, list_reduce([[0, coalesce(view_count, 0)]] || steps, lambda so_far, step:
               [0, CASE step[1] WHEN 1 THEN so_far[2] + step[2] WHEN 2 THEN so_far[2] - step[2] ELSE step[2] END]
           )[2]) AS view_count
    FROM stored_docs LEFT JOIN scripts USING ({DOC_KEY})"""

UPDATE_BY_QUERY = f"""
    WITH added AS (
        SELECT DISTINCT doc_no, tag FROM {percolate_matches("stored_docs")}
        WHERE tag IS NOT NULL AND NOT list_contains(coalesce(tags, []), tag))
    SELECT doc_no, coalesce(string_agg(tag, ',' ORDER BY tag), '') AS added_tags,
           CAST(coalesce(len(tags), 0) + count(tag) AS INTEGER) AS tag_count,
           doc_version + least(count(tag), 1) AS doc_version
    FROM stored_docs LEFT JOIN added USING (doc_no) GROUP BY doc_no, tags, stored_docs.doc_version"""

DELETE_BY_ID = f"""
    SELECT doc_no, {DOC_KEY}, doc_version FROM stored_docs WHERE doc_no NOT IN (
        SELECT doc_no FROM stored_docs d JOIN doc_changes c USING ({DOC_KEY})
        WHERE op = 'delete' AND (c.parent_id IS NULL OR c.parent_id = d.parent_id)
          AND (c.doc_version IS NULL
               OR if(version_type = 'external', c.doc_version > d.doc_version, c.doc_version = d.doc_version)))"""

DELETE_BY_QUERY = f"""
    SELECT doc_no, {DOC_KEY}, doc_version FROM stored_docs WHERE doc_no NOT IN (
        SELECT doc_no FROM {with_terms("stored_docs")} d, {with_terms(saved("purge"), "q")} s
        WHERE {matches_terms()} AND {in_scope()})"""

EXPIRE_DOCS = f"""
    SELECT doc_no, {DOC_KEY}, {expiry_time_sql("ts")} AS expires_at FROM stored_docs
    WHERE expires_at IS NULL OR expires_at > TIMESTAMP '2025-01-01'"""

VERSION_EXTERNAL = f"""
    SELECT seq, given > before AS accepted, greatest(given, before) AS version_after FROM (
        SELECT seq, c.doc_version AS given, greatest(coalesce(d.doc_version, 0), max(c.doc_version) OVER (
                   PARTITION BY {DOC_KEY} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS before
        FROM {CHANGES} c LEFT JOIN stored_docs d USING ({DOC_KEY})
        WHERE op = 'index' AND doc_id <> '' AND version_type = 'external' AND c.doc_version IS NOT NULL)"""

# Map each document submitted without an id to the first submission with the same content.
FIRST_POSTS = f"""
    SELECT seq, min(seq) OVER (PARTITION BY index_name, doc_type, parent_id, doc.author, doc.title, doc.text,
                                            doc.tags, doc.view_count, doc.attrs) AS first_seq
    FROM {CHANGES} WHERE op IN ('index', 'create') AND coalesce(doc_id, '') = ''"""

PURGE_LOG_REPLAY = f"""
    WITH events AS (
        SELECT {DOC_KEY}, 'index' AS op, '-infinity'::TIMESTAMP AS sent_at, 0 AS seq, text FROM stored_docs
        UNION ALL SELECT {DOC_KEY}, op, sent_at, seq, doc.text FROM {CHANGES} WHERE doc_id <> ''),
    latest AS (
        SELECT *, (SELECT min(e.sent_at) FROM events e
                   WHERE e.op = 'delete' AND (e.sent_at, e.seq) > (d.sent_at, d.seq)
                     AND (e.index_name, e.doc_type, e.doc_id) = (d.index_name, d.doc_type, d.doc_id)) AS deleted_at
        FROM (FROM {with_terms("events")} WHERE op = 'index'
              QUALIFY row_number() OVER (PARTITION BY {DOC_KEY} ORDER BY sent_at DESC, seq DESC) = 1) d),
    purges AS (FROM {with_terms(requests_of_kind("purge"), "q")} JOIN {selected_indices("purge")} USING (request_id))
    SELECT d.index_name, doc_type, doc_id, deleted_at IS NULL AND request_id IS NULL AS present,
           if(present, text, NULL) AS text, request_id AS purged_by
    FROM latest d LEFT JOIN purges s ON s.index_name = d.index_name AND {matches_terms()}
        AND s.sent_at >= d.sent_at AND s.sent_at < coalesce(deleted_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY d.index_name, doc_type, doc_id ORDER BY s.sent_at, request_id) = 1"""
