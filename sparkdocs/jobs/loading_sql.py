"""DuckDB reference queries for the message, backup and copy jobs."""

from sparkdocs.jobs.shared_sql import DOC_KEY, STORE_AFTER_WRITES

_MESSAGE_WRITES = """(
    SELECT *, coalesce(nullif(user_name, ''), 'Unknown') AS author,
           lead(request_id) OVER (PARTITION BY doc_id ORDER BY request_id) AS next_id
    FROM (SELECT DISTINCT * FROM message_requests)
    WHERE doc_id <> '' AND (http_method = 'DELETE' OR http_method = 'POST' AND text IS NOT NULL))"""

MESSAGE_STORE = f"""
    SELECT 'test-index' AS index_name, 'tweet' AS doc_type, doc_id, author, text, sent_at AS ts
    FROM {_MESSAGE_WRITES} WHERE http_method = 'POST' AND next_id IS NULL"""

MESSAGE_REPLIES = f"""
    SELECT r.request_id, if(r.doc_id <> '', 'get', 'list') AS kind, count(m.request_id) AS total,
           CAST(least(total, 10) AS INTEGER) AS returned,
           min(m.author) FILTER (r.doc_id <> '') AS author, min(m.text) FILTER (r.doc_id <> '') AS text
    FROM (SELECT DISTINCT * FROM message_requests WHERE http_method = 'GET') r LEFT JOIN {_MESSAGE_WRITES} m
      ON m.http_method = 'POST' AND m.request_id < r.request_id AND coalesce(r.request_id < m.next_id, true)
     AND coalesce(r.doc_id, '') IN ('', m.doc_id)
    GROUP BY r.request_id, r.doc_id"""

DUMP_AND_RESTORE = f"""
    SELECT {DOC_KEY}, parent_id, routing, doc_version, ts, ttl_ms, author, title, text,
           CAST(len(tags) AS INTEGER) AS tag_count, view_count, place.city, place.geo.lat, place.geo.lon, attrs
    FROM stored_docs"""

REINDEX_ALIAS = """
    SELECT doc_type, doc_id, index_name AS from_index, doc_version, title, text,
           count(*) OVER (PARTITION BY doc_type, doc_id) AS candidates
    FROM stored_docs
    WHERE index_name = 'articles-v3'
       OR index_name IN (SELECT index_name FROM index_catalog WHERE list_contains(aliases, 'articles'))
    QUALIFY row_number() OVER (
        PARTITION BY doc_type, doc_id ORDER BY doc_version DESC, index_name <> 'articles-v3', doc_no) = 1"""

_CHANGED_FIELDS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in ("attrs", "author", "tags", "text", "title", "view_count")
)

SNAPSHOT_DIFF = f"""
    SELECT {DOC_KEY},
           if(old.doc_id IS NULL, 'added', if(new.doc_id IS NULL, 'removed', 'changed')) AS change_kind,
           if(change_kind = 'changed', concat_ws(',', {_CHANGED_FIELDS}), NULL) AS changed_fields
    FROM stored_docs old FULL JOIN {STORE_AFTER_WRITES} new USING ({DOC_KEY})
    WHERE changed_fields IS DISTINCT FROM ''"""

LAY_OUT_STORE = f"SELECT doc_no, {DOC_KEY}, doc_version, title, text FROM stored_docs"

INDEX_JOINED_TABLES = """
    WITH lines AS (
        SELECT l_orderkey AS o_orderkey,
               list({line_no: l_linenumber, part_name: p_name, quantity: l_quantity, price: l_extendedprice}
                    ORDER BY l_linenumber NULLS FIRST, p_name NULLS FIRST, l_quantity NULLS FIRST,
                             l_extendedprice NULLS FIRST) AS lines
        FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY ALL)
    SELECT 'orders' AS index_name, 'order' AS doc_type, CAST(o_orderkey AS TEXT) AS doc_id,
           (row_number() OVER (ORDER BY doc_id) - 1) // 500 + 1 AS call_no,
           o_orderstatus AS status, o_orderdate AS ordered_at, o_totalprice AS total_price,
           if(c_custkey IS NULL, NULL, {name: c_name, nation: n_name}) AS customer, coalesce(lines, []) AS lines
    FROM orders LEFT JOIN lines USING (o_orderkey)
    LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey"""
