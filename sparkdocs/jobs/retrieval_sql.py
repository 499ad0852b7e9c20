"""DuckDB reference queries for the lookup, scan and export jobs."""

from sparkdocs.jobs.shared_sql import split_comma_list

_LOOKUP_RESULTS = """(
    SELECT item_id, with_source, source_include, source_exclude, d.*
    FROM (SELECT DISTINCT * FROM get_requests) g LEFT JOIN stored_docs d
      ON d.index_name = g.index_name AND d.doc_id = g.doc_id
     AND (coalesce(g.doc_type, '_all') = '_all' OR d.doc_type = g.doc_type)
     AND (g.parent_id IS NULL OR d.parent_id = g.parent_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY d.doc_type) = 1)"""


def _project_source_field(path: str) -> str:
    def matches_any(paths: str) -> str:
        return f"len(list_filter({split_comma_list(paths)}, lambda path: starts_with('{path}.', path || '.'))) > 0"

    is_included = (
        f"coalesce(source_include, '') = '' OR {matches_any('source_include')}"
    )
    return f"if(({is_included}) AND ({matches_any('source_exclude')}) IS NOT TRUE, {path}, NULL) AS {path.split('.')[-1]}"


MULTI_GET = f"""
    SELECT item_id, doc_no IS NOT NULL AS found, doc_no, doc_type, doc_version,
           if(NOT with_source, NULL, author) AS author, if(NOT with_source, NULL, title) AS title,
           if(NOT with_source, NULL, text) AS text, if(NOT with_source, NULL, attrs) AS attrs
    FROM {_LOOKUP_RESULTS}"""

EXISTS_BATCH = f"SELECT item_id, doc_no IS NOT NULL AS found FROM {_LOOKUP_RESULTS}"

GET_SOURCE = f"""
    SELECT item_id, {_project_source_field("author")}, {_project_source_field("title")}, {_project_source_field("text")}, {_project_source_field("view_count")},
           {_project_source_field("place.city")}, {_project_source_field("place.geo.lat")}, {_project_source_field("place.geo.lon")}
    FROM {_LOOKUP_RESULTS} WHERE doc_no IS NOT NULL"""

SOURCE_FILTER = """
    SELECT doc_no, title,
           if(place IS NULL, NULL, {city: place.city, geo: if(place.geo IS NULL, NULL, {lat: place.geo.lat})}) AS place
    FROM stored_docs"""

SCAN_COLLECTIONS = """
    SELECT 'documents' AS index_name, source AS doc_type, CAST(doc_id AS VARCHAR) AS doc_id, NULL AS parent_id,
           text, lang, NULL AS url FROM documents
    UNION ALL SELECT 'pages', NULL, CAST(page_id AS VARCHAR), NULL, NULL, NULL, url FROM pages
    UNION ALL SELECT 'conversations', role, CAST(turn AS VARCHAR), CAST(conv_id AS VARCHAR), text, NULL, NULL
              FROM conversations"""

SCROLL_EXPORT = """
    SELECT doc_no, index_name, ts, earlier // 250 + 1 AS page_no, CAST(earlier % 250 + 1 AS INTEGER) AS page_pos
    FROM (SELECT *, row_number() OVER (ORDER BY ts DESC NULLS LAST, doc_no) - 1 AS earlier FROM stored_docs)"""
