"""Schemas of all input tables. Timestamps are in UTC and stored without a time zone."""

# The composite key that uniquely identifies a document (its address).
ADDRESS_COLUMNS = ("index_name", "doc_type", "doc_id")

# The source fields that a single write can include in its ``doc`` struct.
DOC_FIELDS = ("author", "title", "text", "tags", "view_count", "attrs")

# All source fields of a stored document, and the metadata that a write sets along with them.
SOURCE_FIELDS = ("author", "title", "text", "tags", "view_count", "place", "attrs")
METADATA_FIELDS = ("parent_id", "routing", "ts", "ttl_ms")

PLACE_TYPE = "struct<city:string,geo:struct<lat:double,lon:double>>"

_TIMESTAMP_COLUMNS_DDL = "sent_at timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    "stored_docs": f"""
        doc_no bigint, index_name string, doc_type string, doc_id string, parent_id string, routing string,
        doc_version bigint, ts timestamp_ntz, ttl_ms bigint, author string, title string, text string,
        tags array<string>, view_count bigint, place {PLACE_TYPE}, attrs string""",
    "doc_changes": f"""
        seq bigint, {_TIMESTAMP_COLUMNS_DDL}, op string, index_name string, doc_type string, doc_id string, parent_id string,
        doc_version bigint, version_type string, ts timestamp_ntz, ttl_ms bigint,
        doc struct<author:string,title:string,text:string,tags:array<string>,view_count:bigint,attrs:string>,
        set_fields array<string>, script string, percolate string""",
    "bulk_requests": f"request_id bigint, {_TIMESTAMP_COLUMNS_DDL}, default_index string, default_type string, body string",
    "message_requests": f"""
        request_id bigint, {_TIMESTAMP_COLUMNS_DDL}, http_method string, user_name string, doc_id string, text string""",
    "get_requests": """
        item_id bigint, index_name string, doc_type string, doc_id string, parent_id string,
        with_source boolean, source_include string, source_exclude string""",
    "search_requests": f"""
        search_id bigint, {_TIMESTAMP_COLUMNS_DDL}, indices string, doc_types string, q string, default_op string,
        from_hit int, page_size int, min_score double, stats_tag string""",
    "multi_search_requests": "request_id bigint, default_indices string, default_types string, body string",
    "like_requests": """
        like_id bigint, index_name string, doc_type string, doc_id string, like_fields string,
        max_query_terms int, min_term_freq int, min_doc_freq int, max_doc_freq int, min_word_len int,
        max_word_len int, stop_words array<string>, boost_terms double, percent_terms_to_match double,
        search_indices string, search_types string, search_from int, search_size int""",
    "registered_queries": """
        query_id bigint, index_name string, query_name string, q string, default_op string, tag string,
        registered_at timestamp_ntz""",
    "hit_ratings": "rating_id bigint, search_id bigint, doc_no bigint, grade int, rated_at timestamp_ntz",
    "index_catalog": "index_name string, index_state string, aliases array<string>",
    "saved_searches": """
        saved_id bigint, kind string, indices string, doc_types string, field_name string, q string,
        default_op string, analyzer string, indices_boost string, analyze_wildcard boolean,
        lowercase_terms boolean, compare_op string, lenient boolean, expand_wildcards string,
        ignore_unavailable boolean, allow_no_indices boolean, sort_spec string, from_hit int, page_size int""",
    "query_requests": f"""
        request_id bigint, {_TIMESTAMP_COLUMNS_DDL}, kind string, indices string, doc_types string, ignore_indices string,
        q string, default_op string, search_fields string, hit_fields string, sort_spec string,
        from_hit int, page_size int""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "events": "event_id bigint, props string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_name string",
}
