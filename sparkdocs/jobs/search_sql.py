"""DuckDB reference queries for the search and count jobs."""

from sparkdocs.jobs.shared_sql import (
    DOC_KEY,
    CHANGES,
    SEARCH_MATCHES,
    SEARCHES,
    STORE_AFTER_WRITES,
    with_terms,
    rank_by_score,
    split_comma_list,
    matches_terms,
    in_scope,
    in_name_list,
    non_negative_or_default,
    requests_of_kind,
    saved,
    selected_indices,
    terms,
    text_hits,
    weights,
)

_SCORED_HITS = f"""{weights()},
    hits AS (
        SELECT search_id, doc_no, score, min_score IS NULL OR isnan(min_score) OR score >= min_score AS kept
        FROM (FROM {text_hits("search_requests", "search_id")}
              UNION ALL SELECT search_id, doc_no, 1 FROM {SEARCHES}, stored_docs WHERE q IS NULL)
        JOIN {SEARCHES} s USING (search_id) JOIN stored_docs d USING (doc_no) WHERE {in_scope()})"""

SEARCH_BATCH = f"""
    WITH {_SCORED_HITS}
    SELECT search_id, hit_rank, score, doc_no, {DOC_KEY}, doc_version, title
    FROM (SELECT *, {rank_by_score("search_id", "doc_no")} AS hit_rank FROM hits WHERE kept)
    JOIN {SEARCHES} USING (search_id) JOIN stored_docs USING (doc_no)
    WHERE hit_rank - {non_negative_or_default("from_hit", "0")} BETWEEN 1 AND {non_negative_or_default("page_size", "10")}"""

COUNT_MATCHES = f"""
    WITH {_SCORED_HITS}
    SELECT search_id, count(doc_no) AS total, count(*) FILTER (kept) AS total_kept
    FROM {SEARCHES} LEFT JOIN hits USING (search_id) GROUP BY ALL"""

COUNT_BY_INDEX_TYPE = f"SELECT search_id, index_name, doc_type, count(*) AS total FROM {SEARCH_MATCHES} GROUP BY ALL"

COUNT_AS_OF_REQUEST = f"""
    WITH s AS {with_terms("search_requests", "q")},
    seen AS (
        SELECT search_id, {DOC_KEY}, op, c.words
        FROM s JOIN {with_terms(CHANGES, "doc.text")} c ON c.sent_at <= s.sent_at
        WHERE op IN ('index', 'delete') AND doc_id <> ''
        QUALIFY seq = max(seq) OVER (PARTITION BY search_id, {DOC_KEY})),
    hits AS (
        SELECT search_id FROM {SEARCH_MATCHES} ANTI JOIN seen USING (search_id, {DOC_KEY})
        UNION ALL
        SELECT search_id FROM seen d JOIN s USING (search_id)
        WHERE op = 'index' AND (q IS NULL OR {matches_terms()}) AND {in_scope()})
    SELECT s.search_id, count(hits.search_id) AS total
    FROM s LEFT JOIN hits ON s.search_id = hits.search_id GROUP BY ALL"""

_SINGLE_SEARCH = "(SELECT 1 AS search_id, 'License with REST, avec license' AS q, 'OR' AS default_op)"

SEARCH_RANKED = f"""
    WITH {weights("documents", "doc_id")}
    SELECT {rank_by_score("search_id", "doc_id")} AS hit_rank, doc_id, score, count(*) OVER () AS total
    FROM {text_hits(_SINGLE_SEARCH, "search_id", "doc_id")} QUALIFY hit_rank <= 10"""

_PASSAGES = "(SELECT item_id, text AS q, 'OR' AS default_op FROM benchmark)"

SEARCH_LONG_QUERIES = f"""
    WITH {weights("documents", "doc_id")}
    SELECT item_id, {rank_by_score("item_id", "doc_id")} AS hit_rank, doc_id, score
    FROM {text_hits(_PASSAGES, "item_id", "doc_id")} QUALIFY hit_rank <= 10"""

SEARCH_INDEX_BOOST = rf"""
    WITH {weights()},
    boosts AS (
        SELECT saved_id, regexp_extract(entry, '(.*):', 1) AS index_name,
               arg_max(CAST(regexp_extract(entry, '[^:]*$') AS DOUBLE), place) AS factor
        FROM (SELECT saved_id, trim(unnest(string_split(indices_boost, ',')), ' ') AS entry,
                     generate_subscripts(string_split(indices_boost, ','), 1) AS place FROM saved_searches)
        WHERE regexp_full_match(entry, '.*:[0-9]+(\.[0-9]+)?') GROUP BY ALL),
    boosted AS (
        SELECT saved_id, doc_no, coalesce(factor, 1) AS boost, score * boost AS score
        FROM {text_hits(saved("match"), "saved_id")} JOIN stored_docs USING (doc_no)
        LEFT JOIN boosts USING (saved_id, index_name))
    SELECT saved_id, {rank_by_score("saved_id", "doc_no")} AS hit_rank, doc_no, boost, score
    FROM boosted QUALIFY hit_rank <= 10"""

SEARCH_AFTER_WRITES = f"""
    WITH {weights(STORE_AFTER_WRITES, DOC_KEY)}
    SELECT search_id, {rank_by_score("search_id", DOC_KEY)} AS hit_rank, {DOC_KEY}, score
    FROM {text_hits("search_requests", "search_id", DOC_KEY)} d JOIN {SEARCHES} s USING (search_id)
    WHERE {in_scope()} QUALIFY hit_rank <= 10"""

SCROLL_SEARCH_HITS = f"""
    WITH {weights()}
    SELECT saved_id, CAST({rank_by_score("saved_id", "doc_no")} AS BIGINT) AS hit_rank,
           (hit_rank - 1) // 100 + 1 AS page_no, doc_no, score
    FROM {text_hits(saved("match"), "saved_id")}"""

EXPLAIN_SCORES = f"""
    WITH {weights()},
    asked AS (
        SELECT search_id, doc_no, unnest(list_distinct(s.words)) AS term, len(d.words) AS dl, {matches_terms()} AS matched
        FROM (SELECT DISTINCT search_id, doc_no FROM hit_ratings)
        JOIN {with_terms("search_requests", "q")} s USING (search_id) JOIN {with_terms("stored_docs")} d USING (doc_no)),
    counted AS (SELECT *, (SELECT count(*) FROM postings WHERE term = asked.term) AS df FROM asked)
    SELECT search_id, doc_no, term, coalesce(tf, 0) AS tf, c.df, c.dl,
           ln(1 + ((SELECT n FROM corpus) - c.df + 0.5) / (c.df + 0.5)) AS idf, coalesce(weight, 0) AS weight, matched
    FROM counted c LEFT JOIN weights USING (doc_no, term)"""

# Exact counts that the sketches approximate: in-scope documents containing any term of each search.
DOCUMENTS_WITH_ANY_TERM = f"""
    SELECT search_id, len(list_distinct({terms("q")})) AS term_count,
           (SELECT count(*) FROM {with_terms("stored_docs")} d
            WHERE list_has_any(d.words, s.words) AND {in_scope()}) AS total
    FROM {with_terms("search_requests", "q")} s"""

EXPLAIN_HITS = f"""
    WITH {weights()}
    SELECT search_id, hit_rank, term, doc_no, score, tf, df, dl, idf, weight
    FROM ({SEARCH_BATCH}) JOIN {with_terms("search_requests", "q")} USING (search_id) JOIN weights USING (doc_no)
    WHERE list_contains(words, term)"""

ALIAS_SEARCH = f"""
    WITH {weights()}
    SELECT request_id, {rank_by_score("request_id", "doc_no")} AS hit_rank, doc_no, {DOC_KEY}, score,
           count(*) OVER (PARTITION BY request_id) AS total
    FROM {text_hits(requests_of_kind("alias"), "request_id")} JOIN stored_docs USING (doc_no)
    JOIN {selected_indices("alias")} USING (request_id, index_name) QUALIFY hit_rank <= 10"""

_FIELD_WEIGHTS = " UNION ALL ".join(
    f"(WITH {weights(f'(SELECT doc_no, {field} AS text FROM stored_docs)')} SELECT '{field}' AS field, * FROM weights)"
    for field in ("author", "title", "text")
)
_HIT_FIELDS = ", ".join(
    f"if({in_name_list(repr(field), 'hit_fields')}, {field}, NULL) AS {field}"
    for field in ("author", "title", "text", "view_count", "attrs")
)

MULTI_FIELD_SEARCH = f"""
    WITH searches AS {with_terms(requests_of_kind("fields"), "q")},
    hits AS (
        SELECT request_id, doc_no, sum(weight) AS score
        FROM (SELECT *, unnest(list_distinct(words)) AS term FROM searches) JOIN ({_FIELD_WEIGHTS}) USING (term)
        WHERE {in_name_list("field", "search_fields")} GROUP BY request_id, doc_no, default_op, words
        HAVING upper(default_op) IS DISTINCT FROM 'AND' OR count(DISTINCT term) = len(list_distinct(words)))
    SELECT request_id, {rank_by_score("request_id", "doc_no")} AS hit_rank, doc_no, score, {_HIT_FIELDS}
    FROM hits JOIN searches s USING (request_id) JOIN stored_docs d USING (doc_no)
    WHERE {in_scope()} QUALIFY hit_rank <= {non_negative_or_default("page_size", "10")}"""

# Encode each value as its dense rank within its field, so that a single list of integers can serve as the sort key.
_SORT_FIELD_RANKS = ", ".join(
    f"'{field}': if({field} IS NULL, NULL, dense_rank() OVER (ORDER BY {field}))"
    for field in ("ts", "view_count", "author", "title")
)

SORTED_SEARCH = f"""
    WITH hits AS (
        SELECT request_id, from_hit, page_size, d.*,
               list_transform({split_comma_list("sort_spec")}, lambda pair: coalesce(
                   places[split_part(pair, ':', 1)] * if(pair = split_part(pair, ':', 1) || ':desc', -1, 1),
                   1 << 30)) AS sort_key
        FROM {with_terms(requests_of_kind("sorted"), "q")} s,
             (SELECT *, MAP {{{_SORT_FIELD_RANKS}}} AS places FROM {with_terms("stored_docs")}) d
        WHERE (s.q IS NULL OR {matches_terms()}) AND {in_scope()})
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY sort_key, doc_no) AS INT) AS hit_rank,
           doc_no, {DOC_KEY}, ts, view_count, author, title
    FROM hits QUALIFY hit_rank - {non_negative_or_default("from_hit", "0")} BETWEEN 1 AND {non_negative_or_default("page_size", "10")}"""

UNSPACED_TEXT_SEARCH = f"""
    WITH texts AS (
        SELECT doc_no, index_name, doc_type, words, length(array_to_string(words, '')) AS dl
        FROM {with_terms("stored_docs")} WHERE len(words) > 0),
    asked AS (
        SELECT search_id, indices, doc_types, unnest(list_distinct(words)) AS word,
               if(upper(default_op) = 'AND', len(list_distinct(words)), 1) AS required
        FROM {with_terms("search_requests", "q")}),
    runs AS (SELECT * EXCLUDE (words), unnest(words) AS run FROM texts),
    inside AS (
        SELECT run, word, len(list_filter(range(length(run)), lambda skip: starts_with(run[skip + 1:], word))) AS times
        FROM (SELECT DISTINCT run FROM runs) JOIN (SELECT DISTINCT word FROM asked) ON contains(run, word)),
    found AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS df
        FROM (SELECT * EXCLUDE (run, times), sum(times) AS tf FROM runs JOIN inside USING (run) GROUP BY ALL)),
    hits AS (
        SELECT search_id, doc_no,
               sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
        FROM asked s JOIN found d USING (word), (SELECT count(*) AS n, avg(dl) AS avgdl FROM texts)
        WHERE {in_scope()} GROUP BY search_id, doc_no, required HAVING count(*) >= required)
    SELECT search_id, {rank_by_score("search_id", "doc_no")} AS hit_rank, doc_no, score,
           count(*) OVER (PARTITION BY search_id) AS total
    FROM hits QUALIFY hit_rank <= 10"""

SEARCH_FACETS = f"""
    WITH faceted AS (
        SELECT search_id, view_count, unnest(['tag', 'author', 'month']) AS facet,
               list_distinct(unnest([coalesce(tags, []), [author], [strftime(ts, '%Y-%m')]])) AS buckets
        FROM {SEARCH_MATCHES}),
    counted AS (
        SELECT search_id, facet, bucket, count(*) AS doc_count, avg(view_count) AS mean_views
        FROM (SELECT *, unnest(buckets) AS bucket FROM faceted) GROUP BY ALL),
    missing AS (SELECT search_id, facet, count(*) FILTER (len(buckets) = 0) AS missing_count FROM faceted GROUP BY ALL)
    SELECT search_id, facet,
           CAST(row_number() OVER (PARTITION BY search_id, facet ORDER BY if(facet = 'month', 0, -doc_count), bucket)
                AS INTEGER) AS bucket_rank,
           bucket, doc_count, mean_views, missing_count
    FROM counted JOIN missing USING (search_id, facet) QUALIFY facet = 'month' OR bucket_rank <= 10"""
