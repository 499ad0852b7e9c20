"""DuckDB reference queries for the relevance evaluation jobs."""

from sparkdocs.jobs.shared_sql import with_terms, rank_by_score, weights

_EXAMPLES = f"""{weights()},
    examples AS (
        SELECT search_id, doc_no, avg(grade) AS label, any_value(words) AS words
        FROM (SELECT DISTINCT * FROM hit_ratings) JOIN {with_terms("search_requests", "q")} USING (search_id)
        JOIN stored_docs USING (doc_no) WHERE grade IS NOT NULL GROUP BY ALL),
    shared AS (
        SELECT search_id, e.doc_no, label, w.* EXCLUDE (doc_no)
        FROM examples e LEFT JOIN weights w ON w.doc_no = e.doc_no AND list_contains(words, term)),
    scored AS (SELECT search_id, doc_no, label, round(coalesce(sum(weight), 0), 6) AS score FROM shared GROUP BY ALL)"""

RANKING_QUALITY = f"""
    WITH {_EXAMPLES}
    SELECT search_id, count(*) AS example_count, sum(label / log2(actual + 1)) FILTER (actual <= 10) AS dcg,
           dcg / nullif(greatest(sum(label / log2(ideal + 1)) FILTER (ideal <= 10), 0), 0) AS ndcg
    FROM (SELECT *, {rank_by_score("search_id", "doc_no")} AS actual,
                 row_number() OVER (PARTITION BY search_id ORDER BY label DESC) AS ideal FROM scored)
    GROUP BY search_id"""

LEARN_MIN_SCORE = f"""
    WITH {_EXAMPLES},
    placed AS (SELECT index_name, score, label >= 2 AS good FROM scored JOIN stored_docs USING (doc_no)),
    tried AS (
        SELECT index_name, min_score,
               2 * count(*) FILTER (good AND score >= min_score)
               / (count(*) FILTER (score >= min_score) + count(*) FILTER (good)) AS f1, count(*) AS example_count
        FROM (SELECT DISTINCT index_name, score AS min_score FROM placed) JOIN placed USING (index_name)
        GROUP BY ALL HAVING bool_or(good))
    FROM tried QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY f1 DESC, min_score DESC) = 1"""

TUNE_SCORING = f"""
    WITH {_EXAMPLES},
    grid AS (
        SELECT CAST(row_number() OVER (ORDER BY k1, b) AS INTEGER) AS setting_no, k1::DOUBLE AS k1, b::DOUBLE AS b
        FROM (VALUES (0.6), (1.2), (2.0)) x(k1), (VALUES (0), (0.4), (0.75), (1)) y(b)),
    tuned AS (
        SELECT setting_no, search_id, doc_no, label,
               round(coalesce(sum(idf * (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avgdl))), 0), 6) AS score
        FROM shared, grid GROUP BY ALL),
    pairs AS (
        SELECT setting_no, (sign(better.score - worse.score) + 1) / 2 AS points
        FROM tuned better JOIN tuned worse USING (setting_no, search_id) WHERE better.label > worse.label)
    SELECT setting_no, k1, b, count(points) AS pair_count, avg(points) AS agreement,
           row_number() OVER (ORDER BY sum(points) DESC NULLS LAST, setting_no) = 1 AS best
    FROM grid LEFT JOIN pairs USING (setting_no) GROUP BY setting_no, k1, b"""
