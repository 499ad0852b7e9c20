"""DuckDB reference queries that independently compute the job results that can be expressed in SQL."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

UNIGRAM_SCORES = f"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(crc, if(step % 8 = 0, ascii((doc_id::TEXT)[step // 8 + 1]), 0)) AS fed FROM checksums)
    WHERE step < 8 * length(doc_id::TEXT)),
folds AS (SELECT doc_id, xor(arg_max(crc, step), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id),
tokens AS (
    SELECT doc_id, held_out, unnest({_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

# Water-filling: sources reach their cap in order of words per unit weight, so the true level is the
# maximum over all cutoffs in that order.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL_TEMPLATE.format("text")}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, {_WORDS_SQL_TEMPLATE.format("piece")} AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
              unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
runs AS (
    SELECT lang, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda start: array_to_string(words[start : start + size - 1], ' '))) AS phrase
    FROM pieces, range(1, 5) sizes(size)),
counts AS (SELECT lang, size, phrase, count(*) AS a FROM runs GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND a >= 30),
scored AS (
    SELECT c.lang, c.phrase, c.size, c.a, head.a AS l, tail.a AS r,
        (2000000::HUGEINT * c.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[: k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.size > scored.size AND 100 * longer.a >= 80 * scored.a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000"""
