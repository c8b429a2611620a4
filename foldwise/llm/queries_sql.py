"""DuckDB versions of the corpus reports expressible in SQL, matching on words instead of hashes."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_HITS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, n, array_to_string(words[i:i + n - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items WHERE n > 0)
), doc_windows AS (
    SELECT row_no, n, i, array_to_string(ahead[1:n], ' ') AS run
    FROM (SELECT DISTINCT n FROM item_windows), (
        SELECT row_no, i, list(word) OVER (
            PARTITION BY row_no ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS i FROM docs)
    )
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
    FROM doc_windows JOIN item_windows USING (n, run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS content
    FROM (
        SELECT row_no, [source] AS host, md5(text) AS page,
            unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM docs WHERE text <> ''
    )
), verdicts AS (
    SELECT host, content, content <> '' AND n_pages >= 3 AND n_pages / total > 0.01 AS dropped
    FROM (SELECT host, content, count(DISTINCT page) AS n_pages FROM lines GROUP BY ALL)
    JOIN (SELECT host, count(DISTINCT page) AS total FROM lines GROUP BY ALL) USING (host)
), cleaned AS (
    SELECT row_no, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept
    FROM lines JOIN verdicts USING (host, content)
    GROUP BY row_no
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped,
    coalesce(kept, text) AS text
FROM docs LEFT JOIN cleaned USING (row_no)
"""

REPEATED_WORDS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place
    FROM docs
), runs AS (
    SELECT row_no, doc_id, place AS i, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM placed QUALIFY place + 50 <= n
), removed AS (
    SELECT DISTINCT row_no, unnest(range(i, i + 50)) AS place
    FROM (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
"""
