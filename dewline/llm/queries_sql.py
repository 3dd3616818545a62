"""DuckDB reference implementations of the corpus queries, where expressible in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
),
starts AS MATERIALIZED (
    SELECT row, doc_id, item, len(words) AS n_words, start, words[start : start + 9] AS ahead
    FROM (SELECT *, unnest(range(1, greatest(len(words), 1) + 1)) AS start FROM texts)
),
windows AS (
    SELECT item, ahead AS words FROM starts
    WHERE item IS NOT NULL AND n_words > 0 AND len(ahead) = least(n_words, 10)
),
hits AS (
    SELECT row, windows.item, unnest(range(start, start + size)) AS word
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(words)) FROM windows)) AS size FROM starts)
    JOIN windows ON ahead[:size] = words
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM starts LEFT JOIN hits USING (row)
WHERE start = 1 AND starts.item IS NULL
GROUP BY row, doc_id, n_words
"""
