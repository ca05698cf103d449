-- Every rule applied to every document, with no cascade.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three_words
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM windows
        QUALIFY count(three_words) OVER (PARTITION BY doc_id, three_words) > 1
    )
    GROUP BY doc_id
),
vocabulary AS (
    SELECT doc_id, max(copies) AS n_top_word, sum(copies) FILTER (NOT regexp_matches(word, '\pL')) AS n_letterless
    FROM (SELECT doc_id, word, count(*) AS copies FROM placed GROUP BY ALL)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND n_dup_lines <= greatest(2, 0.3 * len(lines))
        AND n_top_word <= 0.3 * n_words
        AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND n_symbols <= 0.03 * word_chars
        AND coalesce(n_letterless, 0) <= 0.2 * n_words
        AND len(regexp_extract_all(body, '[A-Z]')) <= greatest(len(regexp_extract_all(body, '[a-z]')), 0.3 * word_chars)
        AS kept
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN vocabulary USING (doc_id)
