"""Reference DuckDB SQL that computes the expected results of selected corpus queries in tests."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
), digests AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INTEGER + 1]
        FOR i IN range(32)
    ], '') AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM digests
"""

_LOWER_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_LOWER_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_LOWER_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest([
        list_string_agg(words[i + 1:i + width]) FOR i IN range(len(words) - width + 1)
    ]) AS phrase
    FROM items WHERE width > 0
), next_words AS (
    SELECT doc, place,
        list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
            AS ten
    FROM (SELECT doc, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
), doc_windows AS (
    SELECT doc, width, place, list_string_agg(ten[1:width]) AS phrase
    FROM next_words JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ten)
), hit_words AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS word
    FROM doc_windows JOIN item_windows USING (phrase, width)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hit_words GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        nullif(regexp_replace(lower(coalesce(
            nullif(regexp_extract(source, '^\w+://([^/:?#]+)', 1), ''), trim(source)
        )), '^www\.', ''), '') AS host,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc, place,
        list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
            AS phrase
    FROM (SELECT doc, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
    QUALIFY len(phrase) = 8
), repeated AS (
    SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
), repeats AS (
    SELECT doc, count(DISTINCT word) AS n
    FROM (SELECT doc, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
            OR 100 * len(regexp_extract_all(body, '[A-Z]')) > 60 * word_chars AS failed
    FROM docs LEFT JOIN repeats USING (doc)
), hosts AS (
    SELECT host, count(*) AS n, count_if(failed) AS failures
    FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, var_pop(failures / n) OVER () AS variance,
        avg(1 / n) OVER () AS noise
    FROM hosts
), rates AS (
    SELECT host, variance - mean * (1 - mean) * noise AS excess,
        CASE WHEN excess > 1e-12
            THEN least(greatest((mean * (1 - mean) - variance) / excess, 2), 1000) ELSE 1000
        END AS strength,
        (failures + mean * strength) / (n + strength) AS host_failure_rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, host_failure_rate
FROM measured LEFT JOIN rates USING (host)
"""
