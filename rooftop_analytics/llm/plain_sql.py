"""Brute-force DuckDB reference implementations of three built-in queries, used to verify their results."""

RULE_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS position, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT position, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM texts
), repeats AS (
    SELECT position, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY position, run) > 1), range(5) AS steps(step)
    GROUP BY position
), signals AS (
    SELECT doc_id, source, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (position)
), judged AS MATERIALIZED (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL), if(100 * n_repeat_words > 20 * n_words, 'repeated_words', NULL),
        if(100 * n_symbols > 10 * word_chars, 'symbols', NULL),
        if(100 * n_dup_lines > 50 * len(lines), 'repeated_lines', NULL)) AS failed_rules
    FROM signals
), hosts AS (
    SELECT source, count(*) AS n, count_if(failed_rules != '') AS failed
    FROM judged WHERE source IS NOT NULL GROUP BY source
), corpus AS (
    SELECT count(*) AS n_hosts, sum(n) AS n_docs, sum(failed) / sum(n) AS mean FROM hosts
), prior AS (
    SELECT mean,
           (sum(n * (failed / n - mean) ** 2) / (mean * (1 - mean)) - n_hosts + 1)
               / (n_docs - sum(n * n) / n_docs - n_hosts + 1) AS correlation,
           if(mean IN (0, 1) OR n_hosts IN (1, n_docs), 1,
              greatest(1 / greatest(correlation, 1 / (n_docs + 1)) - 1, 1)) AS strength
    FROM hosts, corpus GROUP BY n_hosts, n_docs, mean
), verdicts AS (
    SELECT source, (failed + mean * strength) / (n + strength) AS rate,
           least(rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)), failed / n) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept, failed_rules,
       rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN verdicts USING (source)
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), grams AS MATERIALIZED (
    SELECT node, gram, count(*) OVER (PARTITION BY node) AS size
    FROM (
        SELECT DISTINCT node, unnest([
            coalesce(array_to_string(words[i:i + 4], ' '), '') FOR i IN range(1, greatest(len(words) - 3, 2))
        ]) AS gram
        FROM texts
    )
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM grams AS a JOIN grams AS b USING (gram)
    GROUP BY a.node, b.node, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reachable(node, other) AS (
    FROM links UNION SELECT reachable.node, links.other FROM reachable JOIN links ON reachable.other = links.node
), classes AS (
    SELECT reachable.node, min(doc_id) AS class_id, count(*) AS class_size
    FROM reachable JOIN texts ON other = texts.node GROUP BY reachable.node
)
SELECT doc_id, class_id, class_size, n_links
FROM texts JOIN classes USING (node) JOIN (SELECT node, count(*) - 1 AS n_links FROM links GROUP BY node) USING (node)
"""

URL_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
    SELECT row_number() OVER () AS position, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY position ORDER BY length(domain || prefix) DESC) = 1
"""
