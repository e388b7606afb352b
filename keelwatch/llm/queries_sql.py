"""DuckDB reference implementations of the ``queries`` expressible in SQL. Not designed to scale."""

# Lowercase ASCII only; DuckDB's lower() would also convert non-ASCII letters.
_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

BENCHMARK_CONTAMINATION = rf"""
    WITH texts AS (
        SELECT doc_id, item_id,
            regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
    patterns AS (
        SELECT item_id, size, array_to_string(words[start : start + size - 1], ' ') AS passage
        FROM (
            SELECT *, least(len(words), 10) AS size,
                unnest(range(1, len(words) - size + 2)) AS start
            FROM texts WHERE doc_id IS NULL AND len(words) > 0)),
    passages AS (
        SELECT doc_id, size, generate_subscripts(listed, 1) AS start, unnest(listed) AS passage
        FROM (
            SELECT doc_id, size, list_transform(range(1, len(words) - size + 2),
                lambda n: array_to_string(words[n : n + size - 1], ' ')) AS listed
            FROM texts, (SELECT DISTINCT size FROM patterns) WHERE doc_id IS NOT NULL)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM passages JOIN patterns USING (size, passage))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id"""

SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 2, sign(len(words)))),
            lambda n: array_to_string(words[n + 1 : n + 3], ' '))) AS shingles
        FROM (
            SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
            FROM documents)),
    entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
    SELECT doc_id, len(shingles) AS n_shingles,
        (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets"""
