"""DuckDB reference implementations of the corpus queries that can be expressed with plain joins."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_CLASSES = rf"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT doc_id, len(own) AS size, unnest(own) AS shingle
        FROM (
            SELECT doc_id,
                list_distinct([
                    array_to_string(words[i + 1 : i + 4], ' ')
                    FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))
                ]) AS own
            FROM (
                SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words
                FROM documents))),
    links AS MATERIALIZED (
        SELECT a.doc_id AS reached, b.doc_id AS further
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    paths AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, further FROM paths JOIN links USING (reached))
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
    FROM paths LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
    GROUP BY ALL
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_RUNS = """unnest([
    {'first': i, 'run': array_to_string(words[i + 1 : i + width], ' ')}
    FOR i IN range(len(words) - width + 1)], recursive := true)"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS MATERIALIZED (
        SELECT item_id::TEXT AS item, {_WORDS} AS words, least(len(words), 10) AS width
        FROM benchmark WHERE width > 0),
    occurrences AS (
        SELECT doc_id, item, unnest(range(own.first, own.first + width)) AS word
        FROM (SELECT doc_id, {_RUNS} FROM texts, (SELECT DISTINCT width FROM items)) own
        JOIN (SELECT item, width, {_RUNS} FROM items) USING (run))
    SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN occurrences USING (doc_id)
    GROUP BY doc_id
"""

NEAREST_VECTORS = """
    WITH vectors AS MATERIALIZED (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            list_inner_product(q.weights, c.weights)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20
"""
