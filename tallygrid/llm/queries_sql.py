"""Brute-force DuckDB reference SQL for some queries' full results or exactly computed columns."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS w FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))
        ]) AS s
        FROM texts WHERE len(w) > 0
    ),
    sizes AS (SELECT doc_id, count(s) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
        FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
    ),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM texts
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

UNIGRAM_BASE_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, unnest(regexp_extract_all({_LOWER}, {_WORD}) || ['']) AS token FROM documents
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens GROUP BY token),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, count(*) AS n_tokens, n AS train_tokens,
        sum(log10((c + 1) / (n + v + 1))) AS base_score
    FROM tokens JOIN counts USING (token), totals GROUP BY doc_id, n
"""

QUALITY_COUNTS = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD}) AS w,
            [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
        FROM documents
    ),
    words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM texts),
    triples AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS s
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeated AS (
        SELECT * FROM triples WHERE s IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, s) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
        len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""

EMBEDDING_GROUPS = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON len(a.v) = len(b.v)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9
    ),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT vec_id, b FROM reached JOIN links ON a = other
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id
"""
