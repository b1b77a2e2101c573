"""Equivalent DuckDB queries for the jobs in ``jobs`` that can be expressed in SQL."""

_WORDS = r"""(
    SELECT doc_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), []) AS words
    FROM documents)"""

_REACHED = f"""
WITH RECURSIVE
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
        FROM {_WORDS} WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT a.doc_id AS source, b.doc_id AS target
        FROM (FROM shingles JOIN sizes USING (doc_id)) a
        JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
        GROUP BY source, target, a.n, b.n
        HAVING 100 * count(*) >= {{percent}} * (a.n + b.n - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, target FROM reach JOIN links ON source = reached)""".format

NEAR_DUPLICATES = f"""{_REACHED(percent=85)}
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

SIMILAR_DOCUMENTS = f"""{_REACHED(percent=80)}
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
            [('0x' || substr(sha256(concat('7:', doc_id)), i, 8))::BIGINT
                FOR i IN [1, 9, 17, 25]] AS h
        FROM documents),
    cut AS (
        SELECT doc_id, n, whole,
            least(h[1] % (n + 1), h[2] % (n + 1)) AS i,
            greatest(h[1] % (n + 1), h[2] % (n + 1)) AS j,
            coalesce(array_to_string(lines[1:i], ''), '') AS prefix,
            coalesce(array_to_string(lines[i + 1:j], ''), '') AS middle,
            coalesce(array_to_string(lines[j + 1:n], ''), '') AS suffix,
            CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 100 = 0)
QUALIFY rank <= 10"""

_ELSEWHERE = (
    "count(*) OVER (PARTITION BY {0}) - count(*) OVER (PARTITION BY doc_id, {0})".format
)

LANGUAGE_MODEL_SCORES = f"""
WITH trigrams AS (
        SELECT *, lag(w, 1) OVER text AS v, lag(w, 2) OVER text AS u, 0 AS anything
        FROM (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS i FROM {_WORDS})
        WINDOW text AS (PARTITION BY doc_id ORDER BY i)),
    counted AS (
        SELECT doc_id, i, {_ELSEWHERE("anything")} AS c0, {_ELSEWHERE("w")} AS c1,
            {_ELSEWHERE("v, w")} AS c2, {_ELSEWHERE("u, v, w")} AS c3
        FROM trigrams),
    scored AS (
        SELECT *, if(c1 > 0, c1 / c0, 4e-1 / (c0 + 1)) AS s1,
            if(i < 2, s1, if(c2 > 0, c2 / lag(c1) OVER text, 4e-1 * s1)) AS s2,
            if(i < 3, s2, if(c3 > 0, c3 / lag(c2) OVER text, 4e-1 * s2)) AS s3
        FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY i))
SELECT doc_id, count(i) AS n_words, count(*) FILTER ([c1, c2, c3][least(i, 3)] = 0) AS n_backed_off,
    count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(s3)), 0) AS log10_score,
    10 ** -avg(log10(s3)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
