"""Reference implementations of the exact corpus queries in DuckDB SQL.

They are written for clarity and run on a single machine. Tests validate the Spark jobs against them.
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS phrase
    FROM texts
),
covered AS (
    SELECT doc_id, list_distinct(flatten(list(range(start, start + 13)))) AS places
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
    GROUP BY doc_id
),
remaining AS (
    SELECT
        doc_id,
        words,
        list_filter(words, lambda word, i: NOT list_contains(coalesce(places, []), i)) AS kept
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - len(kept) AS n_removed,
    sha256(coalesce(array_to_string(kept, ' '), '')) AS kept_sha256
FROM remaining
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id, list_dot_product(asked.vector, held.vector) score
    FROM vectors AS asked JOIN vectors AS held ON asked.vec_id <> held.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
"""

EMBEDDING_TOP_SCORES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id, list_dot_product(asked.vector, held.vector) score
    FROM vectors AS asked JOIN vectors AS held ON asked.vec_id <> held.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

LANGUAGE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT
            lang,
            unnest([
                array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
            ]) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY lang, phrase
    HAVING f >= 30
),
inside AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(f) AS longer
    FROM (
        SELECT *, unnest(range(i + 1, len(words) + 1)) AS j
        FROM (SELECT *, unnest(range(1, len(words))) AS i FROM frequent)
    )
    WHERE j - i + 1 < len(words)
    GROUP BY ALL
),
scored AS (
    SELECT
        cuts.lang, cuts.phrase, k, cuts.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, k::INTEGER AS cut
FROM scored JOIN sizes USING (lang) LEFT JOIN inside USING (lang, phrase)
WHERE longer IS NULL OR 100 * longer < 80 * a
QUALIFY rank <= 2000
"""
