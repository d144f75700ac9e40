"""Reference SQL, in DuckDB's dialect, for the corpus queries that have exactly defined results.

The queries are deliberately naive, so that they serve as an independent check of the Spark plans.
They assume that `doc_id` is non-null and unique.
"""

TEXT_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[n:n + 3], ' ') FOR n IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reached (doc_id, a) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links USING (a)
)
SELECT doc_id, n AS n_shingles, min(a) AS component_id, min(a) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

SOURCE_MIX_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels (level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (sum(source_size) - sum(if(weight * level > 3 * source_size, 3 * source_size, 0)))
        / sum(if(weight * level > 3 * source_size, 0, weight))
    FROM levels, sources GROUP BY level
),
targets AS (
    SELECT *, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sources
),
epochs AS (
    SELECT *, sum(size) OVER (PARTITION BY source ORDER BY epoch, md5('0:' || doc_id)) AS finish
    FROM sized, range(3) e(epoch)
)
SELECT doc_id, size, source_size, target,
    sum(greatest(0, least(size, floor(target + 0.5) - finish + size)))::BIGINT AS taken, e.source
FROM epochs e JOIN targets t ON e.source IS NOT DISTINCT FROM t.source GROUP BY ALL
"""
