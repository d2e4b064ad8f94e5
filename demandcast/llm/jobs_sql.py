"""DuckDB SQL for the corpus jobs with exact results. Only suitable for small tables."""

# Every 10 hex digits of the SHA-1 digest encode to 8 base32 characters (RFC 4648).
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url, coalesce(html, '') AS payload FROM pages
),
measured AS (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS response
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to,
    replace(replace(url, chr(13), '%0D'), chr(10), '%0A') AS url
FROM measured
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward
    ) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 3) OVER onward IS NOT NULL
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
pairs AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS n_common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT pairs.doc_id, partner
    FROM pairs JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * n_common >= 80 * (one.n_shingles + other.n_shingles - n_common)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT partner, reached FROM reachable JOIN links USING (doc_id) WHERE reached < partner
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def _assignment_sql(codebooks_cte: str) -> str:
    return f"""
    SELECT vec_id, label, part, point, entry,
           list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(point, centre)])
               AS error
    FROM parts JOIN {codebooks_cte} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
    """


def _lloyd_iteration_sql(number: int) -> str:
    return f"""
codebooks_{number + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(moved, centre) AS centre
    FROM codebooks_{number} LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY place) AS moved FROM (
            SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean FROM (
                SELECT part, entry, unnest(point) AS value, generate_subscripts(point, 1) AS place
                FROM ({_assignment_sql(f"codebooks_{number}")})
            ) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (part, entry)
)"""


VECTOR_CODES = f"""
WITH parts AS MATERIALIZED (
    SELECT vec_id, label, part, scaled[part * width + 1 : (part + 1) * width] AS point FROM (
        SELECT vec_id, label, unnest(range(4)) AS part, len(embedding) // 4 AS width,
               [floor(1024 * value::DOUBLE)::BIGINT FOR value IN embedding] AS scaled
        FROM embeddings
        WHERE len([1 FOR value IN embedding IF isfinite(value)]) = len(embedding)
    )
),
codebooks_0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 256
),
{",".join(map(_lloyd_iteration_sql, range(4)))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(error)::BIGINT AS error,
       (sum(sum(error)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (
           SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
           FROM codebooks_4
       ) AS codebooks_sha256
FROM ({_assignment_sql("codebooks_4")})
GROUP BY vec_id, label
"""
