"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

WORDS_OUTSIDE_EARLIER_WINDOWS = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n, len(words) AS n_words FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY n
                                              ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
        FROM words
    ), judged AS (
        SELECT *, n + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY n ROWS 12 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id,
           count(word) AS n_words,
           count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

HIGHEST_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.components, other.components) AS score
        FROM vectors AS query JOIN vectors AS other ON other.vec_id != query.vec_id
        WHERE query.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id,
           score::BIGINT AS score
    FROM scored
    QUALIFY rank <= 5
"""
