"""Equivalent DuckDB queries for the results in ``plans`` that can be expressed in SQL."""

NEAREST_VECTORS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scores as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
    from vectors q join vectors c on q.vec_id <> c.vec_id where q.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores qualify rank <= 5
"""
