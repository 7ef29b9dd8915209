"""DuckDB reference SQL for the queries in ``recommendations``, using all-pairs comparison."""

from tidecast.plans.shared_sql import finite

_RATING_MATRIX_CTE = f"""kept AS (FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL), matrix AS (
    SELECT user_id, item_id, coalesce({finite("rating")}, 0) AS rating FROM kept
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) = 1
)"""

_NEIGHBOURS_CTE = f"""{_RATING_MATRIX_CTE}, normed AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS norm FROM matrix
), cosines AS (
    SELECT a.user_id, b.user_id AS neighbour_id,
        sum(a.rating * b.rating) / (a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b USING (item_id) WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.norm, b.norm HAVING sum(a.rating * b.rating) > 0
), neighbours AS (
    SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
        neighbour_id, similarity
    FROM cosines QUALIFY rank <= 10
)"""

_RECOMMENDATIONS_CTE = f"""{_NEIGHBOURS_CTE}, scores AS (
    SELECT n.user_id, item_id, sum(similarity * rating) / sum(similarity) AS score,
        count(*)::INT AS n_raters
    FROM neighbours n JOIN matrix ON matrix.user_id = neighbour_id GROUP BY n.user_id, item_id
), picks AS (
    SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
        item_id, score, n_raters
    FROM scores ANTI JOIN matrix USING (user_id, item_id) QUALIFY rank <= 10
)"""

_SIMILAR_ITEMS_CTE = r"""items AS (
    FROM item_texts WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1
), counts AS (
    SELECT item_id, term, count(*) AS n FROM (
        SELECT item_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]{2,}')) AS term
        FROM items
    ) GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM items)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 5000
), weights AS (
    SELECT item_id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
), products AS (
    SELECT a.item_id, b.item_id AS similar_item_id, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b USING (term) WHERE a.item_id <> b.item_id GROUP BY ALL
), alike AS (
    SELECT item_id, row_number() OVER (
        PARTITION BY item_id ORDER BY round(score, 9) DESC, similar_item_id)::INT AS rank,
        similar_item_id, score
    FROM products QUALIFY rank <= 5
)"""

RATINGS_SUMMARY = f"""
WITH {_RATING_MATRIX_CTE}
SELECT (SELECT count(*) FROM ratings) AS n_rows,
    (SELECT count(*) FROM ratings WHERE user_id IS NULL OR item_id IS NULL) AS n_dropped,
    (SELECT count(*) - count({finite("rating")}) FROM kept) AS n_bad_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_pairs,
    n_pairs / nullif(n_users * n_items, 0) AS density
FROM matrix"""

BLOCK_DENSITIES = f"""
WITH {_RATING_MATRIX_CTE}, users AS (
    SELECT user_id,
        (10 * (rank() OVER (ORDER BY user_id) - 1) // count(*) OVER ())::INT AS user_block
    FROM matrix GROUP BY user_id
), items AS (
    SELECT item_id,
        (10 * (rank() OVER (ORDER BY item_id) - 1) // count(*) OVER ())::INT AS item_block
    FROM matrix GROUP BY item_id
), cells AS (
    FROM (SELECT user_block, count(*) AS n_users, unnest(range(10))::INT AS item_block
        FROM users GROUP BY user_block)
    JOIN (SELECT item_block, count(*) AS n_items FROM items GROUP BY item_block) USING (item_block)
), placed AS (FROM matrix JOIN users USING (user_id) JOIN items USING (item_id))
SELECT user_block, item_block, n_users, n_items, count(user_id) AS n_pairs,
    n_pairs / (n_users * n_items) AS density
FROM cells LEFT JOIN placed USING (user_block, item_block)
GROUP BY user_block, item_block, n_users, n_items"""

USER_NEIGHBOURS = f"WITH {_NEIGHBOURS_CTE} SELECT * FROM neighbours"

RECOMMENDATIONS = f"WITH {_RECOMMENDATIONS_CTE} SELECT * FROM picks"

FIRST_USERS_RECOMMENDATIONS = f"""
WITH {_RECOMMENDATIONS_CTE}
SELECT user_id, rank, item_id, score, (SELECT count(DISTINCT user_id) FROM kept) AS n_users,
    (SELECT count(DISTINCT item_id) FROM kept) AS n_items
FROM picks WHERE user_id IN (SELECT user_id FROM kept GROUP BY user_id ORDER BY min(seq) LIMIT 8)"""

SIMILAR_ITEMS = f"WITH {_SIMILAR_ITEMS_CTE} SELECT * FROM alike"

MOST_RECOMMENDED = f"""
WITH {_RECOMMENDATIONS_CTE}, {_SIMILAR_ITEMS_CTE}, listed AS (
    SELECT 'ratings' AS recommender, item_id FROM picks
    UNION ALL SELECT 'text', similar_item_id FROM alike
)
SELECT recommender,
    row_number() OVER (PARTITION BY recommender ORDER BY count(*) DESC, item_id)::INT AS rank,
    item_id, count(*) AS n_lists, title
FROM listed LEFT JOIN items USING (item_id) GROUP BY recommender, item_id, title
QUALIFY rank <= 10"""
