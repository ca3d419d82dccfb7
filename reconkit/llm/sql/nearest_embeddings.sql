WITH coded AS (
    SELECT vec_id,
           array_to_string(
               [CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], ''
           ) AS signs
    FROM embeddings
    WHERE len(embedding) > 0
), padded AS (
    SELECT vec_id, rpad(signs, (max(length(signs)) OVER ())::INTEGER, '0') AS signs FROM coded
)
SELECT query.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY query.vec_id ORDER BY hamming(query.signs, item.signs), item.vec_id
       ))::INTEGER AS rank,
       item.vec_id AS neighbour_id,
       hamming(query.signs, item.signs)::INTEGER AS distance
FROM padded AS query, padded AS item
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
