-- Every request's best items under both kinds of style tokens, with each query's pool listed and weighted in full.
WITH sides (side, min_pool, cap, categories) AS (
    VALUES
        ('top', 100, 6, [
            '니트웨어', '셔츠', '블라우스', '베스트', '점퍼', '티셔츠', '브라탑', '후드티', '가디건',
            '긴팔 셔츠', '반팔 셔츠', '긴팔 외투', '반팔 외투', '긴팔 아우터', '반팔 아우터'
        ]),
        ('bottom', 60, 5, ['팬츠', '스커트', '청바지', '레깅스', '긴바지', '드레스', '조거팬츠', '긴팔 드레스', '반팔 드레스', '치마'])
), items AS (
    SELECT DISTINCT * FROM garment_catalog
    WHERE file_id IS NOT NULL AND COLUMNS(['style_folder', 'style', 'category', 'material', 'detail']) NOT IN ('', '-1')
), fields AS (
    SELECT DISTINCT post_id, side, if(form.gender = '{gender=여성}', 'female', 'male') AS segment, regexp_extract(
        if(side = 'top', form.top, form.bottom),
        '(?s)^\{style=(.*?), detail=.*?, category=.*?, texture=(.*)\}$',
        ['style', 'material']
    ) AS field
    FROM form_posts, sides
    WHERE route = 'outfit'
), queries AS (
    SELECT post_id, side, segment, field.material, coalesce(array_to_string([
        if(piece = '트래디셔널', '트레디셔널', piece)
        FOR piece IN [trim(piece, ' ') FOR piece IN string_split(field.style, ',')] IF piece <> ''
    ], ','), '') AS style
    FROM fields
    WHERE field.material <> ''
), tiers AS (
    SELECT post_id, side, min_pool, tier, items.*
    FROM queries JOIN sides USING (side) JOIN items USING (segment), (VALUES (1), (2), (3)) numbers (tier)
    WHERE if(
        tier = 1,
        list_contains(categories, category),
        nullif(split_part(items.style, ',', 1), '') = split_part(queries.style, ',', 1)
            OR nullif(split_part(items.style, ',', 2), '') = split_part(queries.style, ',', 2)
            OR (tier = 3 AND style_folder = 'temp')
    )
), members AS (
    SELECT post_id, side, 0 AS tier, NULL::BIGINT AS item_id, style, material FROM queries
    UNION ALL
    SELECT post_id, side, tier, item_id, style, material FROM tiers
    QUALIFY rank() OVER (PARTITION BY post_id, side ORDER BY tier) < min_pool
), tokens AS (
    SELECT style_tokens, post_id, side, tier, item_id, pool_size, unnest(string_split(material, ' ') || if(
        style_tokens = 'whole',
        string_split(style, ' '),
        [piece FOR piece IN string_split(replace(style, ' ', ''), ',') IF piece <> '']
    )) AS token
    FROM (SELECT *, count(*) OVER (PARTITION BY post_id, side) AS pool_size FROM members),
        (VALUES ('whole'), ('split')) kinds (style_tokens)
), weights AS (
    SELECT style_tokens, post_id, side, tier, item_id, token,
        count(*) * ln((pool_size + 1) / (1 + count(*) OVER (PARTITION BY style_tokens, post_id, side, token))) AS weight
    FROM tokens
    GROUP BY style_tokens, post_id, side, tier, item_id, token, pool_size
), units AS (
    SELECT *, weight / nullif(sqrt(sum(weight ^ 2) OVER (PARTITION BY style_tokens, post_id, side, item_id)), 0) AS unit
    FROM weights
    WHERE tier <= 1
), scores AS (
    SELECT style_tokens, post_id, side, item.item_id, coalesce(sum(item.unit * query.unit), 0) AS score
    FROM (FROM units WHERE tier = 1) item
    LEFT JOIN (FROM units WHERE tier = 0) query USING (style_tokens, post_id, side, token)
    GROUP BY ALL
), capped AS (
    SELECT * FROM scores JOIN items USING (item_id) JOIN sides USING (side)
    WHERE file_id IN (SELECT file_id FROM garment_annotations)
    QUALIFY cap >= row_number() OVER (
        PARTITION BY style_tokens, post_id, side, category ORDER BY round(score, 6) DESC, item_id
    )
)
SELECT style_tokens, post_id, side,
    (row_number() OVER (PARTITION BY style_tokens, post_id, side ORDER BY round(score, 6) DESC, item_id))::INTEGER AS rank,
    item_id, file_id, category, score
FROM capped
QUALIFY rank <= 10
