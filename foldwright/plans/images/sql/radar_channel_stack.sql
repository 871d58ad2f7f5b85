WITH flat AS (
    SELECT scene_id, is_iceberg, unnest(range(5625)) AS place, unnest(band_1) AS a, unnest(band_2) AS b
    FROM radar_scenes
    WHERE [len(band_1), len(band_2), list_count(band_1), list_count(band_2)] = [5625, 5625, 5625, 5625]
), lines AS (
    SELECT scene_id, is_iceberg, place // 75 AS line_no,
        list([a, b, ((a::DOUBLE + b) / 2)::FLOAT] ORDER BY place) AS pixels
    FROM flat
    GROUP BY ALL
)
SELECT scene_id, is_iceberg, list(pixels ORDER BY line_no) AS image FROM lines GROUP BY ALL
