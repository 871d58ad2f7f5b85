SELECT scene_id, band_1[1:75] || band_1[226:300] AS picked_rows, band_1[1:5625:75] AS first_column,
    band_1[1:2] || band_1[76:77] AS corner,
    list_where(band_1, list_transform(list_zip(band_1, band_2), lambda pair: pair[2] > pair[1])) AS masked,
    len(masked)::INT AS masked_count
FROM radar_scenes
WHERE [len(band_1), len(band_2), list_count(band_1), list_count(band_2)] = [5625, 5625, 5625, 5625]
