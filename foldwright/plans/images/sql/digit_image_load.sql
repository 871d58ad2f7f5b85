SELECT image_id, split, label,
    CASE
        WHEN pixels IS NULL THEN 'no_pixels'
        WHEN len(pixels) <> 784 THEN 'wrong_size'
        WHEN list_count(pixels) < 784 THEN 'null_pixel'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN list_transform(pixels, lambda pixel: pixel / 255) END AS scaled,
    CASE WHEN status = 'ok' THEN list_avg(pixels) / 255 END AS mean_ink
FROM digit_images
