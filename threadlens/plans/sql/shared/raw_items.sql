-- The items of the good pages.
SELECT * EXCLUDE (body, page, items, reason), unnest(range(len(items)))::INT AS item_pos, unnest(items) AS item
FROM (SELECT *, json_extract(page, '$.items[*]') AS items FROM raw_pages)
