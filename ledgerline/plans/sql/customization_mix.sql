-- Lines, units and engraved lines per font and color, ignoring case and surrounding spaces.
SELECT lower(trim(font)) AS font_key, lower(trim(color)) AS color_key, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(COUNT(custom_text) AS BIGINT) AS with_text
FROM shop_order_items GROUP BY 1, 2
