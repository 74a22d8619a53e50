-- A stored dimension holds exactly the keys of its stored bridge.
-- uses: bridge_rows on delivery, bridge_rows
SELECT table_name, title_key, value_key AS missing_key
FROM bridge_rows_on_delivery ANTI JOIN bridge_rows USING (table_name, value_key)
