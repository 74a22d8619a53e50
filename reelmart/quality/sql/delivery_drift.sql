-- uses: attribute_shares on delivery, attribute_shares
WITH shifts AS (
    SELECT
        attribute,
        value,
        stored.share AS stored_share,
        delivered.share AS delivered_share,
        abs(coalesce(delivered.share, 0) - coalesce(stored.share, 0)) AS shift
    FROM attribute_shares stored FULL JOIN attribute_shares_on_delivery delivered USING (attribute, value)
), figures AS (
    SELECT
        attribute,
        sum(shift) / 2 AS distance,
        sum(if(stored_share IS NULL, delivered_share, 0)) AS unseen_share,
        first(value ORDER BY shift DESC, value) AS most_shifted
    FROM shifts
    GROUP BY ALL
    HAVING count(stored_share) > 0 AND count(delivered_share) > 0
)
SELECT *
FROM (SELECT DISTINCT attribute FROM shifts) LEFT JOIN figures USING (attribute)
