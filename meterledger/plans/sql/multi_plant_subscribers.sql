-- Subscribers linked to two or more existing plants.
SELECT l.subscriber_id, count(DISTINCT l.plant_id) AS plants,
       list_sort(list_distinct(list(l.plant_id))) AS plant_ids, count(*) AS link_rows
FROM plant_links l
WHERE l.plant_id IN (SELECT plant_id FROM plants)
GROUP BY l.subscriber_id
HAVING count(DISTINCT l.plant_id) >= 2
