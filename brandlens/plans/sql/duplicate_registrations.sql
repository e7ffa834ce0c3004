SELECT name_key, count(*) AS registrations, list_sort(list(id)) AS ids, count(DISTINCT name) AS spellings
FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, id, name
      FROM subscribers WHERE name IS NOT NULL)
GROUP BY name_key
HAVING count(*) >= 2
