SELECT s.name, s.id, s.email
FROM subscribers s
JOIN (SELECT name, max(id) AS id FROM subscribers WHERE name IS NOT NULL GROUP BY name) m
  ON s.name = m.name AND s.id = m.id
