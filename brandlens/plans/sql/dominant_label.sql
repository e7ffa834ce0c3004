SELECT "partition", "offset", neg, neu, pos,
       CASE WHEN neg IS NULL OR neu IS NULL OR pos IS NULL THEN NULL
            WHEN neg >= neu AND neg >= pos THEN 'negative'
            WHEN neu >= pos THEN 'neutral'
            ELSE 'positive' END AS sentiment
FROM (SELECT DISTINCT "partition", "offset",
             ("offset" % 4) / 4.0 AS neg,
             (("offset" // 4) % 4) / 4.0 AS neu,
             CASE WHEN "offset" % 97 = 0 THEN NULL ELSE (("offset" // 16) % 4) / 4.0 END AS pos
      FROM mention_records)
