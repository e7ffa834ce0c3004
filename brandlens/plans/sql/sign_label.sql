SELECT "partition", "offset", score,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL
            WHEN score < 0 THEN 'NEGATIVE'
            WHEN score = 0 THEN 'NEUTRAL'
            ELSE 'POSITIVE' END AS sentiment
FROM (SELECT DISTINCT "partition", "offset",
             CASE WHEN "offset" % 13 = 0 THEN NULL
                  WHEN "offset" % 17 = 0 THEN 'NaN'::DOUBLE
                  ELSE (("offset" % 9) - 4) / 4.0 END AS score
      FROM mention_records)
