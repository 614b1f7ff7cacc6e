-- Fixtures with their competition and the pieces of their round label.
SELECT *,
    CASE lower(league) WHEN 'epl' THEN 'premier-league' WHEN 'ligue1' THEN 'ligue-1'
        WHEN 'seriea' THEN 'serie-a' ELSE lower(league) END AS competition,
    string_split(round, ' - ')[1] AS stage,
    CASE WHEN regexp_full_match(string_split(round, ' - ')[2], ' *[+-]?\d+ *')
         THEN TRY_CAST(string_split(round, ' - ')[2] AS INTEGER) END AS number,
    CASE WHEN number IS NOT NULL THEN string_split(round, ' - ')[2] END AS token
FROM fixtures
