-- What the profiles of club seasons are formed from.
SELECT competition, season, club, avg(chance) AS mean_chance,
    avg((side = outcome)::INTEGER) AS win_rate,
    avg((club IS NOT DISTINCT FROM fallen_giant)::INTEGER) AS fall_rate
FROM (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS club,
        unnest([opening_chances[1], opening_chances[3]]) AS chance
    FROM ${judged_odds}
    WHERE home_team <> away_team AND outcome IS NOT NULL AND opening_chances IS NOT NULL
)
GROUP BY competition, season, club
HAVING count(*) >= 10
