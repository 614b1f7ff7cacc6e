-- Each odds row with every fixture of its teams and season, or once without any.
SELECT o.*, f.round AS round_label, f.number AS round,
    ('0x' || left(md5(array_to_string([
        coalesce(length(part) || ':' || part, '-') FOR part IN [o.competition, o.season, f.token]
    ], '')), 15))::BIGINT AS round_id
FROM ${judged_odds} o
LEFT JOIN ${numbered_fixtures} f USING (season, home_team, away_team)
