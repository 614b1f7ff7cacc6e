WITH letters AS (
    SELECT name, nullif(regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g'), '') AS own
    FROM (
        SELECT unnest([home_team, away_team]) AS name FROM historical_odds
        UNION SELECT unnest([home_team, away_team]) FROM ${reapply_team_aliases}
    )
), schedule AS (
    SELECT f.*, home.own AS home, away.own AS away
    FROM ${reapply_team_aliases} f
    JOIN letters home ON home.name = f.home_team
    JOIN letters away ON away.name = f.away_team
), either_way AS (
    SELECT o.id, o.competition, o.season, o.closing_time, o.updated_at, swapped,
        if(swapped, away.own, home.own) AS home, if(swapped, home.own, away.own) AS away,
        if(swapped, away_win_opening, home_win_opening) AS home_win_opening, draw_opening,
        if(swapped, o.home_win_opening, away_win_opening) AS away_win_opening,
        if(swapped, away_win_closing, home_win_closing) AS home_win_closing, draw_closing,
        if(swapped, o.home_win_closing, away_win_closing) AS away_win_closing,
        if(swapped, [away_score, home_score], [home_score, away_score]) AS scores,
        home_score IS NOT NULL AND away_score IS NOT NULL AS played
    FROM (SELECT *, unnest([false, true]) AS swapped FROM ${stored_odds}) o
    LEFT JOIN letters home ON home.name = o.home_team
    LEFT JOIN letters away ON away.name = o.away_team
), candidates AS (
    SELECT o.*, f.round, f.date, f.home_team, f.away_team,
        if(played, scores[1], f.home_goals) AS home_score,
        if(played, scores[2], f.away_goals) AS away_score,
        if(o.home = f.home, 1, 0) + if(o.away = f.away, 1, 0) AS sides,
        abs(epoch_us(f.date) - epoch_us(o.closing_time)) AS distance
    FROM either_way o JOIN schedule f ON o.season = f.season
        AND f.date BETWEEN o.closing_time - INTERVAL 24 HOURS AND o.closing_time + INTERVAL 24 HOURS
), taken AS (
    SELECT * FROM candidates WHERE sides = 2 OR (sides = 1 AND played)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sides DESC, distance, swapped, round, home_team, away_team
    ) = 1
), kept AS (
    SELECT id, competition, season, round, date, home_team, away_team, swapped,
        count(*) OVER fixture AS merged_ids,
        nullif(COLUMNS('_(opening|closing)$'), 'NaN'::FLOAT), home_score, away_score
    FROM taken
    WINDOW fixture AS (PARTITION BY season, round, home_team, away_team)
    QUALIFY row_number() OVER (fixture ORDER BY sides DESC, updated_at DESC, id DESC) = 1
), judged AS (
    SELECT *, sign(home_score::BIGINT - away_score) AS won,
        (home_win_opening < away_win_opening)::INTEGER
            - (home_win_opening > away_win_opening)::INTEGER AS favoured,
        coalesce([home_win_opening, draw_opening, away_win_opening][2 - won] >= 4, false) AS upset
    FROM kept
)
SELECT * EXCLUDE (won, favoured, upset), upset::INTEGER AS surprise,
    CASE WHEN upset AND (won = 1 OR (won = 0 AND favoured = -1)) THEN away_team
         WHEN upset AND (won = -1 OR (won = 0 AND favoured = 1)) THEN home_team
    END AS fallen_giant,
    coalesce(won * favoured = 1 AND abs(home_win_opening - away_win_opening) >= 0.5, false)::INTEGER
        AS favourite_won
FROM judged
