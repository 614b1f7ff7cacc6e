WITH priced AS (
    SELECT * FROM ${clean_odds_batches}
    WHERE home_win_closing > 1 AND draw_closing > 1 AND away_win_closing > 1
), newest AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) = 1
), kickoffs AS (
    SELECT id,
        first(date ORDER BY abs(epoch_us(date) - epoch_us(newest.updated_at)), date) AS kickoff
    FROM newest JOIN fixtures USING (season, home_team, away_team)
    GROUP BY id
)
SELECT id, lead_hours, kickoff, updated_at AS batch_at,
    home_win_closing, draw_closing, away_win_closing
FROM (SELECT *, unnest([24, 72, 168]) AS lead_hours FROM kickoffs) JOIN priced USING (id)
WHERE updated_at <= kickoff - to_hours(lead_hours)
QUALIFY row_number() OVER (PARTITION BY id, lead_hours ORDER BY updated_at DESC, seq DESC) = 1
