WITH offers AS (
    SELECT *, unnest(['home', 'draw', 'away']) AS backed, unnest(opening) AS price
    FROM ${judged_odds}
    WHERE closing_time IS NOT NULL AND outcome IS NOT NULL AND opening_chances IS NOT NULL
), bets AS (
    SELECT *, if(backed = favourite, 'favourite', 'underdog') AS strategy
    FROM offers WHERE gap >= 0.5 AND backed <> 'draw'
    UNION ALL
    SELECT *, 'surprise' FROM offers WHERE price >= 4
), matches AS (
    SELECT competition, strategy, closing_time, id, count(*) AS staked,
        count(*) FILTER (backed = outcome) AS won, sum(if(backed = outcome, price, 0)) AS paid
    FROM bets
    GROUP BY ALL
), balances AS (
    SELECT *, sum(paid - staked) OVER (
        PARTITION BY competition, strategy ORDER BY closing_time, id
    ) AS balance
    FROM matches
), falls AS (
    SELECT *, greatest(0, max(balance) OVER (
        PARTITION BY competition, strategy ORDER BY closing_time, id
    )) - balance AS fall
    FROM balances
)
SELECT competition, strategy, sum(staked)::BIGINT AS bets, sum(won)::BIGINT AS wins,
    sum(paid) AS payout, sum(paid) / sum(staked) AS payout_per_bet, max(fall) AS max_drawdown
FROM falls
GROUP BY ALL
