SELECT id, round_label, competition, season, round, surprise, fallen_giant, favourite_won,
    sum(surprise) OVER (PARTITION BY competition, season, round_label)::BIGINT AS round_surprises
FROM ${paired_odds}
