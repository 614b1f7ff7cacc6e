SELECT * FROM ${stored_odds}
WHERE competition IN (SELECT competition FROM leagues WHERE league_key = 'openshires')
