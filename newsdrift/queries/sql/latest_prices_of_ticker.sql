SELECT * FROM prices WHERE ticker = 'ZVRQ' ORDER BY date DESC LIMIT 5
