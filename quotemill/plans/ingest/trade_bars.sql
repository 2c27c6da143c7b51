-- with: weighted_trade_bars
SELECT * EXCLUDE weighted_price FROM weighted_trade_bars
