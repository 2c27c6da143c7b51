-- with: weighted_trade_bars
SELECT * EXCLUDE trades FROM weighted_trade_bars
