-- with: usable_closes
WITH spans AS (
    SELECT asset_id, min(price_date) AS first_date, arg_min(close_price, price_date) AS base,
           (SELECT max(price_date) FROM daily_close) AS last_date
    FROM usable_closes GROUP BY asset_id
), calendar AS (
    SELECT asset_id, base, first_date + unnest(generate_series(0, last_date - first_date))::INT AS price_date FROM spans
)
SELECT asset_id, calendar.price_date, close_price, (calendar.price_date - usable_closes.price_date)::INT AS age_days,
       close_price / base * 100 AS value
FROM calendar ASOF JOIN usable_closes USING (asset_id, price_date)
