-- Provider bars with five finite values.
SELECT * FROM provider_bars
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
