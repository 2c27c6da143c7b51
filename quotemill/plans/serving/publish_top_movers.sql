-- Publishing and reading back changes nothing.
-- with: current_movers
SELECT * FROM current_movers
