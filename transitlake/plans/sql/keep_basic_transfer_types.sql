-- Cleaned transfers with type 0 to 3.
SELECT * FROM clean_transfers WHERE transfer_type IN (0, 1, 2, 3)
