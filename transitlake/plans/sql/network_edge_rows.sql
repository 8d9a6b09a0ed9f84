-- Directed edges of the stop network: scheduled hops and transfers (ids as text).
SELECT from_stop_id AS src, to_stop_id AS dst FROM hop_rows
UNION
SELECT CAST(from_stop_id AS VARCHAR), CAST(to_stop_id AS VARCHAR) FROM clean_transfers
