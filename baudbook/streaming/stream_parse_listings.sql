-- The records that parsing all lines at once gives.
SELECT * FROM {{parse_listings}}
