-- Every stored calls row; the clustered copy must hold the same multiset.
SELECT call_id, contract_id, phone_datetime, called_phone, duration FROM calls
