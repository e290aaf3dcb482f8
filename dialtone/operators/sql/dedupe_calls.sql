-- One copy of each distinct calls row.
SELECT DISTINCT call_id, contract_id, phone_datetime, called_phone, duration FROM calls
