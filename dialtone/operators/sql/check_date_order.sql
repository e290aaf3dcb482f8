-- Contracts ending before they start.
SELECT contract_id, start_date, end_date FROM contracts WHERE end_date < start_date
