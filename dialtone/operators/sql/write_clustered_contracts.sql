-- Every contracts row; the clustered copy must hold the same rows.
SELECT * FROM contracts
