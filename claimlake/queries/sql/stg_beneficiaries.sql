SELECT * FROM beneficiaries
