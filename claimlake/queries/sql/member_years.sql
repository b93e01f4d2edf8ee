SELECT * FROM member_years
