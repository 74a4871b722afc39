SELECT * FROM account_platforms WHERE SUPER_ACCOUNT_ID = 700001
