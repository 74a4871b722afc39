SELECT TRY_CAST(ACCOUNT_ID AS INTEGER) AS acct_id, ACCOUNT_SIS_ID AS acct_sis, ACCOUNT_CUSTOMER_ID AS acct_cust_id,
  ACCOUNT_NAME AS acct_name, ACCOUNT_SECTOR AS account_sector, ACCOUNT_COUNTRY_NAME AS account_country,
  TRY_CAST(SUPER_ACCOUNT_ID AS INTEGER) AS super_account_id, SUPER_ACCOUNT_SIS_ID AS super_account_sis_id,
  SUPER_ACCOUNT_CUSTOMER_ID AS super_account_customer_id, SUPER_ACCOUNT_NAME AS super_account_name,
  SUPER_ACCOUNT_SECTOR AS super_account_sector, SUPER_ACCOUNT_COUNTRY AS super_account_country,
  TRY_CAST(PARENT_SUPER_ACCOUNT_ID AS INTEGER) AS parent_super_account_id,
  PARENT_SUPER_ACCOUNT_SIS_ID AS parent_super_account_sis_id, PARENT_SA_CUSTOMER_ID AS parent_sa_customer_id,
  PARENT_SUPER_ACCOUNT_NAME AS parent_super_account_name, PARENT_SUPER_ACCOUNT_SECTOR AS parent_super_account_sector,
  PARENT_SUPER_ACCOUNT_COUNTRY AS parent_super_account_country,
  TRY_CAST(PRODUCT_ID AS INTEGER) AS product_id, PRODUCT_NAME AS product_name, SITE_NAME AS site_name,
  TRY_CAST(PLATFORM_ID AS INTEGER) AS platform_id, replace(PLATFORM_NAME, ' ', '') AS platform_name,
  SITE_PRIMARY_FLAG AS site_primary_flag, PLATFORM_PRIMARY_FLAG AS platform_primary_flag
FROM account_platforms
WHERE ACCOUNT_TYPE = 'Customer'
