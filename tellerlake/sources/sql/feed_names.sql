SELECT unnest(['customers', 'accounts', 'account_customer', 'customer_customer', 'transactions']) AS feed
