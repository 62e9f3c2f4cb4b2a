SELECT * FROM txn_fact
