SELECT * FROM judged_addresses WHERE verdict = 'kept'
