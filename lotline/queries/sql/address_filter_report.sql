SELECT gid, verdict FROM judged_addresses
