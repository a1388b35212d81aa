SELECT * FROM downtime_fact
