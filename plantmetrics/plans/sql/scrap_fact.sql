SELECT * FROM scrap_fact
