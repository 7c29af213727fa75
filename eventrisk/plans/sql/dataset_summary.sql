SELECT count(*) AS rows, 23 AS columns, min(date) AS first_date, max(date) AS last_date, count(DISTINCT case_id) AS cases FROM labeled_days
