-- Which statuses are emergencies.
SELECT emergency, count(*) AS n_reports, coalesce(emergency <> 'none', false) AS is_emergency
FROM observations
GROUP BY emergency
