SELECT count(*) AS distinct_values FROM (SELECT DISTINCT _name FROM badges)
