SELECT badge_year, count(*) AS n FROM awards GROUP BY badge_year
