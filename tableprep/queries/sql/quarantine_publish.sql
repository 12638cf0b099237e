SELECT if(reasons = '', 'stored', 'quarantine') AS destination, reasons, badge_year, count(*) AS n
FROM (
    SELECT badge_year, concat_ws(',',
        if(null_date, 'null_date', NULL), if(null_user, 'null_user', NULL),
        if(null_name, 'null_name', NULL), if(invalid_class, 'invalid_class', NULL),
        if(negative_user, 'negative_user', NULL), if(placeholder_name, 'placeholder_name', NULL)
    ) AS reasons
    FROM awards
)
GROUP BY reasons, badge_year
