SELECT _class, count(*) AS n FROM badges GROUP BY _class
