SELECT _tagbased, count(*) AS n FROM badges GROUP BY _tagbased
