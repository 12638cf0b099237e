SELECT * FROM badges WHERE _class NOT IN (1, 2, 3)
