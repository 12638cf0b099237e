SELECT * FROM badges WHERE _userid < 0
