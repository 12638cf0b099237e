SELECT * REPLACE (lower(trim(_name, ' ')) AS _name) FROM badges
