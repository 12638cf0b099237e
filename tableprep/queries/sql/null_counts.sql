SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM badges
