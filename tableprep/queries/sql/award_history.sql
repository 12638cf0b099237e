SELECT * FROM version_periods
