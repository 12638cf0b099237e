SELECT *, year(_date)::INTEGER AS badge_year FROM badges
