SELECT DISTINCT _tagbased FROM badges
