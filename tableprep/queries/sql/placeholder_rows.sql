SELECT _id, _userid, _name, _date, _class, _tagbased FROM awards WHERE placeholder_name
