SELECT item AS file_id, _id, _userid, _name, _date, _class, _tagbased
FROM xml_records WHERE source = 'badge_xml_files'
