SELECT row_number() OVER (
    ORDER BY _id NULLS LAST, _userid NULLS LAST, _name NULLS LAST, _date NULLS LAST,
        _class NULLS LAST, _tagbased NULLS LAST
)::INTEGER AS place, *
FROM badges QUALIFY place <= 10
