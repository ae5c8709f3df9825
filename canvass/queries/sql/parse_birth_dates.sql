WITH readings AS (
    SELECT
        mortgage_id,
        regexp_extract(dob, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS dashed,
        string_split(regexp_extract(dob, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) *$', 1), '/') AS part,
        [
            found FOR found IN [
                try_cast(dashed AS DATE),
                try_cast(part[3] || '-' || part[1] || '-' || part[2] AS DATE),
                try_cast(part[3] || '-' || part[2] || '-' || part[1] AS DATE)
            ] IF year(found) >= 1
        ] AS dates
    FROM mortgage
)
SELECT
    mortgage_id,
    dates[1] AS birth_date,
    (2021 - year(birth_date) - (month(birth_date) > 6)::INT)::INT AS age,
    coalesce(dates[1] <> dates[2], false) AS ambiguous
FROM readings
