SELECT
    line_id, file_id, status,
    cells['full_name'] AS full_name,
    cells['dob'] AS dob,
    cells['town'] AS town,
    cells['salary_band'] AS salary_band,
    cells['years_with_employer']::INT AS years_with_employer,
    cells['months_with_employer']::INT AS months_with_employer,
    cells['hours_per_week']::INT AS hours_per_week,
    cells['demographic_characteristic']::INT AS demographic_characteristic,
    cells['capital_gain']::DOUBLE AS capital_gain,
    cells['capital_loss']::DOUBLE AS capital_loss,
    cells['sex'] AS sex,
    cells['religion'] AS religion,
    cells['race'] AS race,
    cells['native_country'] AS native_country,
    cells['workclass'] AS workclass,
    cells['relationship'] AS relationship
FROM delivered_lines
WHERE feed = 'mortgage' AND status <> 'blank'
