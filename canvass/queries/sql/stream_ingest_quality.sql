SELECT
    file_id, feed, count(*) AS line_count,
    count(*) FILTER (status = 'blank') AS blank_lines,
    count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines
FROM delivered_lines
GROUP BY ALL
