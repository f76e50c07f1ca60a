SELECT CAST(strftime(attended_on, '%Y%m%d') AS INTEGER) AS date_key, class_id,
       CAST(count(DISTINCT student_id) AS BIGINT) AS students_attended
FROM class_attendance GROUP BY 1, 2
