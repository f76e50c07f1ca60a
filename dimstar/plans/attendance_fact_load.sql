SELECT CAST(strftime(attended_on, '%Y%m%d') AS INTEGER) AS date_key, student_id, class_id,
       arg_min_null(teacher_id, (scanned_at, scan_id)) AS teacher_id
FROM class_attendance GROUP BY attended_on, student_id, class_id
