-- Hire dates rewritten from dd-MM-yy (years 2000-2099) to MM-dd-yyyy text; unreadable ones null.
SELECT file_id, employee_id, hire_date AS hire_date_raw,
       CASE WHEN regexp_matches(hire_date, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$')
            THEN strftime(try_strptime('20' || substr(hire_date, 7, 2) || '-' || substr(hire_date, 4, 2) || '-' || substr(hire_date, 1, 2), '%Y-%m-%d'), '%m-%d-%Y')
       END AS hire_date
FROM staff_rows
