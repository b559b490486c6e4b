-- One row per distinct file_id and payload.
SELECT DISTINCT file_id, employee_id, full_name, email, dept_code, hire_date, salary, manager_id, notes FROM staff_rows
