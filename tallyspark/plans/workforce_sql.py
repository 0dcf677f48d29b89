"""Reference SQL (DuckDB dialect) for the workforce reports, over views named after the tables."""

_STAFF = """(SELECT e.*, CAST(floor(date_diff('day', birth_date, coalesce(last_date, a.m)) / 365) AS INTEGER) AS age,
                    CAST(floor(date_diff('day', hire_date, coalesce(last_date, a.m)) / 365) AS INTEGER) AS tenure
             FROM (SELECT DISTINCT * FROM employees) e, (SELECT max(last_date) AS m FROM employees) a)"""
_TITLES = "(SELECT code AS emp_title_id, label AS title FROM hr_codes WHERE kind = 'title')"
_DEPTS = "(SELECT code AS dept_no, label AS dept_name FROM hr_codes WHERE kind = 'department')"
_MEMBERS = """(SELECT CAST(trim(emp_no) AS BIGINT) AS emp_no, dept_no FROM dept_emp
               WHERE regexp_full_match(trim(emp_no), '[+-]?[0-9]+'))"""
_STAFF_TITLED = f"(SELECT * FROM {_STAFF} JOIN {_TITLES} USING (emp_title_id))"
_STAFF_DEPT = f"""(SELECT s.*, d.dept_no, dn.dept_name, t.title FROM {_STAFF} s JOIN {_MEMBERS} d USING (emp_no)
                  JOIN {_DEPTS} dn USING (dept_no) LEFT JOIN {_TITLES} t USING (emp_title_id))"""

FINAL_DATA_SQL = f"""
WITH j AS (SELECT e.emp_no, e.emp_title_id, t.title, d.dept_no, dn.dept_name, e.birth_date, e.first_name, e.last_name,
                  e.sex, e.hire_date, e.no_of_projects, e.last_performance_rating, e."left", e.last_date, e.salary
           FROM employees e JOIN {_MEMBERS} d USING (emp_no) JOIN {_TITLES} t USING (emp_title_id)
           JOIN {_DEPTS} dn USING (dept_no)),
     a AS (SELECT max(last_date) AS m FROM j)
SELECT j.*, CAST(floor(date_diff('day', birth_date, coalesce(last_date, a.m)) / 365) AS INTEGER) AS age,
       CAST(floor(date_diff('day', hire_date, coalesce(last_date, a.m)) / 365) AS INTEGER) AS tenure
FROM j, a
"""

SEX_RATIO_BY_TITLE_SQL = f"""
SELECT title, count(*) FILTER (WHERE upper(trim(sex)) = 'M') AS males, count(*) FILTER (WHERE upper(trim(sex)) = 'F') AS females,
       count(*) FILTER (WHERE upper(trim(sex)) = 'M')::DOUBLE / nullif(count(*) FILTER (WHERE upper(trim(sex)) = 'F'), 0) AS ratio,
       CAST(round(CAST(count(*) FILTER (WHERE upper(trim(sex)) = 'M') AS DECIMAL(20,0))
                  / nullif(CAST(count(*) FILTER (WHERE upper(trim(sex)) = 'F') AS DECIMAL(20,0)), 0), 2) AS DECIMAL(10,2)) AS ratio_2dp
FROM {_STAFF_TITLED} GROUP BY title
"""

SEX_RATIO_BY_DEPT_SQL = f"""
SELECT dept_name, count(*) FILTER (WHERE upper(trim(sex)) = 'M') AS males, count(*) FILTER (WHERE upper(trim(sex)) = 'F') AS females,
       count(*) FILTER (WHERE upper(trim(sex)) = 'M')::DOUBLE / nullif(count(*) FILTER (WHERE upper(trim(sex)) = 'F'), 0) AS ratio
FROM {_STAFF_DEPT} GROUP BY dept_name
UNION ALL
SELECT 'All', count(*) FILTER (WHERE upper(trim(sex)) = 'M'), count(*) FILTER (WHERE upper(trim(sex)) = 'F'),
       count(*) FILTER (WHERE upper(trim(sex)) = 'M')::DOUBLE / nullif(count(*) FILTER (WHERE upper(trim(sex)) = 'F'), 0)
FROM {_STAFF}
"""

SEX_SUMMARY_SQL = f"""
SELECT upper(trim(sex)) AS sex, count(*) AS staff, 100.0 * count(*) / sum(count(*)) OVER () AS pct, avg(salary)::DOUBLE AS avg_salary
FROM {_STAFF} GROUP BY 1
"""

TENURE_DISTRIBUTION_SQL = f"""
SELECT tenure, count(*) AS employees, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM {_STAFF} GROUP BY 1
"""

RATING_SHARE_SQL = f"""
WITH k AS (SELECT 'all' AS kind, last_performance_rating AS rating FROM {_STAFF}
           UNION ALL SELECT CASE WHEN "left" THEN 'left' ELSE 'stayed' END, last_performance_rating FROM {_STAFF})
SELECT kind, rating, count(*) AS employees, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY kind) AS pct FROM k GROUP BY 1, 2
"""

SALARY_QUARTILE_SQL = f"""
SELECT emp_no, salary, CAST(ntile(4) OVER (ORDER BY salary DESC, emp_no) AS INTEGER) AS tile FROM {_STAFF}
"""

SALARY_BY_TITLE_SQL = f"""
WITH p AS (SELECT title, count(*) AS employees, avg(salary)::DOUBLE AS avg_salary FROM {_STAFF_TITLED} GROUP BY 1)
SELECT title, employees, avg_salary, avg_salary > avg(avg_salary) OVER () AS above_avg FROM p
"""

AGE_BY_GROUP_SQL = f"""
SELECT 'title' AS kind, title AS name, count(*) AS rows, avg(age)::DOUBLE AS avg_age FROM {_STAFF_TITLED} GROUP BY 2
UNION ALL
SELECT 'department', dept_name, count(*), avg(age)::DOUBLE FROM {_STAFF_DEPT} GROUP BY 2
"""

LEAVER_SALARY_BY_EXPERIENCE_SQL = f"""
SELECT title, tenure, count(*) AS leavers, avg(salary)::DOUBLE AS avg_salary FROM {_STAFF_TITLED} WHERE "left" GROUP BY 1, 2
"""

DEPARTMENT_STAFFING_SQL = f"""
SELECT dept_name, count(*) AS rows, count(DISTINCT emp_no) AS employees,
       count(DISTINCT CASE WHEN title = 'Manager' THEN emp_no END) AS managers,
       CAST(floor(count(DISTINCT emp_no) / nullif(count(DISTINCT CASE WHEN title = 'Manager' THEN emp_no END), 0)) AS BIGINT) AS per_manager,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_STAFF_DEPT} GROUP BY 1
"""

WORKFORCE_KPIS_SQL = f"""
WITH s AS (SELECT s.*, t.title FROM {_STAFF} s LEFT JOIN {_TITLES} t USING (emp_title_id))
SELECT count(*) AS employees, count(*) FILTER (WHERE NOT "left") AS active, count(*) FILTER (WHERE "left") AS leavers,
       100.0 * count(*) FILTER (WHERE "left") / count(*) AS attrition_pct, avg(age)::DOUBLE AS avg_age,
       avg(tenure)::DOUBLE AS avg_tenure, avg(salary)::DOUBLE AS avg_salary, min(salary) AS min_salary,
       max(salary) AS max_salary, count(*) FILTER (WHERE title = 'Manager') AS managers,
       count(*)::DOUBLE / nullif(count(*) FILTER (WHERE title = 'Manager'), 0) AS per_manager,
       count(*) FILTER (WHERE title = 'Manager')::DOUBLE / (SELECT count(DISTINCT dept_no) FROM dept_emp) AS managers_per_dept
FROM s
"""

HIRING_CALENDAR_SQL = f"""
WITH m AS (SELECT g.period, monthname(make_date(2000, g.period, 1)) AS label,
                  (SELECT count(*) FROM {_STAFF} s WHERE month(s.hire_date) = g.period) AS hires
           FROM (SELECT CAST(range AS INTEGER) AS period FROM range(1, 13)) g),
     b AS (SELECT min(year(hire_date)) AS lo, max(year(hire_date)) AS hi FROM {_STAFF}),
     y AS (SELECT g.period, CAST(NULL AS VARCHAR) AS label,
                  (SELECT count(*) FROM {_STAFF} s WHERE year(s.hire_date) = g.period) AS hires
           FROM (SELECT CAST(range AS INTEGER) AS period FROM b, range(b.lo, b.hi + 1)) g)
SELECT 'month' AS kind, period, label, hires, CAST(row_number() OVER (ORDER BY hires DESC, period) AS INTEGER) AS rank FROM m
UNION ALL
SELECT 'year', period, label, hires, CAST(row_number() OVER (ORDER BY hires DESC, period) AS INTEGER) FROM y
"""

HIRES_VS_LEAVES_SQL = f"""
WITH h AS (SELECT year(hire_date) AS year, count(*) AS hires FROM {_STAFF} GROUP BY 1),
     l AS (SELECT year(last_date) AS year, count(*) AS leavers FROM {_STAFF} WHERE "left" AND last_date IS NOT NULL GROUP BY 1)
SELECT CAST(coalesce(h.year, l.year) AS INTEGER) AS year, coalesce(hires, 0) AS hires, coalesce(leavers, 0) AS leavers,
       coalesce(hires, 0) / 12.0 AS avg_monthly_hires
FROM h FULL OUTER JOIN l ON h.year = l.year
"""

SALARY_BOX_BY_TITLE_SQL = f"""
WITH q AS (SELECT title, count(*) AS n, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.5) AS median,
                  quantile_cont(salary, 0.75) AS q3 FROM {_STAFF_TITLED} GROUP BY 1),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.title, f.n, f.q1, f.median, f.q3, min(s.salary) FILTER (WHERE s.salary >= f.lo) AS lower,
       max(s.salary) FILTER (WHERE s.salary <= f.hi) AS upper,
       count(*) FILTER (WHERE s.salary < f.lo OR s.salary > f.hi) AS outliers
FROM f JOIN {_STAFF_TITLED} s USING (title) GROUP BY f.title, f.n, f.q1, f.median, f.q3
"""

SALARY_BOX_BY_DEPT_SQL = f"""
WITH r AS {_STAFF_DEPT},
     q AS (SELECT dept_name, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM r GROUP BY 1)
SELECT r.dept_name, r.emp_no, r.salary, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM r JOIN q USING (dept_name)
WHERE r.salary < q1 - 1.5 * (q3 - q1) OR r.salary > q3 + 1.5 * (q3 - q1)
"""

AGE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM {_STAFF}),
     g AS (SELECT CAST(range AS INTEGER) AS bin, lo + (range - 1) * ((hi - lo) / 10.0) AS blo, lo + range * ((hi - lo) / 10.0) AS bhi, lo, hi
           FROM b, range(1, 11))
SELECT g.bin, g.blo AS lo, g.bhi AS hi,
       (SELECT count(*) FROM {_STAFF} s WHERE CASE WHEN g.lo = g.hi THEN g.bin = 1
                                                  ELSE s.age >= g.blo AND (s.age < g.bhi OR g.bin = 10) END) AS employees
FROM g
"""

MANAGER_ROSTER_SQL = f"""
WITH m AS (SELECT * FROM {_STAFF_DEPT} WHERE title = 'Manager')
SELECT CAST(emp_no AS VARCHAR) || ' - ' || dept_name AS label, emp_no, dept_name, salary, last_performance_rating AS rating,
       CAST(CASE last_performance_rating WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'S' THEN 4 WHEN 'PIP' THEN 5 END AS INTEGER) AS rating_order,
       count(*) OVER (PARTITION BY last_performance_rating) AS rating_count
FROM m
"""

SALARY_BY_TENURE_RATING_SQL = f"""
SELECT 'tenure' AS kind, CAST(tenure AS VARCHAR) AS value, count(*) AS staff, avg(salary)::DOUBLE AS avg_salary FROM {_STAFF} GROUP BY 2
UNION ALL
SELECT 'rating', last_performance_rating, count(*), avg(salary)::DOUBLE FROM {_STAFF} GROUP BY 2
"""

PROJECT_LOAD_SQL = f"""
SELECT 'count' AS kind, no_of_projects, CAST(NULL AS BIGINT) AS emp_no, count(*) AS staff FROM {_STAFF} GROUP BY 2
UNION ALL
SELECT 'top', no_of_projects, emp_no, 1 FROM {_STAFF} WHERE no_of_projects = (SELECT max(no_of_projects) FROM employees)
"""

TOP_SALARY_ROWS_SQL = """
SELECT emp_no, first_name, last_name, salary FROM employees WHERE salary = (SELECT max(salary) FROM employees)
"""

LAST_NAME_FREQUENCY_SQL = f"""
SELECT last_name, count(*) AS staff, CAST(row_number() OVER (ORDER BY count(*) DESC, last_name) AS INTEGER) AS rank
FROM {_STAFF} GROUP BY 1
"""

DASHBOARD_KPIS_SQL = f"""
SELECT count(DISTINCT emp_no) AS staff, avg(age)::DOUBLE AS avg_age, avg(salary)::DOUBLE AS avg_salary,
       100.0 * count(*) FILTER (WHERE "left") / nullif(count(*), 0) AS left_pct
FROM {_STAFF_DEPT}
"""

DEPARTMENT_MEMBERS_SQL = f"""
SELECT emp_no, first_name, last_name, title, dept_name, salary FROM {_STAFF_DEPT}
WHERE lower(trim(dept_name)) IN ('sales', 'development')
"""

DATA_CHECKS_SQL = """
SELECT 'repeated_employee' AS "check", emp_no, CAST(NULL AS VARCHAR) AS detail, count(*) AS count
FROM employees GROUP BY emp_no HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'left_before_hire', emp_no, NULL, 1 FROM employees WHERE last_date < hire_date
UNION ALL
SELECT 'bad_emp_no', NULL, emp_no, count(*) FROM dept_emp WHERE NOT regexp_full_match(trim(emp_no), '[+-]?[0-9]+') GROUP BY emp_no
UNION ALL
SELECT 'unknown_employee', CAST(trim(emp_no) AS BIGINT), NULL, count(*) FROM dept_emp
WHERE regexp_full_match(trim(emp_no), '[+-]?[0-9]+') AND CAST(trim(emp_no) AS BIGINT) NOT IN (SELECT emp_no FROM employees)
GROUP BY 2
"""

HEADCOUNT_BY_TITLE_SQL = f"""
SELECT title, count(*) AS staff, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM {_STAFF_TITLED} GROUP BY 1
"""

SALARY_BY_DEPT_SQL = f"""
SELECT dept_name, count(*) AS rows, avg(salary)::DOUBLE AS avg_salary, max(salary) AS max_salary FROM {_STAFF_DEPT} GROUP BY 1
"""

MANAGER_SALARY_BY_DEPT_SQL = f"""
SELECT dept_name, count(DISTINCT emp_no) AS managers, avg(salary)::DOUBLE AS avg_salary FROM {_STAFF_DEPT}
WHERE title = 'Manager' GROUP BY 1
"""

PEAK_HIRE_MONTHS_SQL = f"""
WITH p AS (SELECT CAST(year(hire_date) AS INTEGER) AS year, CAST(month(hire_date) AS INTEGER) AS month, count(*) AS hires
           FROM {_STAFF} GROUP BY 1, 2)
SELECT year, month, hires, CAST(row_number() OVER (ORDER BY hires DESC, year, month) AS INTEGER) AS rank FROM p
"""

EMPLOYEES_PER_MANAGER_BY_DEPT_SQL = f"""
SELECT dept_name, count(*) FILTER (WHERE title = 'Manager') AS managers,
       count(*) FILTER (WHERE title IS DISTINCT FROM 'Manager') AS employees,
       CAST(floor(count(*) FILTER (WHERE title IS DISTINCT FROM 'Manager')
                  / nullif(count(*) FILTER (WHERE title = 'Manager'), 0)) AS BIGINT) AS per_manager
FROM {_STAFF_DEPT} GROUP BY 1
"""

SALARY_BY_TITLE_ROWS_SQL = f"""
SELECT title, count(*) AS rows, avg(salary)::DOUBLE AS avg_salary FROM ({FINAL_DATA_SQL}) GROUP BY title
"""

HEADCOUNT_BY_FIRST_DEPARTMENT_SQL = f"""
WITH one AS (SELECT emp_no, arg_min(dept_name, dept_no) AS dept_name FROM {_STAFF_DEPT} GROUP BY emp_no)
SELECT dept_name, count(*) AS staff, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM one GROUP BY 1
"""

EMPLOYEE_LIST_SQL = f"""
WITH m AS (SELECT DISTINCT emp_no, dept_no, dept_name FROM {_MEMBERS} JOIN {_DEPTS} USING (dept_no))
SELECT e.emp_no, first_name, last_name, sex, hire_date, salary, title, dept_no, dept_name
FROM (SELECT DISTINCT * FROM employees) e LEFT JOIN {_TITLES} USING (emp_title_id) LEFT JOIN m ON e.emp_no = m.emp_no
"""

AVG_MONTHLY_HIRES_SQL = """
SELECT count(*) AS hires, count(DISTINCT date_trunc('month', hire_date)) AS months,
       count(*)::DOUBLE / nullif(count(DISTINCT date_trunc('month', hire_date)), 0) AS avg_monthly_hires
FROM (SELECT DISTINCT * FROM employees)
"""

RETENTION_CURVE_SQL = f"""
WITH s AS (SELECT t.title, s.tenure, s."left" AS gone FROM {_STAFF} s LEFT JOIN {_TITLES} t USING (emp_title_id) WHERE s.tenure >= 0),
     g AS (SELECT title, false AS everyone, tenure, gone FROM s WHERE title IS NOT NULL UNION ALL SELECT NULL, true, tenure, gone FROM s),
     y AS (SELECT title, everyone, unnest(range(0, max(tenure) + 1)) AS year FROM g GROUP BY 1, 2),
     r AS (SELECT y.title, y.everyone, y.year, count(*) AS at_risk, count(*) FILTER (WHERE gone AND tenure = y.year) AS leavers
           FROM y JOIN g ON y.everyone = g.everyone AND y.title IS NOT DISTINCT FROM g.title AND g.tenure >= y.year GROUP BY 1, 2, 3)
SELECT title, CAST(year AS INTEGER), at_risk, leavers,
       (SELECT product(1 - b.leavers / b.at_risk) FROM r b WHERE b.everyone = r.everyone AND b.title IS NOT DISTINCT FROM r.title AND b.year <= r.year)
FROM r
"""

HEADCOUNT_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM employees WHERE NOT "left" OR last_date >= hire_date),
     g AS (SELECT DISTINCT e.emp_no, dept_no, dept_name, hire_date, CASE WHEN "left" THEN last_date END AS gone
           FROM e JOIN {_MEMBERS} USING (emp_no) JOIN {_DEPTS} USING (dept_no)
           UNION ALL SELECT emp_no, NULL, NULL, hire_date, CASE WHEN "left" THEN last_date END FROM e),
     m AS (SELECT unnest(generate_series(date_trunc('month', min(hire_date)), date_trunc('month', greatest(max(hire_date), max(gone))), INTERVAL 1 MONTH))::DATE AS month FROM g)
SELECT dept_no, dept_name, month, count(*) FILTER (date_trunc('month', hire_date) = month) AS hires, count(*) FILTER (date_trunc('month', gone) = month) AS leavers,
       count(*) FILTER (hire_date < month + INTERVAL 1 MONTH) - count(*) FILTER (gone < month + INTERVAL 1 MONTH) AS headcount
FROM g, m GROUP BY 1, 2, 3
"""
