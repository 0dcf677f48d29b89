"""Workforce reports against their reference SQL, plus the CSV round trip of the joined file."""

from __future__ import annotations

import os

import pytest

from tallyspark.plans import workforce as W
from tallyspark.plans import workforce_sql as Q
from tallyspark.sources.csv_records import records
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (W.final_data, Q.FINAL_DATA_SQL),
    (W.sex_ratio_by_title, Q.SEX_RATIO_BY_TITLE_SQL),
    (W.sex_ratio_by_dept, Q.SEX_RATIO_BY_DEPT_SQL),
    (W.sex_summary, Q.SEX_SUMMARY_SQL),
    (W.tenure_distribution, Q.TENURE_DISTRIBUTION_SQL),
    (W.rating_share, Q.RATING_SHARE_SQL),
    (W.salary_quartile, Q.SALARY_QUARTILE_SQL),
    (W.salary_by_title, Q.SALARY_BY_TITLE_SQL),
    (W.age_by_group, Q.AGE_BY_GROUP_SQL),
    (W.leaver_salary_by_experience, Q.LEAVER_SALARY_BY_EXPERIENCE_SQL),
    (W.department_staffing, Q.DEPARTMENT_STAFFING_SQL),
    (W.workforce_kpis, Q.WORKFORCE_KPIS_SQL),
    (W.hiring_calendar, Q.HIRING_CALENDAR_SQL),
    (W.hires_vs_leaves, Q.HIRES_VS_LEAVES_SQL),
    (W.salary_box_by_title, Q.SALARY_BOX_BY_TITLE_SQL),
    (W.salary_box_by_dept, Q.SALARY_BOX_BY_DEPT_SQL),
    (W.age_histogram, Q.AGE_HISTOGRAM_SQL),
    (W.manager_roster, Q.MANAGER_ROSTER_SQL),
    (W.salary_by_tenure_rating, Q.SALARY_BY_TENURE_RATING_SQL),
    (W.project_load, Q.PROJECT_LOAD_SQL),
    (W.top_salary_rows, Q.TOP_SALARY_ROWS_SQL),
    (W.last_name_frequency, Q.LAST_NAME_FREQUENCY_SQL),
    (W.dashboard_kpis, Q.DASHBOARD_KPIS_SQL),
    (W.department_members, Q.DEPARTMENT_MEMBERS_SQL),
    (W.data_checks, Q.DATA_CHECKS_SQL),
    (W.headcount_by_title, Q.HEADCOUNT_BY_TITLE_SQL),
    (W.salary_by_dept, Q.SALARY_BY_DEPT_SQL),
    (W.salary_by_title_rows, Q.SALARY_BY_TITLE_ROWS_SQL),
    (W.headcount_by_first_department, Q.HEADCOUNT_BY_FIRST_DEPARTMENT_SQL),
    (W.manager_salary_by_dept, Q.MANAGER_SALARY_BY_DEPT_SQL),
    (W.peak_hire_months, Q.PEAK_HIRE_MONTHS_SQL),
    (W.employees_per_manager_by_dept, Q.EMPLOYEES_PER_MANAGER_BY_DEPT_SQL),
    (W.employee_list, Q.EMPLOYEE_LIST_SQL),
    (W.avg_monthly_hires, Q.AVG_MONTHLY_HIRES_SQL),
    (W.retention_curve, Q.RETENTION_CURVE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fn(spark, base)), duck_rows(base, sql))


def test_dashboard_facets(spark, small):
    got = W.dashboard_kpis(spark, small, dept_name="Sales", sex="M").collect()[0]
    sql = Q.DASHBOARD_KPIS_SQL.replace("FROM (SELECT s.*", "FROM (SELECT s.*", 1) + " WHERE dept_name = 'Sales' AND sex = 'M'"
    want = duck_rows(small, sql)[0]
    assert_same_rows([tuple(got)], [want])
    nothing = W.dashboard_kpis(spark, small, dept_name="No Such Department").collect()[0]
    assert nothing["staff"] == 0 and nothing["avg_age"] is None and nothing["left_pct"] is None


def test_first_department_facets_filter_before_the_pick(spark, small):
    got = spark_rows(W.headcount_by_first_department(spark, small, sex="F"))
    sql = f"""
WITH one AS (SELECT emp_no, arg_min(dept_name, dept_no) AS dept_name FROM {Q._STAFF_DEPT} WHERE sex = 'F' GROUP BY emp_no)
SELECT dept_name, count(*) AS staff, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM one GROUP BY 1
"""
    assert_same_rows(got, duck_rows(small, sql))


def test_csv_round_trip_and_bad_lines(spark, odd, scratch):
    out = os.path.join(scratch, "final")
    as_of = W.run_final_data(spark, odd, out)
    assert as_of is not None
    rows, bad = W.reload_final_csv(spark, out)
    assert bad.count() == 0
    written = spark_rows(rows)
    assert_same_rows(written, spark_rows(W.final_data(spark, odd)))
    # Hand-made malformed lines appended to the folder: a short line, a non-integer salary and
    # an unreadable date (the last one is kept with a NULL date).
    header = open([os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv")][0]).readline()
    extra = os.path.join(out, "zz-appended.csv")
    with open(extra, "w") as fh:
        fh.write(header)
        fh.write("1,T100,Analyst\n")
        fh.write("2,T100,Analyst,d001,Sales,1970-01-01,A,B,M,1990-01-01,3,A,false,,lots,50,20\n")
        fh.write("3,T100,Analyst,d001,Sales,1970-13-01,A,B,M,1990-01-01,3,A,false,,100,50,20\n")
        # An open quote, good rows after it, a text with a line break and quotes, and another open quote.
        fh.write('4,T100,Analyst,d001,Sales,1970-01-01,"A,B,M,1990-01-01,3,A,false,,100,50,20\n')
        fh.write("5,T100,Analyst,d001,Sales,1970-01-01,A,B,M,1990-01-01,3,A,false,,100,50,20\n" * 3)
        fh.write('6,T100,Analyst,d001,Sales,1970-01-01,"A\nthe ""1st""",O"B,M,1990-01-01,3,A,false,,100,50,20\n')
        fh.write('7,T100,Analyst,d001,Sales,1970-01-01,A,"B,M,1990-01-01,3,A,false,,100,50,20\n')
        fh.write("8,T100,Analyst,d001,Sales,1970-01-01,A,B,M,1990-01-01,3,A,false,,100,50,20")
    rows2, bad2 = W.reload_final_csv(spark, out)
    lines = sorted(r["line"] for r in bad2.collect())
    assert [line[0] for line in lines] == ["1", "2", "4", "7"] and "lots" in lines[1]
    kept = rows2.where("emp_no = 3").collect()
    assert len(kept) == 1 and kept[0]["birth_date"] is None
    more = rows2.where("emp_no between 4 and 8").orderBy("emp_no").collect()
    assert [r["emp_no"] for r in more] == [5, 5, 5, 6, 8] and (more[3]["first_name"], more[3]["last_name"]) == ('A\nthe "1st"', 'O"B')
    assert rows2.count() == len(written) + 6


def test_open_quotes_that_seem_to_close_each_other():
    """Two open quotes never make one record of the good lines between them."""
    good = "\n".join(f"{k},x,y" for k in range(50))
    text = f'a,b,c\n"1,x,y\n{good}\n2,x",y\n3,"x\n\nz",y\r\n4,,""'
    found = list(records(text, ["a", "b", "c"]))
    assert [line for values, line in found if values is None] == ['"1,x,y'] and len(found) == 54
    assert [values for values, _ in found[-3:]] == [["2", 'x"', "y"], ["3", "x\n\nz", "y"], ["4", None, ""]]


def test_missing_columns_rejected(spark, scratch):
    path = os.path.join(scratch, "short")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as fh:
        fh.write("emp_no,salary\n1,2\n")
    with pytest.raises(W.MissingColumns, match="dept_name"):
        W.reload_final_csv(spark, path)


def test_approx_quartiles_near_exact(spark, small):
    got = {r["dept_name"]: r for r in W.salary_quantiles_approx(spark, small).collect()}
    rows = duck_rows(small, f"SELECT dept_name, list(salary ORDER BY salary) FROM ({Q.FINAL_DATA_SQL}) GROUP BY 1")
    for dept, values in rows:
        n = len(values)
        for col, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            v = got[dept][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_employee_list_filters(spark, small):
    """Filters keep exactly the rows of the full list that meet them, without regard to case."""
    every = spark_rows(W.employee_list(spark, small))
    one = next(r for r in every if r[6] and r[8])
    got = spark_rows(W.employee_list(spark, small, hire_year=one[4].year, first_name=f" {one[1].upper()} ", last_name_prefix=one[2][:2].lower(),
                                     title=one[6].lower(), departments_in=[one[8].upper(), "none such"]))
    low = lambda s: (s or "").strip().lower()
    want = [r for r in every if r[4].year == one[4].year and low(r[1]) == low(one[1]) and low(r[2]).startswith(low(one[2])[:2])
            and low(r[6]) == low(one[6]) and low(r[8]) == low(one[8])]
    assert one in got and sorted(map(str, got)) == sorted(map(str, want))
    assert spark_rows(W.employee_list(spark, small, last_name_prefix="%")) == []


def test_text_survives_the_csv_file(spark, small, scratch, monkeypatch):
    """Made-up names with padding, line breaks, quotes, backslashes and no letters at all come back as they were."""
    from pyspark.sql import functions as F

    odd = ["  padded ", "two\nlines", 'a "quoted" one', "back\\slash\\", "", None, "comma, here", 'ends with "']
    real = W.final_data(spark, small)
    rows = real.withColumn("last_name", F.array(*[F.lit(x) for x in odd])[F.abs(F.xxhash64("emp_no", "dept_no")) % len(odd)])
    monkeypatch.setattr(W, "final_data", lambda *_: rows)
    as_of = W.run_final_data(spark, small, f"{scratch}/final")
    good, bad = W.reload_final_csv(spark, f"{scratch}/final")
    assert as_of == str(rows.agg(F.max("last_date")).first()[0]) and bad.count() == 0
    assert sorted(map(str, good.collect())) == sorted(map(str, rows.collect()))
