"""Workforce extract: the joined employee file, its CSV round trip, and the HR reports.

Two bases feed the reports:

* **staff** -- the distinct ``employees`` rows (an employee repeated in the extract counts once),
  with age and tenure in whole years up to ``as_of`` (the latest ``last_date`` in the extract,
  standing in for "today" for staff still employed);
* **staff rows by department** -- staff joined to ``dept_emp`` (employee numbers arrive as text,
  sometimes padded, and are read strictly as integers) and to the department names; an employee
  in two departments gives two rows.

Title and department names come from ``hr_codes``, a small fixed table that Spark broadcasts by
its measured size.  Whole years are floor(days / 365), floor toward minus infinity, so a leave date
before the hire date gives a negative tenure rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.calendar import month_index, month_start, whole_years
from tallyspark.functions.numeric import equal_width_bin, exact_ratio_rounded, pct, ratio
from tallyspark.functions.text import norm_lower, norm_upper, strict_bigint
from tallyspark.operators.pick import first_per_key
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.operators.rank import ntile, row_number
from tallyspark.sources.csv_records import read_records
from tallyspark.sources.tables import read

MANAGER_TITLE = "Manager"
# Performance ratings in the order managers are listed.
RATING_ORDER = ("A", "B", "C", "S", "PIP")

FINAL_COLUMNS = ["emp_no", "emp_title_id", "title", "dept_no", "dept_name", "birth_date", "first_name", "last_name",
                 "sex", "hire_date", "no_of_projects", "last_performance_rating", "left", "last_date", "salary",
                 "age", "tenure"]

FINAL_SCHEMA = T.StructType([
    T.StructField("emp_no", T.LongType()), T.StructField("emp_title_id", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("dept_no", T.StringType()),
    T.StructField("dept_name", T.StringType()), T.StructField("birth_date", T.DateType()),
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("hire_date", T.DateType()),
    T.StructField("no_of_projects", T.IntegerType()), T.StructField("last_performance_rating", T.StringType()),
    T.StructField("left", T.BooleanType()), T.StructField("last_date", T.DateType()),
    T.StructField("salary", T.IntegerType()), T.StructField("age", T.IntegerType()),
    T.StructField("tenure", T.IntegerType())])


#: How text survives the CSV file: quotes doubled, spaces and line breaks kept, NULL empty and empty text quoted.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Rows of one CSV file, which is read by one task.
CSV_FILE_ROWS = 500_000


# ---------------------------------------------------------------------------------------------
# Bases
# ---------------------------------------------------------------------------------------------

def titles(spark: SparkSession, base: str) -> DataFrame:
    """Title code -> title name from the code table."""
    hc = read(spark, base, "hr_codes", "code", "label", "kind")
    return hc.where(F.col("kind") == "title").select(F.col("code").alias("emp_title_id"), F.col("label").alias("title"))


def departments(spark: SparkSession, base: str) -> DataFrame:
    """Department code -> department name from the code table."""
    hc = read(spark, base, "hr_codes", "code", "label", "kind")
    return hc.where(F.col("kind") == "department").select(F.col("code").alias("dept_no"), F.col("label").alias("dept_name"))


def dept_members(spark: SparkSession, base: str) -> DataFrame:
    """dept_emp with the employee number read as an integer; unreadable rows dropped, repeats kept."""
    de = read(spark, base, "dept_emp", "emp_no", "dept_no")
    return de.select(strict_bigint(F.col("emp_no")).alias("emp_no"), "dept_no").where(F.col("emp_no").isNotNull())


def with_age_tenure(df: DataFrame, as_of: DataFrame) -> DataFrame:
    """Add age and tenure (whole years to coalesce(last_date, as_of)); ``as_of`` is a one-row frame."""
    end = F.coalesce(F.col("last_date"), as_of.select("_as_of").scalar())
    return (df.withColumn("age", whole_years(F.col("birth_date"), end))
              .withColumn("tenure", whole_years(F.col("hire_date"), end)))


def staff(spark: SparkSession, base: str) -> DataFrame:
    """Distinct employee rows with age and tenure (as_of = latest last_date in the extract)."""
    emp = read(spark, base, "employees").distinct()
    as_of = read(spark, base, "employees", "last_date").agg(F.max("last_date").alias("_as_of"))
    return with_age_tenure(emp, as_of)


def staff_titled(spark: SparkSession, base: str) -> DataFrame:
    """Staff rows with their title name (staff without a known title code drop out)."""
    return staff(spark, base).join(titles(spark, base), "emp_title_id")


def staff_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Staff x department rows (one per matching dept_emp row), with title and department names."""
    return (staff(spark, base).join(dept_members(spark, base), "emp_no")
            .join(departments(spark, base), "dept_no")
            .join(titles(spark, base), "emp_title_id", "left"))


def final_data(spark: SparkSession, base: str) -> DataFrame:
    """The joined workforce file: employees x departments x titles, repeats kept, with age and tenure.

    Here ``as_of`` is the latest last_date among the joined rows.
    """
    emp = read(spark, base, "employees")
    joined = (emp.join(dept_members(spark, base), "emp_no")
                 .join(titles(spark, base), "emp_title_id")
                 .join(departments(spark, base), "dept_no"))
    as_of = joined.agg(F.max("last_date").alias("_as_of"))
    return with_age_tenure(joined, as_of).select(*FINAL_COLUMNS)


def run_final_data(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the joined file as a CSV folder with header (overwrite); return as_of as text.

    as_of, the latest last_date in the file, is kept beside the data in ``<out_dir>/_as_of`` (names starting with ``_``
    are skipped by readers of the folder), so scoring jobs can reuse the same reference day.
    """
    final_data(spark, base).write.mode("overwrite").options(**CSV_TEXT, maxRecordsPerFile=CSV_FILE_ROWS).csv(out_dir)
    written = read_records(spark, out_dir, FINAL_COLUMNS)
    written.agg(F.max("last_date").alias("as_of")).coalesce(1).write.mode("overwrite").json(f"{out_dir}/_as_of")
    value = spark.read.schema("as_of string").json(f"{out_dir}/_as_of").collect()
    return value[0]["as_of"] if value else None


class MissingColumns(ValueError):
    """An input file lacks columns that a job requires."""


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a CSV folder."""
    return spark.read.options(**CSV_TEXT).csv(path).columns


def reload_final_csv(spark: SparkSession, path: str, required: Sequence[str] = tuple(FINAL_COLUMNS)) -> tuple[DataFrame, DataFrame]:
    """Read the workforce CSV folder back with a declared schema.

    Fails with :class:`MissingColumns` when the header lacks a required column.  A line with the
    wrong number of fields or an open quote, or with an integer or boolean field that does not read, goes to the
    second frame (``line`` holds its text) and not to the first; the lines after it are read as ever.  Dates that do not read as
    yyyy-MM-dd become NULL.  The loaded rows are persisted for reuse.
    """
    spark.catalog.refreshByPath(path)
    header = csv_header(spark, path)
    missing = [c for c in required if c not in header]
    if missing:
        raise MissingColumns(f"missing required columns: {', '.join(missing)}")
    parsed = read_records(spark, path, header)
    known = {f.name: f.dataType for f in FINAL_SCHEMA.fields if f.name in header}
    values, bad = {}, F.col("bad")
    for name, dtype in known.items():
        text = F.col(name)
        if isinstance(dtype, T.DateType):
            values[name] = F.try_to_date(text, "yyyy-MM-dd")
        elif not isinstance(dtype, T.StringType):
            wanted = "(?i)true|false" if isinstance(dtype, T.BooleanType) else "[+-]?[0-9]+"
            values[name] = F.when(text.rlike(f"^(?:{wanted})$"), text.try_cast(dtype))
            bad = bad | (text.isNotNull() & values[name].isNull())
    parsed = parsed.withColumns({**values, "bad": bad}).persist()
    good = parsed.where(~F.col("bad")).select(*[c for c in FINAL_COLUMNS if c in header], *[c for c in header if c not in known])
    return good, parsed.where("bad").select("line")


# ---------------------------------------------------------------------------------------------
# Reports over staff
# ---------------------------------------------------------------------------------------------

def _sex_counts(df: DataFrame, *keys: Column) -> DataFrame:
    sex = norm_upper("sex")
    return df.groupBy(*keys).agg(F.count_if(sex == "M").alias("males"), F.count_if(sex == "F").alias("females"))


def sex_ratio_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Males, females and the male/female ratio per title, also rounded to two places."""
    per = _sex_counts(staff_titled(spark, base), F.col("title"))
    return per.select("title", "males", "females", ratio(F.col("males"), F.col("females")).alias("ratio"),
                      exact_ratio_rounded(F.col("males"), F.col("females"), 2).alias("ratio_2dp"))


def sex_ratio_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Males, females and their ratio per department over staff-department rows, plus an "All" row over staff."""
    per = _sex_counts(staff_by_dept(spark, base), F.col("dept_name"))
    overall = _sex_counts(staff(spark, base)).select(F.lit("All").alias("dept_name"), "males", "females")
    return per.unionByName(overall).withColumn("ratio", ratio(F.col("males"), F.col("females")))


def sex_summary(spark: SparkSession, base: str) -> DataFrame:
    """Staff, share of staff and mean salary per sex (trimmed, upper case)."""
    per = staff(spark, base).groupBy(norm_upper("sex").alias("sex")).agg(
        F.count(F.lit(1)).alias("staff"), F.avg("salary").cast("double").alias("avg_salary"))
    return per.select("sex", "staff", pct(F.col("staff"), F.sum("staff").over(Window.partitionBy())).alias("pct"),
                      "avg_salary")


def tenure_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Staff per whole year of tenure and their share of all staff."""
    per = staff(spark, base).groupBy("tenure").agg(F.count(F.lit(1)).alias("employees"))
    return per.withColumn("pct", pct(F.col("employees"), F.sum("employees").over(Window.partitionBy())))


def rating_share(spark: SparkSession, base: str) -> DataFrame:
    """Staff per last performance rating, over all staff and split into leavers and stayers, with shares."""
    s = staff(spark, base).select("last_performance_rating", "left")
    kinds = s.select(F.explode(F.array(F.lit("all"), F.when(F.col("left"), "left").otherwise("stayed"))).alias("kind"),
                     F.col("last_performance_rating").alias("rating"))
    per = kinds.groupBy("kind", "rating").agg(F.count(F.lit(1)).alias("employees"))
    return per.withColumn("pct", pct(F.col("employees"), F.sum("employees").over(Window.partitionBy("kind"))))


def salary_quartile(spark: SparkSession, base: str) -> DataFrame:
    """Each employee with a distributed salary quartile (tile 1 = highest salaries, ties by emp_no)."""
    s = staff(spark, base).select("emp_no", "salary")
    return ntile(s, [F.col("salary").desc(), F.col("emp_no")], 4, "tile")


def salary_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Staff and mean salary per title, flagged when above the mean of the per-title means."""
    per = staff_titled(spark, base).groupBy("title").agg(F.count(F.lit(1)).alias("employees"),
                                                        F.avg("salary").cast("double").alias("avg_salary"))
    return per.withColumn("above_avg", F.col("avg_salary") > F.avg("avg_salary").over(Window.partitionBy()))


def age_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean age per title and per department."""
    t = staff_titled(spark, base).groupBy(F.col("title").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("age").cast("double").alias("avg_age"))
    d = staff_by_dept(spark, base).groupBy(F.col("dept_name").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("age").cast("double").alias("avg_age"))
    return (t.select(F.lit("title").alias("kind"), "name", "rows", "avg_age")
            .unionByName(d.select(F.lit("department").alias("kind"), "name", "rows", "avg_age")))


def leaver_salary_by_experience(spark: SparkSession, base: str) -> DataFrame:
    """Leavers and their mean salary per title and whole year of tenure."""
    return (staff_titled(spark, base).where(F.col("left")).groupBy("title", "tenure")
            .agg(F.count(F.lit(1)).alias("leavers"), F.avg("salary").cast("double").alias("avg_salary")))


def department_staffing(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct staff, distinct managers, staff per manager (whole) and share of rows per department."""
    rows = staff_by_dept(spark, base)
    per = rows.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("emp_no").alias("employees"),
        F.countDistinct(F.when(F.col("title") == MANAGER_TITLE, F.col("emp_no"))).alias("managers"))
    return per.select("dept_name", "rows", "employees", "managers",
                      F.when(F.col("managers") > 0, F.floor(F.col("employees") / F.col("managers")))
                      .cast("bigint").alias("per_manager"),
                      pct(F.col("rows"), F.sum("rows").over(Window.partitionBy())).alias("pct"))


def workforce_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One row of headline workforce figures: staff, active, leavers, attrition, means, salary range, managers."""
    s = staff(spark, base).join(titles(spark, base), "emp_title_id", "left")
    k = s.agg(F.count(F.lit(1)).alias("employees"), F.count_if(~F.col("left")).alias("active"),
              F.count_if(F.col("left")).alias("leavers"),
              F.avg("age").cast("double").alias("avg_age"), F.avg("tenure").cast("double").alias("avg_tenure"),
              F.avg("salary").cast("double").alias("avg_salary"), F.min("salary").alias("min_salary"),
              F.max("salary").alias("max_salary"), F.count_if(F.col("title") == MANAGER_TITLE).alias("managers"))
    depts = read(spark, base, "dept_emp", "dept_no").distinct().agg(F.count(F.lit(1))).scalar()
    return k.select(
        "employees", "active", "leavers", pct(F.col("leavers"), F.col("employees")).alias("attrition_pct"),
        "avg_age", "avg_tenure", "avg_salary", "min_salary", "max_salary", "managers",
        ratio(F.col("employees"), F.col("managers")).alias("per_manager"),
        ratio(F.col("managers"), depts).alias("managers_per_dept"))


def hiring_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Hires per calendar month (all twelve) and per year (first to last hire year), zeros kept."""
    s = staff(spark, base).select("hire_date")
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("period"))
    by_month = s.groupBy(F.month("hire_date").alias("period")).agg(F.count(F.lit(1)).alias("hires"))
    m = (months.join(by_month, "period", "left").fillna(0, ["hires"])
         .withColumn("label", F.date_format(F.make_date(F.lit(2000), F.col("period"), F.lit(1)), "MMMM"))
         .withColumn("kind", F.lit("month")))
    span = s.agg(F.min(F.year("hire_date")).alias("lo"), F.max(F.year("hire_date")).alias("hi"))
    years = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("period"))
    by_year = s.groupBy(F.year("hire_date").alias("period")).agg(F.count(F.lit(1)).alias("hires"))
    y = (years.join(by_year, "period", "left").fillna(0, ["hires"])
         .withColumn("label", F.lit(None).cast("string")).withColumn("kind", F.lit("year")))
    both = m.unionByName(y)
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("hires").desc(), F.col("period")))
    return both.select("kind", F.col("period").cast("int"), "label", F.col("hires").cast("bigint"),
                       rank.cast("int").alias("rank"))


def hires_vs_leaves(spark: SparkSession, base: str) -> DataFrame:
    """Hires and leavers per calendar year (years with only one of them kept), with mean monthly hires."""
    s = staff(spark, base)
    h = s.groupBy(F.year("hire_date").alias("year")).agg(F.count(F.lit(1)).alias("hires"))
    lv = (s.where(F.col("left") & F.col("last_date").isNotNull()).groupBy(F.year("last_date").alias("year"))
          .agg(F.count(F.lit(1)).alias("leavers")))
    j = h.join(lv, "year", "full_outer").fillna(0, ["hires", "leavers"])
    return j.select(F.col("year").cast("int"), "hires", "leavers", (F.col("hires") / 12.0).alias("avg_monthly_hires"))


def _box(rows: DataFrame, group: str) -> DataFrame:
    q = exact_quantiles(rows, "salary", [0.25, 0.5, 0.75], [group], ["q1", "median", "q3"])
    return (q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
             .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))


def salary_box_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles (linear interpolation) and whisker ends of salary per title, plus outlier count."""
    s = staff_titled(spark, base).select("title", "salary")
    box = _box(s, "title")
    j = s.join(box.select("title", "_lo", "_hi"), "title")
    out = j.groupBy("title").agg(
        F.min(F.when(F.col("salary") >= F.col("_lo"), F.col("salary"))).alias("lower"),
        F.max(F.when(F.col("salary") <= F.col("_hi"), F.col("salary"))).alias("upper"),
        F.count_if((F.col("salary") < F.col("_lo")) | (F.col("salary") > F.col("_hi"))).alias("outliers"))
    return box.join(out, "title").select("title", F.col("n").cast("bigint"), "q1", "median", "q3",
                                         F.col("lower").cast("int"), F.col("upper").cast("int"), "outliers")


def salary_box_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Employee-department rows whose salary lies strictly outside the department's box fences."""
    rows = staff_by_dept(spark, base).select("dept_name", "emp_no", "salary")
    box = _box(rows, "dept_name")
    j = rows.join(box.select("dept_name", "_lo", "_hi"), "dept_name")
    return j.where((F.col("salary") < F.col("_lo")) | (F.col("salary") > F.col("_hi"))).select(
        "dept_name", "emp_no", "salary", F.col("_lo").alias("low_fence"), F.col("_hi").alias("high_fence"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal widths of [min, max] of ``value`` per ``by`` group (empty bins kept).

    Bins are closed left, the last also closed right; min and max are over all rows.
    """
    spark = df.sparkSession
    rng = df.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    tagged = df.withColumn("bin", equal_width_bin(F.col(value), lo, hi, bins))
    counts = tagged.where(F.col(value).isNotNull()).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = df.select(*by).distinct() if by else spark.range(1).select()
    grid = (groups.select(*by, lo.alias("lo"), hi.alias("hi"),
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
                  .where(F.col("lo").isNotNull()))
    width = (F.col("hi") - F.col("lo")) / float(bins)
    grid = grid.withColumn("bin_lo", F.col("lo") + (F.col("bin") - 1) * width).withColumn("bin_hi", F.col("lo") + F.col("bin") * width)
    return grid.join(counts, [*by, "bin"], "left").fillna(0, ["count"])


def age_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Staff in ten equal-width age bins over the whole age range (empty bins kept)."""
    h = equal_width_histogram(staff(spark, base).select("age"), "age", 10)
    return h.select("bin", F.col("bin_lo").alias("lo"), F.col("bin_hi").alias("hi"), F.col("count").alias("employees"))


def manager_roster(spark: SparkSession, base: str) -> DataFrame:
    """Manager rows labelled "emp_no - department", sorted by the fixed rating order, with rows per rating."""
    rows = staff_by_dept(spark, base).where(F.col("title") == MANAGER_TITLE)
    order = F.array_position(F.array(*[F.lit(r) for r in RATING_ORDER]), F.col("last_performance_rating"))
    counts = rows.groupBy(F.col("last_performance_rating").alias("_r")).agg(F.count(F.lit(1)).alias("rating_count"))
    out = rows.join(counts, rows["last_performance_rating"].eqNullSafe(counts["_r"])).select(
        F.concat_ws(" - ", F.col("emp_no").cast("string"), F.col("dept_name")).alias("label"),
        "emp_no", "dept_name", "salary", F.col("last_performance_rating").alias("rating"),
        F.when(order > 0, order).cast("int").alias("rating_order"), "rating_count")
    return out.orderBy(F.col("rating_order").asc_nulls_last(), "emp_no", "dept_name")


def salary_by_tenure_rating(spark: SparkSession, base: str) -> DataFrame:
    """Staff and mean salary per whole year of tenure and per last performance rating."""
    s = staff(spark, base)
    t = s.groupBy(F.col("tenure").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("staff"), F.avg("salary").cast("double").alias("avg_salary"))
    r = s.groupBy(F.col("last_performance_rating").alias("value")).agg(
        F.count(F.lit(1)).alias("staff"), F.avg("salary").cast("double").alias("avg_salary"))
    return (t.select(F.lit("tenure").alias("kind"), "value", "staff", "avg_salary")
            .unionByName(r.select(F.lit("rating").alias("kind"), "value", "staff", "avg_salary")))


def project_load(spark: SparkSession, base: str) -> DataFrame:
    """Staff per project count, and the employees who have the highest project count."""
    s = staff(spark, base).select("emp_no", "no_of_projects")
    counts = s.groupBy("no_of_projects").agg(F.count(F.lit(1)).alias("staff")).select(
        F.lit("count").alias("kind"), "no_of_projects", F.lit(None).cast("bigint").alias("emp_no"), "staff")
    top = s.where(F.col("no_of_projects") == s.agg(F.max("no_of_projects")).scalar()).select(
        F.lit("top").alias("kind"), "no_of_projects", "emp_no", F.lit(1).cast("bigint").alias("staff"))
    return counts.unionByName(top)


def top_salary_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every employee row whose salary equals the highest salary (all ties kept)."""
    e = read(spark, base, "employees", "emp_no", "first_name", "last_name", "salary")
    return e.where(F.col("salary") == e.agg(F.max("salary")).scalar())


def last_name_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Staff per last name, ranked from the most frequent (ties by name)."""
    per = staff(spark, base).groupBy("last_name").agg(F.count(F.lit(1)).alias("staff"))
    return row_number(per, [F.col("staff").desc(), F.col("last_name")], "rank").withColumn("rank", F.col("rank").cast("int"))


def _faceted(rows: DataFrame, dept_name: str, title: str, sex: str, rating: str) -> DataFrame:
    """Rows passing the dashboard facets; ``All`` leaves a facet open."""
    for col, val in (("dept_name", dept_name), ("title", title), ("sex", sex), ("last_performance_rating", rating)):
        if val != "All":
            rows = rows.where(F.col(col) == F.lit(val))
    return rows


def dashboard_kpis(spark: SparkSession, base: str, dept_name: str = "All", title: str = "All",
                   sex: str = "All", rating: str = "All") -> DataFrame:
    """Dashboard figures over staff-department rows passing the chosen facets (``All`` = any)."""
    rows = _faceted(staff_by_dept(spark, base), dept_name, title, sex, rating)
    return rows.agg(F.countDistinct("emp_no").alias("staff"), F.avg("age").cast("double").alias("avg_age"),
                    F.avg("salary").cast("double").alias("avg_salary"),
                    pct(F.count_if(F.col("left")), F.count(F.lit(1))).alias("left_pct"))


# Departments listed by default.
DEFAULT_MEMBER_DEPARTMENTS = ("sales", "development")


def department_members(spark: SparkSession, base: str, names: Sequence[str] = DEFAULT_MEMBER_DEPARTMENTS) -> DataFrame:
    """Staff rows in the named departments (names matched trimmed and case-insensitively)."""
    wanted = [n.strip().lower() for n in names]
    rows = staff_by_dept(spark, base).where(norm_lower("dept_name").isin(wanted))
    return rows.select("emp_no", "first_name", "last_name", "title", "dept_name", "salary")


def data_checks(spark: SparkSession, base: str) -> DataFrame:
    """Findings on the extract: repeated employees, leave before hire, bad or unknown dept_emp numbers."""
    emp = read(spark, base, "employees", "emp_no", "hire_date", "last_date")
    de = read(spark, base, "dept_emp", "emp_no").withColumn("_n", strict_bigint(F.col("emp_no")))
    ns = F.lit(None).cast("string")
    rep = emp.groupBy("emp_no").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1).select(
        F.lit("repeated_employee").alias("check"), "emp_no", ns.alias("detail"), "count")
    early = emp.where(F.col("last_date") < F.col("hire_date")).select("emp_no").distinct().select(
        F.lit("left_before_hire").alias("check"), "emp_no", ns.alias("detail"), F.lit(1).cast("bigint").alias("count"))
    bad = de.where(F.col("_n").isNull()).groupBy("emp_no").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("bad_emp_no").alias("check"), F.lit(None).cast("bigint").alias("emp_no"), F.col("emp_no").alias("detail"), "count")
    unknown = (de.where(F.col("_n").isNotNull()).join(emp.select(F.col("emp_no").alias("_n")).distinct(), "_n", "left_anti")
               .groupBy("_n").agg(F.count(F.lit(1)).alias("count"))
               .select(F.lit("unknown_employee").alias("check"), F.col("_n").alias("emp_no"), ns.alias("detail"), "count"))
    return rep.unionByName(early).unionByName(bad).unionByName(unknown)


def salary_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles per department (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    rows = final_data(spark, base)
    q = rows.groupBy("dept_name").agg(F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("dept_name", F.col("_q")[0].cast("int").alias("q25"), F.col("_q")[1].cast("int").alias("median"),
                    F.col("_q")[2].cast("int").alias("q75"))


def staged_final_reload(spark: SparkSession, base: str) -> DataFrame:
    """Write the joined file to a fresh folder in the shared staging area and load it back.

    This is the dashboard's load path end to end: the CSV folder is what the workforce job
    publishes, and the dashboard reads it with the declared schema.  Lines that do not read are
    kept beside the data, in ``<folder>/_skipped_lines``.
    """
    from tallyspark.session import staging_path

    out = staging_path(spark, "workforce-final")
    run_final_data(spark, base, out)
    rows, skipped = reload_final_csv(spark, out)
    skipped.write.mode("overwrite").json(f"{out}/_skipped_lines")
    return rows


def headcount_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Staff per title and their share of all titled staff."""
    per = staff_titled(spark, base).groupBy("title").agg(F.count(F.lit(1)).alias("staff"))
    return per.withColumn("pct", pct(F.col("staff"), F.sum("staff").over(Window.partitionBy())))


def salary_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Mean and highest salary per department over staff-department rows."""
    return staff_by_dept(spark, base).groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("salary").cast("double").alias("avg_salary"),
        F.max("salary").alias("max_salary"))


def manager_salary_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Managers and their mean salary per department."""
    rows = staff_by_dept(spark, base).where(F.col("title") == MANAGER_TITLE)
    return rows.groupBy("dept_name").agg(F.countDistinct("emp_no").alias("managers"),
                                         F.avg("salary").cast("double").alias("avg_salary"))


def peak_hire_months(spark: SparkSession, base: str) -> DataFrame:
    """Hires per (year, month) of hire date, ranked from the busiest month (ties: earlier month)."""
    per = staff(spark, base).groupBy(F.year("hire_date").cast("int").alias("year"),
                                     F.month("hire_date").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("hires"))
    return row_number(per, [F.col("hires").desc(), F.col("year"), F.col("month")], "rank").withColumn("rank", F.col("rank").cast("int"))


def employees_per_manager_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Per department over staff-department rows: manager rows, other rows and their whole ratio."""
    rows = staff_by_dept(spark, base)
    per = rows.groupBy("dept_name").agg(F.count_if(F.col("title") == MANAGER_TITLE).alias("managers"),
                                        F.count_if((F.col("title") != MANAGER_TITLE) | F.col("title").isNull()).alias("employees"))
    return per.withColumn("per_manager", F.when(F.col("managers") > 0, F.floor(F.col("employees") / F.col("managers")))
                          .cast("bigint"))


def salary_by_title_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean salary per title over the joined workforce file, repeated rows kept.

    Unlike the per-employee title report, an employee listed in several departments counts once
    per department row, as in the file that feeds the dashboards.
    """
    return (final_data(spark, base).groupBy("title")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("salary").cast("double").alias("avg_salary")))


def headcount_by_first_department(spark: SparkSession, base: str, dept_name: str = "All", title: str = "All",
                                  sex: str = "All", rating: str = "All") -> DataFrame:
    """Staff per department after keeping one staff-department row per employee, with shares.

    The dashboard's department pie counts each employee once.  The extract has no row order to
    call "first", so the row kept is the employee's one with the smallest dept_no.  Facets filter
    the rows before the pick, as on the dashboard.  The pick is an aggregate per employee, so an
    employee listed in many departments never lands whole in one task.
    """
    rows = _faceted(staff_by_dept(spark, base), dept_name, title, sex, rating)
    one = first_per_key(rows, ["emp_no"], [F.col("dept_no")], ["dept_name"])
    per = one.groupBy("dept_name").agg(F.count(F.lit(1)).alias("staff"))
    return per.withColumn("pct", pct(F.col("staff"), F.sum("staff").over(Window.partitionBy())))


def employee_list(spark: SparkSession, base: str, hire_year: int | None = None, first_name: str | None = None,
                  last_name_prefix: str | None = None, title: str | None = None, departments_in: Sequence[str] | None = None) -> DataFrame:
    """Staff with name, sex, salary, title and department, one row per employee and department.

    Filters that are set must all hold; texts are compared trimmed and without regard to case.
    Staff without a department keep one row, with no department.
    """
    tidy = lambda text: text.strip().lower()
    emp = read(spark, base, "employees").distinct()
    if hire_year is not None:
        emp = emp.where(F.year("hire_date") == hire_year)
    if first_name is not None:
        emp = emp.where(norm_lower("first_name") == tidy(first_name))
    if last_name_prefix is not None:
        emp = emp.where(F.startswith(norm_lower("last_name"), F.lit(tidy(last_name_prefix))))
    members = dept_members(spark, base).distinct().join(departments(spark, base), "dept_no")
    rows = emp.join(titles(spark, base), "emp_title_id", "left").join(members, "emp_no", "left")
    if title is not None:
        rows = rows.where(norm_lower("title") == tidy(title))
    if departments_in is not None:
        rows = rows.where(norm_lower("dept_name").isin([tidy(d) for d in departments_in]))
    return rows.select("emp_no", "first_name", "last_name", "sex", "hire_date", "salary", "title", "dept_no", "dept_name")


def avg_monthly_hires(spark: SparkSession, base: str) -> DataFrame:
    """Staff, months in which anyone was hired, and hires per such month."""
    per = read(spark, base, "employees").distinct().groupBy(F.trunc("hire_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("hires"))
    total = per.agg(F.coalesce(F.sum("hires"), F.lit(0)).alias("hires"), F.count(F.lit(1)).alias("months"))
    return total.select("hires", "months", ratio(F.col("hires"), F.col("months")).alias("avg_monthly_hires"))


def retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of staff still employed after each whole year of service, per title and (title NULL) overall.

    Current staff count as at risk only up to their present tenure.  Counts per tenure year are
    taken first, so the running sums go over a few dozen rows per title.
    """
    s = staff(spark, base).where("tenure >= 0").join(titles(spark, base), "emp_title_id", "left")
    named = s.where("title IS NOT NULL").groupBy("title", "tenure")
    counts = [F.count(F.lit(1)).alias("staff"), F.count_if(F.col("left")).alias("leavers")]
    per = named.agg(*counts).unionByName(s.groupBy(F.lit(None).cast("string").alias("title"), "tenure").agg(*counts))
    years = per.groupBy("title").agg(F.max("tenure").alias("last")).select("title", F.explode(F.sequence(F.lit(0), "last")).alias("year"))
    per = per.select(F.col("title").alias("t"), F.col("tenure").alias("year"), "staff", "leavers")
    full = years.join(per, years["title"].eqNullSafe(per["t"]) & (years["year"] == per["year"]), "left").select(
        "title", years["year"], F.coalesce("staff", F.lit(0)).alias("staff"), F.coalesce("leavers", F.lit(0)).alias("leavers"))
    onward = Window.partitionBy("title").orderBy(F.desc("year"))
    so_far = Window.partitionBy("title").orderBy("year")
    full = full.withColumn("at_risk", F.sum("staff").over(onward))
    stayed = F.collect_list(1 - F.col("leavers") / F.col("at_risk")).over(so_far)
    return full.select("title", F.col("year").cast("int"), "at_risk", "leavers", F.aggregate(stayed, F.lit(1.0), lambda a, b: a * b).alias("retained"))


def headcount_history(spark: SparkSession, base: str) -> DataFrame:
    """Hires, leavers and headcount per department and month, and (department NULL) of the whole company.

    Staff in several departments count in each.  Leavers without a leave date, or with one before their hire, are left out.
    Hires and leavers are counted per month first, so the running sums go over at most one row per department and month.
    """
    emp = read(spark, base, "employees").distinct().where(~F.col("left") | (F.col("last_date") >= F.col("hire_date")))
    emp = emp.select("emp_no", month_index(F.col("hire_date")).alias("came"), F.when(F.col("left"), month_index(F.col("last_date"))).alias("went"))
    members = dept_members(spark, base).distinct().join(departments(spark, base), "dept_no")
    rows = emp.join(members, "emp_no").unionByName(emp, allowMissingColumns=True)
    move = lambda at, hires, leavers: F.struct(F.col(at).alias("at"), F.lit(hires).alias("hires"), F.lit(leavers).alias("leavers"))
    moves = rows.select("dept_no", "dept_name", F.explode(F.array(move("came", 1, 0), move("went", 0, 1))).alias("m")).where("m.at IS NOT NULL")
    busy = moves.groupBy("dept_no", "dept_name", "m.at").agg(F.sum("m.hires").alias("hires"), F.sum("m.leavers").alias("leavers"))
    everything, group = Window.partitionBy(), Window.partitionBy("dept_no").orderBy("at")
    running = busy.select("*", F.sum(F.col("hires") - F.col("leavers")).over(group).alias("headcount"), F.lag("at").over(group).alias("previous"),
                          F.lead("at").over(group).alias("next"), F.min("at").over(everything).alias("first"), F.max("at").over(everything).alias("last"))
    # A month with changes stands for itself and the quiet months after it, a group's first one also for the months before.
    start = F.when(F.col("previous").isNull(), F.col("first")).otherwise(F.col("at"))
    months = running.withColumn("month", F.explode(F.sequence(start, F.coalesce(F.col("next") - 1, F.col("last")))))
    counted = lambda column, where: F.when(where, F.col(column)).otherwise(0).cast("bigint").alias(column)
    now = F.col("month") == F.col("at")
    return months.select("dept_no", "dept_name", month_start(F.col("month")).alias("month"), counted("hires", now), counted("leavers", now),
                         counted("headcount", F.col("month") >= F.col("at")))
