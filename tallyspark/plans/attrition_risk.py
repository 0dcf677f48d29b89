"""Which current staff are likely to leave within a year, learnt from who left in earlier years.

The year before a reference day, the year before that, and so on each give a group of staff and those of them who left.
For every value of a factor (length of service, projects, rating, title), the leavers counted are set against those expected
from each year's overall rate.  A person's risk is the latest year's rate times these ratios.  Counting needs one pass and the
ratios can be read and questioned.  Sex and age are no factors, since a risk list leads to decisions about people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.rank import row_number
from tallyspark.sources.tables import read

YEAR = 365
#: Leavers added to both sides of each ratio, so that values seen in few people stay near 1.
CAUTION = 5.0
FACTORS = ("service", "projects", "rating", "title")


def _factor(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))


def staff_years(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Staff present on each reference day: ``as_of`` (by default the latest leave day), a year before, and all years before these.

    ``years_back`` counts from the day of the kind; ``left_within`` tells who left in the year after the day.
    Leavers without a leave date, or with one before their hire, are left out.
    """
    emp = read(spark, base, "employees").distinct().where(~F.col("left") | (F.col("last_date") >= F.col("hire_date")))
    emp = emp.withColumn("gone", F.when(F.col("left"), F.col("last_date")))
    latest = emp.agg(F.max("gone").alias("day")) if as_of is None else spark.range(1).select(F.lit(as_of).alias("day"))
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.date_sub(latest.scalar(), back).alias("to")) for kind, back in (("current", 0), ("test", YEAR))]))
    rows = emp.withColumn("k", kinds).where(F.col("hire_date") <= F.col("k.to")).select("*", "k.*")
    rows = rows.withColumn("years_back", F.explode(F.sequence(F.lit(0), F.floor(F.datediff("to", "hire_date") / YEAR).cast("int"))))
    rows = rows.withColumn("day", F.date_sub("to", F.col("years_back") * YEAR)).where(F.col("gone").isNull() | (F.col("gone") > F.col("day")))
    # Service in steps that double (under 1 year, 1-2, 3-6, 7-14, ...), projects in threes.
    service = F.floor(F.log2(F.floor(F.datediff("day", "hire_date") / YEAR) + 1))
    projects = F.least(F.ceil(F.col("no_of_projects") / 3), F.lit(10))
    return rows.select("kind", "years_back", "emp_no", F.coalesce(F.col("gone") <= F.date_add("day", YEAR), F.lit(False)).alias("left_within"),
                       F.array(*[_factor(n, v) for n, v in zip(FACTORS, (service, projects, F.col("last_performance_rating"), F.col("emp_title_id")))]).alias("factors"))


def risk_ratios(years: DataFrame) -> DataFrame:
    """Per kind, the latest year's leaving rate and a map from factor value to its ratio; one row for each of the two kinds."""
    past = years.where("years_back > 0").groupBy("kind", "years_back", "factors").agg(F.count(F.lit(1)).alias("staff"), F.count_if("left_within").alias("leavers"))
    rates = past.groupBy("kind", "years_back").agg((F.sum("leavers") / F.sum("staff")).alias("rate"))
    values = (past.withColumn("factor", F.explode("factors")).groupBy("kind", "years_back", "factor").agg(F.sum("staff").alias("staff"), F.sum("leavers").alias("leavers"))
              .join(rates, ["kind", "years_back"]).groupBy("kind", "factor")
              .agg(((F.sum("leavers") + CAUTION) / (F.sum(F.col("staff") * F.col("rate")) + CAUTION)).alias("ratio")))
    ratios = values.groupBy("kind").agg(F.map_from_entries(F.collect_list(F.struct("factor", "ratio"))).alias("ratios"))
    return ratios.join(rates.groupBy("kind").agg(F.min_by("rate", "years_back").alias("rate")), "kind")


def attrition_risk(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Staff ranked by their risk of leaving within a year of ``as_of``, and (kind ``test``) within the year before it.

    Risks of the test use only what was known on its day.  Without earlier years, all risks are 0.
    """
    years = staff_years(spark, base, as_of)
    # Two rows; factor values come from short code lists.
    staff = years.where("years_back = 0").join(F.broadcast(risk_ratios(years)), "kind", "left")
    expected = F.aggregate("factors", F.coalesce("rate", F.lit(0.0)), lambda risk, factor: risk * F.coalesce(F.try_element_at("ratios", factor), F.lit(1.0)))
    # Rounded, so that the order in which ratios were summed can't change a rank.
    rows = staff.select("kind", "emp_no", F.round(1 - F.exp(-expected), 12).alias("risk"), F.when(F.col("kind") == "test", F.col("left_within")).alias("left_within"))
    ranked = row_number(rows, [F.col("risk").desc(), F.col("emp_no")], "rank", ["kind"])
    return ranked.select("kind", "emp_no", "risk", F.col("rank").cast("int"), "left_within")


def leavers_found(table: DataFrame) -> DataFrame:
    """Test result: leavers among all tested staff and among the fifth with the highest risk."""
    tested = table.where("kind = 'test'")
    top = F.col("rank") <= tested.agg(F.ceil(F.count(F.lit(1)) / 5)).scalar()
    return tested.agg(F.count(F.lit(1)).alias("staff"), F.count_if("left_within").alias("leavers"), F.count_if(top).alias("top_fifth"),
                      F.count_if(top & F.col("left_within")).alias("leavers_in_top_fifth"))
