"""Reference SQL (DuckDB dialect) for the deterministic parts of the attrition model inputs."""

from tallyspark.plans.workforce_sql import FINAL_DATA_SQL

_EDGES = f"""
WITH f AS ({FINAL_DATA_SQL}),
     e AS (SELECT 'age' AS feature, list_sort(list_distinct([min(age)::DOUBLE, quantile_cont(age, 0.25), quantile_cont(age, 0.5),
                  quantile_cont(age, 0.75), max(age)::DOUBLE + 0.00001::DOUBLE])) AS edges FROM f
           UNION ALL
           SELECT 'tenure', list_sort(list_distinct([min(tenure)::DOUBLE, quantile_cont(tenure, 0.25), quantile_cont(tenure, 0.5),
                  quantile_cont(tenure, 0.75), max(tenure)::DOUBLE + 0.00001::DOUBLE])) FROM f),
     b AS (SELECT feature, CAST(i.range AS INTEGER) AS bin, edges[i.range] AS low, edges[i.range + 1] AS high
           FROM e, range(1, len(e.edges)) i),
     bins AS (SELECT feature, bin, low, high,
                     (CASE WHEN low = floor(low) THEN printf('%d', CAST(low AS BIGINT)) ELSE printf('%.2f', low) END) || '-' ||
                     (CASE WHEN high = floor(high) THEN printf('%d', CAST(high AS BIGINT)) ELSE printf('%.2f', high) END) AS label
              FROM b)
"""

FEATURE_BINS_SQL = _EDGES + "SELECT feature, bin, low, high, label FROM bins"

FEATURES_SQL = _EDGES + """
SELECT f.emp_no, f.sex, f.title, f.dept_name, f.last_performance_rating AS rating,
       (SELECT label FROM bins WHERE feature = 'age' AND ((f.age > low AND f.age <= high) OR (bin = 1 AND f.age = low))) AS age_group,
       (SELECT label FROM bins WHERE feature = 'tenure' AND ((f.tenure > low AND f.tenure <= high) OR (bin = 1 AND f.tenure = low))) AS tenure_group,
       CASE WHEN f."left" THEN 1 ELSE 0 END AS label
FROM f
"""

CATEGORY_OPTIONS_SQL = f"""
WITH x AS ({FEATURES_SQL})
SELECT 'sex' AS feature, sex AS value, count(*) AS rows FROM x WHERE sex IS NOT NULL GROUP BY 2
UNION ALL SELECT 'title', title, count(*) FROM x WHERE title IS NOT NULL GROUP BY 2
UNION ALL SELECT 'dept_name', dept_name, count(*) FROM x WHERE dept_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'rating', rating, count(*) FROM x WHERE rating IS NOT NULL GROUP BY 2
UNION ALL SELECT 'age_group', age_group, count(*) FROM x WHERE age_group IS NOT NULL GROUP BY 2
UNION ALL SELECT 'tenure_group', tenure_group, count(*) FROM x WHERE tenure_group IS NOT NULL GROUP BY 2
"""

CLASS_WEIGHTS_SQL = f"""
WITH f AS ({FINAL_DATA_SQL}), c AS (SELECT CASE WHEN "left" THEN 1 ELSE 0 END AS label, count(*) AS rows FROM f GROUP BY 1)
SELECT label, rows, (sum(rows) OVER ())::DOUBLE / (count(*) OVER () * rows) AS weight FROM c
"""
