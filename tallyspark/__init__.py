"""tallyspark: retail, workforce, card-portfolio, product-page and churn reporting jobs on Spark.

Every job is a plain function that builds a lazy DataFrame plan over Parquet tables; nothing is
collected to the driver except bounded scalars (bin edges, counts per partition, a few model
parameters).  Sub-packages:

* ``sources``   -- table readers with declared schemas, CSV with malformed-line reporting, HTML cards
* ``functions`` -- column expressions for calendar, rounding, binning and text rules
* ``operators`` -- reusable distributed building blocks (global index, NTILE, exact quantiles,
                   deterministic one-row-per-key picks, resampling, nearest neighbours)
* ``plans``     -- the jobs and reports themselves, one module per business area
* ``streaming`` -- Structured Streaming versions of the line-total and monthly-sales jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
