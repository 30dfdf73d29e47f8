"""shoplens: e-commerce and operational analytics as composable Spark DataFrame functions.

Sub-packages:

* ``functions``  -- column expressions (calendar, exact percents, parsing, missing values)
* ``operators``  -- reusable DataFrame operators (clickstream navigation, forward fill,
  skew-safe joins, profiling, additive merge, sampling)
* ``sources``    -- readers and writers (tables, CSV, JSON, JDBC, message streams, warehouse)
* ``plans``      -- the reports and jobs: web shop analytics, customer data quality and
  RFM segmentation, flight enrichment
* ``streaming``  -- the sales message pipeline on Structured Streaming
"""

__version__ = "0.1.0"
