"""devtrail: software-process history as Spark DataFrame jobs.

The package turns landed exports from issue trackers, version control, code
review, quality dashboards and host monitors into typed tables: every past
version of an issue, validity intervals of links and components, sprint
attribution of commits, churn and branch of origin, review activity, and the
history of quality targets and measurements.

Layout:

* ``sources``   – readers with explicit schemas, export writers, warehouse sinks.
* ``functions`` – column expressions (times, pseudonyms, logins, URLs).
* ``operators`` – composable ``DataFrame -> DataFrame`` operators.
* ``plans``     – end-to-end jobs of the form ``job(spark, data_dir)``.
* ``streaming`` – Structured Streaming twins of the batch jobs.
"""

__version__ = "0.1.0"
