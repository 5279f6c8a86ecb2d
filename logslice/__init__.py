"""Session analytics for web access logs on Apache Spark.

Subpackages:

* ``functions``: column expressions that read an access-log line.
* ``sources``: readers for log objects and stored tables.
* ``operators``: parsing, sessions, reports, approximate reports and audits.
* ``sinks``: report folders of ``(a,b,c)`` lines.
* ``plans``: batch jobs, runs that keep state, and every report over a table folder.
* ``streaming``: Structured Streaming versions of the reports and jobs.
* ``ml``: client behaviour features, bot classifier, clusters and forecast.
"""
