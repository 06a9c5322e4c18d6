"""quarry: everyday retail and supplier data jobs written as Spark DataFrame code.

The package is organised the way a data team reads it:

* ``sources``   - readers and writers: CSV, text, JSON documents, JDBC tables,
                  JSON API responses, HTML pages and repeatable generated tables.
* ``functions`` - column expressions (strings, arrays, maps, numbers, JSON, dates)
                  and the few typed Python functions the jobs register.
* ``operators`` - DataFrame -> DataFrame building blocks: cleaning, ordering,
                  aggregation, chart statistics, vectors, change sets, table upkeep.
* ``streaming`` - Structured Streaming sources, stateful queries and a runner.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)`` that
                  reads the tables it needs and returns a DataFrame.
* ``workspace`` - fresh scratch folders under the cluster's checkpoint folder.
* ``session``   - suggested session settings for large inputs.

``python -m quarry <module>.<job> <data_dir>`` runs one job from a shell.

Everything is expressed with Spark's own operators so that Catalyst plans it and
the work spreads over the cluster; Python runs inside tasks only where a parser
(HTML, an injected HTTP fetcher, a text encoder) has no Spark equivalent.
"""

__version__ = "0.1.0"
