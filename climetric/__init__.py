"""climetric: Spark-native analysis of a daily weather-station archive.

The archive holds one headerless CSV file of observations per year and four
fixed-width text files (stations, countries, states, inventory).  The package
turns them into typed DataFrames, builds a station dimension and answers
station, observation, data-quality and geography questions with DataFrame
operators that Catalyst plans and Spark distributes.

Layout:

* ``climetric.sources``   readers for the archive (CSV, fixed width, listings) and writers
* ``climetric.functions`` column expressions (strict dates, blank fields, great-circle km)
* ``climetric.operators`` DataFrame-to-DataFrame operators, grouped by subject
* ``climetric.plans``     named jobs over a folder of tables, and the end-to-end run
* ``climetric.streaming`` Structured Streaming versions of the ingest and rolling jobs
"""

__version__ = "0.1.0"
