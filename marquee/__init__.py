"""marquee: a Spark-native analytics library for scraped movie and TV catalogs.

The library reads raw listing tables (and raw CSV drops), cleans and types them,
and computes rankings, collaboration networks, text statistics, rating reports,
incremental and streaming loads, graph analytics and simple learned models.

Layout:

- ``marquee.sources``   readers and writers: parquet tables, raw CSV files, report CSV folders
- ``marquee.functions`` column expressions: vote/year parsing, type labels, tokens, exact means
- ``marquee.operators`` DataFrame -> DataFrame operators, lazy and parameterized
- ``marquee.plans``     whole jobs that take ``(spark, data_dir)`` and return a DataFrame
- ``marquee.streaming`` Structured Streaming versions of the loads and reports
"""

__version__ = "0.1.0"
