"""streamlake: DataFrame functions that run unchanged on static tables and live streams.

Layers:

* ``functions`` - column expressions (field splitting, number and date parsing, tokens, UTC time).
* ``sources`` - readers for tables, line streams, CSV folders, broker topics and JDBC.
* ``streaming`` - event-time windows, watermarks, sinks and query handles.
* ``operators`` - DataFrame -> DataFrame building blocks per domain (devices, facts,
  vehicles, ads, corpus, vectors, decision logs).
* ``plans`` - named jobs that bind the operators to a folder of Parquet tables.
"""

__version__ = "0.1.1"
