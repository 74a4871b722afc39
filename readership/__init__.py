"""Batch and streaming analytics for scholarly-publishing usage, demand and citation data.

Modules:

* ``readership.functions`` - column expressions for lenient parsing, text and arrays.
* ``readership.operators`` - relational building blocks shared by the jobs.
* ``readership.sources`` - file, folder, snapshot and JDBC readers and writers.
* ``readership.plans`` - the reports themselves, as DataFrame-to-DataFrame functions.
* ``readership.streaming`` - incremental versions of the event and demand jobs.
* ``readership.reports`` - every report over a folder of Parquet tables.
* ``readership.session`` - lineage cuts in the cluster's shared checkpoint folder.

``python -m readership --list`` lists the reports; ``python -m readership
REPORT TABLES TARGET`` runs one and writes it out.
"""

__version__ = "0.1.0"
