"""goldrec: master-data records from cell tables, XML lines, delimited feeds
and relational extracts, flattened into analysis-ready tables on Spark.

Layers: :mod:`goldrec.sources` (readers and scans), :mod:`goldrec.operators`
(newest versions, quarantine, extraction rules, clusters),
:mod:`goldrec.functions` (XML and text column functions), :mod:`goldrec.sinks`
(writers, working folders), :mod:`goldrec.plans` (ready-made jobs) and
:mod:`goldrec.streaming` (continuous versions).
"""
