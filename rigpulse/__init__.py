"""rigpulse: equipment-monitoring analytics on Apache Spark.

The library turns a raw, dirty feed of industrial sensor readings into
cleaned (bronze), rule-enriched (silver) and dimensional (gold) tables, and
answers operational questions over them: health boards, warning episodes,
stuck sensors, work-order backlogs, reliability figures and more.

Every transform is a lazy function from DataFrames to DataFrames, so Catalyst
plans the whole chain; only the jobs in :mod:`rigpulse.plans` and
:mod:`rigpulse.streaming` run actions and write storage.
"""

__version__ = "0.1.0"
