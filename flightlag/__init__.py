"""Flight traffic and delay analytics, and delay prediction, as Spark jobs.

``functions``  column expressions: speed, delay thresholds, moments, CSV fields, random draws
``sources``    readers for the flight tables and directories of CSV extracts
``storage``    atomic output directories, versioned tables and the shared scratch directory
``operators``  DataFrame-to-DataFrame transformations
``ml``         feature engineering, the delay decision tree and related experiments
``jobs``       restartable batch jobs that read and write directories
``streaming``  Structured Streaming jobs that update results incrementally
``plans``      named queries over a directory of tables, each with equivalent reference SQL
``llm``        optional: text corpus preparation for language model training
"""

__version__ = "0.2.0"
