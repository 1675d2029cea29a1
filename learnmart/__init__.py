"""A PySpark warehouse and data-quality engine for online-course businesses.

``learnmart.jobs`` holds one entry point per job, each taking
``(spark, source_dir)``; ``learnmart.plans`` holds the DataFrame builders the
jobs are made of, ``learnmart.operators`` and ``learnmart.functions`` the
reusable pieces, ``learnmart.sources`` schemas, readers and the table store,
and ``learnmart.streaming`` the continuous jobs.
"""
