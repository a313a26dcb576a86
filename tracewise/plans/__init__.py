"""Jobs: read the stored tables under a folder, run operators, write results.

Each job takes ``(spark, tables_dir, ...)`` and returns a DataFrame, so it
can be scheduled as a batch step or inspected interactively.
"""
