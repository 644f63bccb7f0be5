"""Batch jobs. Each job reads tables from the ``source`` dataset and returns a DataFrame.

Jobs that write data accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
