"""Batch analyses as DataFrame transformations.

Each analysis takes DataFrames and settings. A matching report function takes ``(spark, data_dir)``
and runs it with the default settings on a :class:`~forgepulse.dataset.Dataset` directory.
"""
