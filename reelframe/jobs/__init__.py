"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables (see :mod:`reelframe.sources.tables`). The jobs
compose the lazily built tables of :class:`reelframe.jobs.inputs.Build` with the operators, so
every job reads only the columns and rows its result needs. Jobs whose purpose is a stored
table write it below the session's shared work folder and return the written table.
"""
