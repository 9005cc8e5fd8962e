"""Jobs: each reads the source tables of a data folder and composes operators.

Every job takes ``(spark, source_dir)`` and returns a DataFrame; jobs that
write tables write them under the session's shared work folder
(:func:`gavel.session.work_dir`).
"""
