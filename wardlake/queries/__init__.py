"""Entry points for every job and report. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables listed in the README. Jobs that process files or persist a
table run in a scratch directory of the shared workspace, and their results are read back from there.
"""
