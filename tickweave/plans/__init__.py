"""Jobs: each reads landing tables from a folder and returns one DataFrame.

A job's signature is ``job(spark, base, **params)``, where ``base`` is the
folder holding the landing tables.  The pure DataFrame logic a job composes
lives in :mod:`tickweave.operators` and in the helper functions of each module.
"""
