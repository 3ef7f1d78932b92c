"""Whole jobs over a folder of given tables, each returning its result DataFrame.

Every function here takes ``(spark, folder)`` plus keyword parameters, reads the
given tables from the folder and writes what it makes into a fresh per-run
workspace (see ``quayside.session.Workspace``).
"""
