"""Predefined queries for every job and report, each taking a session and a directory of tables.

A query also accepts any `Tables` instead of a directory, e.g. from `state.load_current_tables`.

Each query runs with the default settings and returns its main result; the input tables are never
modified. Queries that write output take an `out` directory, which defaults to a new one in the
cluster's shared scratch space. Rerunning with the same `out` is idempotent: it resumes an
interrupted run without repeating completed work.
"""
