"""Structured Streaming versions of the incremental jobs.

Progress and aggregation state live in the query's checkpoint location, so a
stopped query resumes where it left off without loss or double counting.
For national-scale state use :data:`rxatlas.session.LARGE_STATE_CONF`
(RocksDB state store) when building the session.
"""
