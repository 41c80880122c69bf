"""shopvault: a multi-branch retail warehouse on Spark.

Consolidates the operational tables of any number of store branches into a star
schema, loads new rows incrementally, keeps an ISO-week sales mart, checks data
integrity and rebuilds a branch's tables from the warehouse for a date range, all as
DataFrame jobs.
"""
