"""Jobs: each reads the request tables from a folder and returns one result.

Every job is a function ``(spark, folder) -> DataFrame`` that composes the
operators into one logical plan. Jobs that reuse several marts write them
once to the session's checkpoint folder instead of recomputing them.
"""
