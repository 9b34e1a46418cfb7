"""End-to-end jobs: each takes (spark, folder) and returns a DataFrame.

`folder` holds the input tables as '<name>.parquet'. Jobs that write results
(CSV answers, tables) have separate `run_*` functions taking output paths.
"""
