"""Ready-to-run jobs: each takes (spark, data folder) and returns a DataFrame.

Parameters default to the production settings documented on each job; pass
others as keyword arguments.
"""
