"""Jobs over the warehouse: batch loads, reports, checks, graph and model jobs.

Functions named ``run_<name>(spark, root)`` read the tables of the warehouse
folder ``root`` and return one job's result as a DataFrame.
"""
