"""Typing and keyboard-layout analytics on Spark.

Keypress logs, layouts, firmware keymaps and exported bigram counts are read
as DataFrames; every operator is a lazy DataFrame function built from Spark
SQL expressions, so Catalyst can prune, push down and plan the whole job.
"""

__version__ = "0.1.0"
