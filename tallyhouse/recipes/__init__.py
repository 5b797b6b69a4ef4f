"""Small, runnable reports that each show how to write a common SQL construct in this project.

Use them as starting points for migrating hand-written SQL scripts to Spark. Recipes call Spark
directly where a single call is enough, and use a dedicated operator where nulls, ties or hot keys
need special handling.
"""
