"""The jobs: landing, staging, star schema, loads, marts and analytics.

Every public function named like a published dataset takes ``(spark, root)``, where ``root`` is
the folder holding the landed tables, and returns a DataFrame.
"""
