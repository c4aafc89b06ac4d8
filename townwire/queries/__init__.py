"""Predefined queries over the input tables.

Each query takes a SparkSession and the input directory, and returns a flat DataFrame. Queries that
run a job write its outputs to a new directory under ``spark.checkpoint.dir``; call the job in
``townwire.plans`` directly to choose the output path.

Each module has a companion ``<module>_sql.py`` with equivalent queries in plain DuckDB SQL. The
tests validate the Spark results against these reference queries.
"""
