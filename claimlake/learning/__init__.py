"""Predictive models. Each is trained on all eligible rows, using Spark ML or aggregations, and scored in the JVM."""
