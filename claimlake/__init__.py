"""An Apache Spark pipeline that turns zipped health-insurance claims into tested marts and reports."""

__version__ = "0.1.0"
