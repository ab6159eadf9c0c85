"""Sales KPIs and client-intake triage as PySpark jobs."""

__version__ = "0.1.0"
