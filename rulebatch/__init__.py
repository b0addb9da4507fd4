"""Rule-driven batch and streaming jobs on Spark for a bank, an employer and a clinic."""

__version__ = "0.1.0"
