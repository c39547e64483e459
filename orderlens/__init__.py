"""orderlens: e-commerce order, delivery and customer KPIs as Spark DataFrame jobs."""

__version__ = "0.1.0"
