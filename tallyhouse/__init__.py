"""A sales warehouse and forecasting engine on PySpark."""
