"""Quality metrics for trade noise and its impact on reported volume."""
