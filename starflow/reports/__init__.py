"""Business reports on the stored star schema and the feeds' current sales.

Where possible, reports pre-aggregate facts by product before joining the product dimension, so
best-selling products do not skew the join.
"""
