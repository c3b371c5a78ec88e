"""Prediction and recommendation models trained on orders with MLlib and Spark aggregations.

``queries`` provides entry points that train and apply each model on a directory of Parquet tables.
"""
