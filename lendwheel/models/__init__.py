"""Statistical models for the loan book and sales.

Each model is fitted from fixed-size Spark aggregates, such as a covariance matrix or counts per
credit score. NumPy operates only on those aggregates, and scoring uses built-in Spark expressions.
"""
