"""Fleet models, trained and scored on Spark.

Predictive models are trained on data before a cutoff and applied to data after it.
"""
