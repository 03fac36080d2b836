"""The Buy/Wait classifiers, as Spark ML pipelines."""
