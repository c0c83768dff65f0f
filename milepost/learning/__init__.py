"""Train, compare, evaluate and apply severity classifiers with Spark ML."""
