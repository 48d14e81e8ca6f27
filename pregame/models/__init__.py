"""Training, inference and persistence for win/draw/loss classifiers on Spark."""
