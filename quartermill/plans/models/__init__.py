"""Statistical models. Spark aggregates rows into bounded-size inputs, and NumPy fits the models on executors."""
