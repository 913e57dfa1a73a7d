"""Column expressions for review fields, evaluation metrics, sampling buckets and factor vectors."""
