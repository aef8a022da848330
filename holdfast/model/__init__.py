"""The churn model: inputs, time split, training, evaluation and storage."""
