"""Model selection with MLlib: data preparation, hyperparameter search, explainability, persistence and scoring."""
