"""Statistical and machine learning models that challenge or complement the plan forecast."""
