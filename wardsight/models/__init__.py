"""Statistical and machine learning models for length of stay and readmission."""
