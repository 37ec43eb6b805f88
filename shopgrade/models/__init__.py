"""Statistical and machine learning models that complement the scorecards."""
