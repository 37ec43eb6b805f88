"""Revenue, marketing and cohort scorecards for online shops, on Apache Spark."""
