"""Models that are fitted and applied with Spark. Like the operators, they take column names as arguments."""
