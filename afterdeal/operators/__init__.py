"""General-purpose DataFrame operators that return exact results under heavy key skew."""
