"""Statistical tests of the relationships suggested by the exploratory analysis."""
