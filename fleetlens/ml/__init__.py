"""MLlib models of the fleet: driving-style clusters and the delay regressor."""
