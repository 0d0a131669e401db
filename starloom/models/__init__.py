"""Statistical models of incidents and weather, fitted on aggregates that Spark computes."""
