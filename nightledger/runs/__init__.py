"""Analysis of the logs and run summaries that the job writes at each site (installation)."""
