"""The medallion pipeline: builds bronze, silver and gold outputs from a dataset configuration."""
