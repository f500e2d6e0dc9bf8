"""DataFrame -> DataFrame steps of the enrichment workload."""
