"""The six listening reports, the enriched log, and the batch job that writes them all."""
