"""Live versions of the enriched-orders and KPI tables on Structured Streaming."""
