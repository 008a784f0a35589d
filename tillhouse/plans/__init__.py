"""End-to-end pipelines from landing files to KPIs."""
