"""Plans: staging, the warehouse build and load jobs, marts, reconciliation and metrics."""
