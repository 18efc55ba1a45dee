"""Statistical models fitted on Spark. Results are deterministic and independent of input partitioning."""
