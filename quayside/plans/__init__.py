"""Table definitions and utilities that control how jobs are partitioned and executed on the cluster."""
