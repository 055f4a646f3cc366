"""Transfer multi-table datasets between CSV folders and Spark catalog databases."""
