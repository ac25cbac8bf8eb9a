"""Reports over marts and the runnable jobs that read the tables and store results."""
