"""Report plans: the cleaned bases, the reports and the two report pipelines."""
