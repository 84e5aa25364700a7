"""DataFrame-to-DataFrame operators: combine, clean, filter, scope, aggregate, order."""
