"""DataFrame operators: filters, projections, versions, aggregates, ranking, encoding and analytics."""
