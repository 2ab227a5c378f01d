"""DataFrame-to-DataFrame operators: ranking, silver, gold, marts, reports."""
