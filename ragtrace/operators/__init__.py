"""DataFrame-to-DataFrame operators: facts, marts, quantiles, incremental maintenance
and analyses."""
