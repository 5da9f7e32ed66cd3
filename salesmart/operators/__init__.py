"""Table operators: staging models, marts, the star join and the analyses."""
