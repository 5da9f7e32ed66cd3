"""Multi-step jobs over the operators: warehouse build, cached queries,
dashboard refresh and the incremental fact merge."""
