"""Credit-risk pipelines that compose operators, sources and models over the lender's tables."""
