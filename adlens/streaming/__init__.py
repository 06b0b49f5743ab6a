"""Structured Streaming jobs: the region funnel kept current and identity
components merged as events arrive. Both survive restarts through their
checkpoint folders."""
