"""Multi-step jobs: request planning and incremental loads into a lake."""
