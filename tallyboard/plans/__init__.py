"""The models, metrics, checks and builds of the work-journal domain."""
